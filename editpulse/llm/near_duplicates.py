"""Near-duplicate documents by MinHash banding and sequential Bayesian verification.

Documents are compared by their sets of word shingles. Equal sets are merged
first, so copies cost one row. MinHash bands propose candidates; each candidate
pair is compared by batches of its signature and dropped as soon as the
posterior chance that it reaches the threshold falls below ``miss``; survivors
are decided on their full sets.

Crowded buckets (many variants of one text) are not expanded into all pairs.
First every member is compared with the bucket's most central text, the one
with the fewest shingles that occur nowhere else. Pairs are then formed only
for members that this left outside the centre's component, and only where the
shingles found nowhere else leave room for the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from editpulse.llm.components import connected_components
from editpulse.llm.keyed_rows import with_decisions
from editpulse.llm.storage import read_table, stored

BANDS, ROWS = 28, 5
HASHES = BANDS * ROWS
CHECKED_AT_ONCE = 28
CROWDED = 16
BLOCK_TEXTS = 256
SLICE = 4096

_random = np.random.default_rng(20240229)
_FLIP = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_SPREAD = _random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_PLACE = _random.integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words, A-Z lower-cased.

    A shorter text counts as one shingle; a text without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        total += hashes[i : i + len(total)] * _PLACE[i]
    return np.unique(mix(total))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """One minimum for each hash function, in slices so that long texts need little memory."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lows = [((short[i : i + SLICE, None] ^ _FLIP) * _SPREAD).min(axis=0) for i in range(0, len(short), SLICE)]
    return lows[0] if len(lows) == 1 else np.min(lows, axis=0)


def sign(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_hash, set_key, n_shingles, signature, bands`` for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, signatures, bands = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                if len(shingles):
                    lows = minhashes(shingles)
                    grouped = lows.reshape(BANDS, ROWS).astype(np.uint64)
                    codes = mix((grouped * _PLACE[:ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                    keys.append(xxh3_128_digest(shingles.tobytes()))
                    signatures.append((lows & np.uint32(255)).astype(np.uint8).tobytes())
                    bands.append(codes.view(np.int64))
                else:
                    keys.append(None)
                    signatures.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(keys, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(signatures, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "set_key", "n_shingles", "signature", "bands"],
            )

    columns = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
    )
    return columns.mapInArrow(
        run,
        "doc_id long, text_hash long, set_key binary, n_shingles long, signature binary, bands array<long>",
    )


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` (packed 64-bit hashes) for the classes in ``wanted(node, text_hash)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingle_set(text.as_py(), width).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], ["node", "shingles"])

    texts = docs.select(F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    found = texts.join(wanted.select("node", "text_hash"), "text_hash")
    return found.select("node", "text").mapInArrow(run, "node long, shingles binary")


@cache
def fewest_matches(similarity: Fraction, miss: float) -> list[int]:
    """For each number of compared hashes, the fewest matches that keep a pair.

    With a uniform prior the similarity's posterior after m of n matches is
    Beta(m + 1, n - m + 1); below the returned m its mass over the threshold is
    under ``miss``. One byte of each hash is kept, so unequal ones agree once in 256.
    """
    level = float(similarity) + (1 - float(similarity)) / 256
    found = []
    for n in range(CHECKED_AT_ONCE, HASHES + 1, CHECKED_AT_ONCE):
        terms = np.cumsum([comb(n + 1, j) * level**j * (1 - level) ** (n + 1 - j) for j in range(n + 1)])
        found.append(int(np.searchsorted(terms, miss)))
    return found


def likely(pairs: DataFrame, signatures: DataFrame, similarity: Fraction, miss: float) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures leave the threshold possible."""
    needed = fewest_matches(similarity, miss)

    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series) -> pd.Series:
        x = np.frombuffer(b"".join(left), np.uint8).reshape(-1, HASHES)
        y = np.frombuffer(b"".join(right), np.uint8).reshape(-1, HASHES)
        alive, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
        for step, fewest in enumerate(needed):
            part = slice(step * CHECKED_AT_ONCE, (step + 1) * CHECKED_AT_ONCE)
            matches = matches + (x[alive, part] == y[alive, part]).sum(axis=1)
            stays = matches >= fewest
            alive, matches = alive[stays], matches[stays]
        kept = np.zeros(len(x), bool)
        kept[alive] = True
        return pd.Series(kept)

    one = signatures.select(F.col("node").alias("a"), F.col("signature").alias("signature_a"))
    two = signatures.select(F.col("node").alias("b"), F.col("signature").alias("signature_b"))
    return pairs.join(one, "a").join(two, "b").where(possible("signature_a", "signature_b")).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs whose full sets reach the threshold."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(similarity.denominator * both >= similarity.numerator * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(one, "a").join(two, "b").where(linked("set_a", "set_b")).select("a", "b")


def lone_shingles(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, lone``: how many of a node's shingles no other of the ``nodes`` has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, packed in zip(batch.column("node"), batch.column("shingles"), strict=True):
                shingles = np.frombuffer(packed.as_py(), np.int64)
                owner = np.full(len(shingles), node.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(owner)], ["shingle", "node"])

    each = sets.join(nodes, "node", "left_semi").select("node", "shingles").mapInArrow(run, "shingle long, node long")
    once = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    return once.groupBy("node").agg(F.count("*").alias("lone"))


def crowded_links(rest: DataFrame, members: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Links ``(a, b)`` from each of the ``rest`` to other components in its bucket, one for each component and block.

    Both tables have ``bucket, node, component``. A bucket's members are dealt
    into blocks of bounded size, each of which meets all of the bucket's ``rest``.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    sizes = stored(sizes, "crowded-buckets")
    shape = ["bucket", "block", "node", "component", "shingles"]
    numbers = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = rest.join(sizes, "bucket").withColumn("block", numbers).join(sets, "node").select(shape)
    parts = sizes.select("bucket", F.col("blocks").alias("parts"))
    right = members.join(parts, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "parts"))
    right = right.join(sets, "node").select([F.col(name).alias(name) for name in shape])  # columns apart from the left's

    def compare(some: pa.Table, block: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        if some.num_rows and block.num_rows:
            own = [np.frombuffer(packed.as_py(), np.uint64) for packed in block.column("shingles")]
            names, components = np.asarray(block.column("node")), np.asarray(block.column("component"))
            sizes = np.array([len(shingles) for shingles in own])
            known, place = np.unique(np.concatenate(own), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for node, component, packed in zip(*(some.column(c) for c in ("node", "component", "shingles")), strict=True):
                shingles, held = np.frombuffer(packed.as_py(), np.uint64), np.zeros(len(known), np.int64)
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                held[at[known[at] == shingles]] = 1
                both = np.add.reduceat(held[place], starts)
                near = similarity.denominator * both >= similarity.numerator * (len(shingles) + sizes - both)
                near = np.flatnonzero(near & (components != component.as_py()))
                near = near[np.unique(components[near], return_index=True)[1]]
                links += [(node.as_py(), int(other)) for other in names[near]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return left.groupBy("bucket", "block").cogroup(right.groupBy("bucket", "block")).applyInArrow(
        compare, "a long, b long"
    )


def duplicate_classes(
    docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5), miss: float = 1e-6
) -> DataFrame:
    """Every document with its group of near copies.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each input row: ``doc_id, text_hash, n_shingles, component`` (a number
    for the group, null for texts without words, which link with nothing) and
    ``component_id`` (the group's smallest ``doc_id``; a text without words has
    its own). Repeated rows and repeated ids each keep their row; a null id
    takes part and is named only if its whole group has no id.
    """
    rows = stored(sign(docs, width), "document-signatures")
    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"), F.min("text_hash").alias("text_hash"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands"),
    )
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "document-classes")

    buckets = classes.select("node", "n", F.explode("bands").alias("bucket"))
    sizes = stored(buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
    members = stored(buckets.join(sizes, "bucket"), "bucket-members")
    wanted = classes.join(members.select("node").distinct(), "node", "left_semi")
    sets = stored(full_sets(docs, wanted, width).dropDuplicates(["node"]), "shingle-sets")
    lone = lone_shingles(sets, members.where(F.col("members") > CROWDED).select("node").distinct())
    members = stored(
        members.join(lone, "node", "left").withColumn(
            "shared", F.col("n") - F.when(F.col("members") > CROWDED, F.coalesce("lone", F.lit(0))).otherwise(0)
        ).select("bucket", "node", "n", "shared", (F.col("members") > CROWDED).alias("crowded")),
        "ranked-members",
    )
    centres = members.groupBy("bucket").agg(
        F.min(F.struct((F.col("n") - F.col("shared")).alias("lone"), "node"))["node"].alias("centre"),
        F.min("n").alias("smallest"),
    )
    centres = stored(centres, "bucket-centres")

    # A pair reaches the threshold only if (1 + s) * |both| >= s * (|x| + |y|), and |both| <= shared.
    top, bottom = similarity.numerator, similarity.denominator
    room = f"{top + bottom} * {{0}}.shared >= {top} * ({{0}}.n + {{1}})"
    inside = members.alias("x").join(centres, "bucket").where(room.format("x", "smallest"))
    pairs = inside.where("x.node <> centre").select(
        F.least("x.node", "centre").alias("a"), F.greatest("x.node", "centre").alias("b")
    ).distinct()
    links = stored(confirmed(likely(pairs, wanted, similarity, miss), sets, similarity), "centre-links")
    found = stored(connected_components(links), "centre-components")

    placed = inside.select("bucket", "x.node", "x.n", "x.shared", "x.crowded", "centre").join(found, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    home = found.select(F.col("node").alias("centre"), F.col("component").alias("home"))
    placed = stored(
        placed.join(home, "centre", "left").withColumn("home", F.coalesce("home", "centre")).where("node <> centre"),
        "placed-members",
    )
    rest = placed.where("component <> home")
    pairs = rest.where("not crowded").alias("x").join(placed.where("not crowded").alias("y"), "bucket").where(
        "x.component <> y.component and (y.component = y.home or x.node < y.node) and "
        + room.format("x", "y.n") + " and " + room.format("y", "x.n")
    )
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    more = confirmed(likely(pairs, wanted, similarity, miss), sets, similarity)
    unclear = placed.where("crowded").join(rest.where("crowded").select("bucket").distinct(), "bucket", "left_semi")
    columns = ["bucket", "node", "component"]
    many = crowded_links(rest.where("crowded").select(columns), unclear.select(columns), sets, similarity)
    more = stored(more.unionByName(many), "other-links")
    found = stored(connected_components(links.unionByName(more)), "document-components")

    named = classes.select("node", "set_key", "first_id").join(found, "node", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "node")), "named-classes")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(smallest, "component").select("set_key", "component", "component_id"), "class-components")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", "component",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies (the smallest id), all columns kept.

    Texts without words link with nothing and stay.
    """
    classes = stored(duplicate_classes(docs), "duplicate-classes")
    copies = classes.where("component is not null").groupBy("component", "doc_id", "text_hash").agg(
        F.count("*").alias("copies")
    )
    chosen = copies.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "copies")).alias("one")
    )
    chosen = stored(chosen.select("one.doc_id", "one.text_hash", "one.copies"), "chosen-documents")
    blank = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return with_decisions(docs, chosen).unionByName(blank)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.85 or more."""
    docs = read_table(spark, data_dir, "documents")
    classes = duplicate_classes(docs, width=3, similarity=Fraction(17, 20))
    return classes.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
