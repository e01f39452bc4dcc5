"""How far the sources of a language differ in their words.

The first reading of the texts finds each language's terms, those in enough of
its documents. From all of them, sorted, minimal transducers are built, which
give each term its place in the order. The second reading streams the texts
through the transducers and counts places, so that no word travels as text, and
places break ties between equally divergent terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.storage import read_table, stored
from editpulse.llm.transducer import Transducer

LEAST_DOCUMENTS, TOP_TERMS = 30, 50
#: Terms of one transducer, and of all transducers that a reading of the texts takes along (up to 200 MB).
PART_TERMS, READING_TERMS = 500_000, 8_000_000
#: Bytes of text that are streamed together, and places in a block of the comparison of sources.
SLICE, PLACES = 1 << 23, 256

#: Letters stay, A-Z in lower case, as do all bytes of characters outside ASCII; others become 0.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 0 for b in bytes(range(256)).lower())
SPACED = LETTERS.replace(b"\0", b" ")
TERMS = "lang string, term binary, n long"
PLACED = "lang string, source string, place long, n long"


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[str, str]], list[bytes]]]:
    """Groups ``(lang, source)`` and texts of consecutive rows, about ``SLICE`` bytes at a time."""
    groups, texts, size = [], [], 0
    for batch in batches:
        columns = (batch.column(name) for name in ("lang", "source", "text"))
        for lang, source, text in zip(*columns, strict=True):
            groups.append((lang.as_py(), source.as_py()))
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= SLICE:
                yield groups, texts
                groups, texts, size = [], [], 0
    if texts:
        yield groups, texts


def kept_terms(texts: DataFrame, least: int) -> DataFrame:
    """``lang, term`` for each term in at least ``least`` documents of the language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, texts in text_batches(batches):
            counts = defaultdict(Counter)
            for (lang, _), text in zip(groups, texts, strict=True):
                counts[lang].update(set(text.translate(SPACED).split()))
            for lang, found in counts.items():
                names = pa.array([lang] * len(found), pa.string())
                columns = [names, pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])

    counts = texts.mapInArrow(run, TERMS).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).select("lang", "term")


def transducers(terms: DataFrame) -> DataFrame:
    """Transducers over consecutive ranges of all distinct terms: ``first, size`` and their arrays."""
    terms = terms.select("term").distinct()
    ranges = -(-terms.count() // PART_TERMS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (word.as_py() for batch in batches for word in batch.column(0))
        while part := list(islice(words, PART_TERMS)):
            columns = [[part[0]], [len(part)], *([array] for array in Transducer.built(part).to_bytes())]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    names = ["first", "size", "keys", "targets", "skips", "accepting"]
    schema = ", ".join(f"{name} {'long' if name == 'size' else 'binary'}" for name in names)
    return terms.repartitionByRange(max(ranges, 1), "term").sortWithinPartitions("term").mapInArrow(run, schema)


def counted_places(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """``lang, source, place, n``: how often each place's term occurs in the texts of a source.

    Up to ``READING_TERMS`` terms take one reading of the texts; larger
    vocabularies take several, each with its own ranges of terms.
    """
    ranges = parts.select("first", "size").orderBy("first").toPandas()
    ranges["before"] = ranges["size"].cumsum() - ranges["size"]
    # A term's first two bytes tell which ranges may hold it.
    ranges["low"] = [int.from_bytes(bytes(first[:2]).ljust(2, b"\0")) for first in ranges["first"]]
    ranges["high"] = ranges["low"].shift(-1, fill_value=0xFFFF)

    def reading(own: list[tuple[int, int, int, Transducer]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for groups, texts in text_batches(batches):
                names = {group: number for number, group in enumerate(dict.fromkeys(groups))}
                letters = np.frombuffer(b"\0" + b"\0".join(texts).translate(LETTERS) + b"\0", np.uint8)
                starts = np.flatnonzero((letters[1:] != 0) & (letters[:-1] == 0)) + 1
                heads = letters[starts] * np.uint16(256) + letters[starts + 1]
                order = np.argsort(heads, kind="stable")
                starts, heads = starts[order], heads[order]
                ends = np.cumsum([len(text) + 1 for text in texts])
                group = np.array([names[group] for group in groups])[np.searchsorted(ends, starts)]
                found = []
                for before, low, high, transducer in own:
                    some = slice(np.searchsorted(heads, low), np.searchsorted(heads, high, "right"))
                    places = transducer.places(letters, starts[some])
                    there = places >= 0
                    found.append((places[there] + before) * len(names) + group[some][there])
                pairs, n = np.unique(np.concatenate(found), return_counts=True)
                place, number = np.divmod(pairs, len(names))
                lang, source = (pa.array(side, pa.string()).take(pa.array(number)) for side in zip(*names, strict=True))
                columns = [lang, source, pa.array(place), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "place", "n"])

        return texts.mapInArrow(run, PLACED).groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))

    counts = texts.sparkSession.createDataFrame([], PLACED)
    for _, some in ranges.groupby(ranges["before"] // READING_TERMS):
        rows = parts.where(F.col("first").between(some["first"].iloc[0], some["first"].iloc[-1])).orderBy("first").collect()
        places = some[["before", "low", "high"]].to_numpy().tolist()
        own = [(*place, Transducer.from_bytes(*row[2:])) for place, row in zip(places, rows, strict=True)]
        counts = counts.unionByName(stored(reading(own), "term-places"))
    return counts


def share(count: Column, total: str, terms: str) -> Column:
    """A term's smoothed share of all counted terms, in whole billionths and at least 1."""
    return F.lit(1).cast("long") + F.call_function(
        "div", F.lit(10**9).cast("decimal(20,0)") * (count + 5).cast("decimal(18,0)"),
        (F.col(total) + 5 * F.col(terms)).cast("decimal(20,0)"),
    )


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same as ``share`` for arrays, in three exact steps of a factor 1000."""
    whole, rest = np.divmod(counts + 5, totals)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + more
    return whole + 1


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed difference of shares between every two sources of a language.

    Places are compared in blocks, so a task holds few terms of the language's sources.
    """
    counts = counts.withColumn("block", F.expr(f"place div {PLACES}"))
    every = groups.select("lang", F.lit(-1).cast("long").alias("block"))  # for languages without terms
    blocks = counts.select("lang", "block").unionByName(every).distinct().join(groups, "lang")
    blocks = blocks.toDF(*blocks.columns)  # its columns must not be those of ``counts``

    def compare(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("source", ignore_index=True)
        column, places = pd.factorize(counts["place"])
        table = np.zeros((len(groups), len(places)), np.int64)
        table[pd.Index(groups["source"]).get_indexer(counts["source"]), column] = counts["n"]
        if len(places):
            table = shares(table, (groups["total"] + 5 * groups["terms"]).to_numpy()[:, None])
        apart = np.stack([np.abs(table - row).sum(axis=1) for row in table])
        one, other = np.nonzero(~np.eye(len(groups), dtype=bool))
        names = groups["source"].to_numpy(object)
        return pd.DataFrame(
            {"lang": groups["lang"].iloc[0], "source": names[one], "item": names[other], "value": apart[one, other]}
        )

    pairs = counts.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block")).applyInPandas(
        compare, "lang string, source string, item string, value long"
    )
    return pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """For every source of a language its distance to each other one, and the terms it uses most above average.

    Reads ``text, lang`` and ``source``, null meaning empty; repeated rows count
    each time. A term is a run of letters or characters outside ASCII, and each
    language keeps the terms in at least ``least`` of its documents. Rows of part
    ``pair`` hold the summed difference of all kept terms' shares, those of part
    ``term`` how far a term's share is above the language's, for the ``top``
    terms. Ranks start at 1 with the greatest value; ties go to the smaller item.
    A source without terms still has its pairs; an empty table gives no rows.
    """
    texts = docs.select(
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")],
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    kept = stored(kept_terms(texts, least), "kept-terms")
    parts = stored(transducers(kept), "term-transducers")
    # The kept terms' own places: each is read as a text whose source is the term.
    named = counted_places(kept.select("lang", F.col("term").cast("string").alias("source"), F.col("term").alias("text")), parts)
    named = named.select("lang", "place", F.col("source").alias("item"))
    counts = counted_places(texts, parts).join(named, ["lang", "place"], "left_semi")
    counts = stored(counts, "source-term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms"]), "source-totals")
    pairs = source_distances(counts, groups)

    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    usual = counts.groupBy("lang", "place").agg(F.sum("n").alias("lang_n"))
    terms = counts.join(usual, ["lang", "place"]).join(groups, ["lang", "source"]).join(langs, "lang")
    above = share(F.col("n"), "total", "terms") - share(F.col("lang_n"), "lang_total", "terms")
    terms = terms.select("lang", "source", "place", above.alias("value")).where("value > 0")
    group = Window.partitionBy("lang", "source")
    rank = F.row_number().over(group.orderBy(F.desc("value"), "place"))
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top).join(named, ["lang", "place"])

    rank = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(columns)
    )


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence audit of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
