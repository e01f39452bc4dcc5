"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups of bounded size. Each group is packed
on its own by first-fit decreasing: the longest piece goes first, into the first
sequence with room, which a tournament tree of free space finds in a logarithmic
number of steps. Texts longer than a sequence are cut into full sequences and a rest.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.storage import read_table

GROUP_DOCUMENTS = 2048
#: How the vocabulary's texts are split before merging (published with the vocabulary).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's mark between texts, one id wherever a text holds it (it isn't among the ranks).
SPECIAL = {"<|endoftext|>": 50256}

PIECES = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks lie at ``path``, loaded once in each worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length (each at most ``room``)."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [room] * (2 * leaves)  # a node holds the most free space below it; leaves are the bins
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= length else 2 * node + 1
        bins[item], offsets[item] = node - leaves, room - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def packed_documents(docs: DataFrame, ranks_path: str, room: int = 2048, end: int = 1) -> DataFrame:
    """The pieces of all documents with their place in a sequence.

    Reads ``doc_id`` and ``text``; other columns are ignored. Every text (a null
    one is empty) is tokenised whole and closed by the id ``end``. Each piece has
    ``doc_id, start`` (tokens of its document before it), ``ids, doc_tokens``
    (with the end), ``sequence_id`` and ``offset``; sequences have no gaps and at
    most ``room`` tokens. Repeated rows and ids are packed as separate documents.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        encoding, wholes = tokenizer(ranks_path), []
        for text in group.column("text"):
            ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
            wholes.append(np.append(ids, end).astype(np.int32))
        sizes = np.array([len(ids) for ids in wholes], np.int64)
        cuts = -(-sizes // room)
        owner = np.repeat(np.arange(len(sizes)), cuts)
        starts = (np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * room
        lengths = np.minimum(room, sizes[owner] - starts)
        bins, offsets = first_fit_decreasing(lengths, room)
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.table(
            {
                "doc_id": group.column("doc_id").combine_chunks().take(pa.array(owner)),
                "start": starts,
                "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(wholes))),
                "doc_tokens": sizes[owner],
                "sequence_id": bins + (key[0].as_py() << 32),
                "offset": offsets,
            }
        )

    dealt = docs.select(
        F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")
    ).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, PIECES)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``length`` and ``ids_crc32`` (little-endian 32-bit ids) in place of the ids."""

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            ends, values = np.asarray(ids.offsets), np.asarray(ids.values).astype("<u4")
            sums = [crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "ids"}
            columns |= {"length": pa.array(np.diff(ends).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = PIECES.replace("ids array<int>, ", "") + ", length long, ids_crc32 long"
    return pieces.mapInArrow(run, schema)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row for each piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = with_checksums(packed_documents(read_table(spark, data_dir, "documents"), ranks))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
