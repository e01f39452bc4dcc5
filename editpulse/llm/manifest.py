"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Documents are leaves of one tree per source, in the order of their ids; the
sources' tops are the leaves of the tree above. Every inner node is the digest
of up to three consecutive nodes. Trees are cut into superblocks of ``BLOCK``
nodes. Each superblock is first reduced to its top; the tops' trees are treated
alike until one node is left. Then leaves and the nodes that their proofs need
from outside meet by superblock, where proofs are completed and folded.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.storage import stored

FANOUT, LEVELS = 3, 6
BLOCK = FANOUT**LEVELS

NODES = "tree string, at long, size long, node string"
PATHS = "tree string, at long, siblings array<string>, top string"
VERDICTS = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def digest(*parts: str) -> str:
    """The lowercase hex SHA-256 of all parts after each other."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields: Column) -> Column:
    """The digest of a document's fields: each as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    told = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*told), 256)


def levels_of(nodes: list[str], whole: bool) -> list[list[str]]:
    """A superblock's nodes, level by level: to the top of a whole tree, else ``LEVELS`` times."""
    levels = [nodes]
    while len(levels) <= LEVELS and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest(*below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def siblings_of(levels: list[list[str]]) -> list[list[str]]:
    """For every lowest node the digests to its left and to its right on each level below the top."""
    beside = []
    for row in levels[:-1]:
        starts = [i - i % FANOUT for i in range(len(row))]
        beside.append([("".join(row[s:i]), "".join(row[i + 1 : s + FANOUT])) for i, s in enumerate(starts)])
    return [
        [text for level, pairs in enumerate(beside) for text in pairs[i // FANOUT**level]] for i in range(len(levels[0]))
    ]


def folded(node: str, siblings: list[str]) -> str:
    """The root that follows from a node and the siblings on its way up."""
    for left, right in zip(siblings[::2], siblings[1::2], strict=True):
        node = digest(left, node, right)
    return node


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their position ``at`` in the order of their ``tree``, and its ``size``.

    Rows are dealt out by range, so that a tree of any size is spread over tasks.
    Each range's rows are numbered, from the number of the tree's rows before it.
    """
    ranged = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "manifest-ranges")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(
        "tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("size")
    )
    number = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranged.withColumn("number", number).join(counts, ["tree", "part"]).withColumn(
        "at", F.col("before") + F.col("number")
    ).drop("part", "number", "before")


def block_tops(nodes: DataFrame) -> DataFrame:
    """The top of every superblock, as nodes of a smaller tree."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = levels_of(block.sort_values("at")["node"].tolist(), size <= BLOCK)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // BLOCK)], "node": [top]})

    block = F.expr(f"at div {BLOCK}").alias("block")
    return nodes.select("tree", "at", "size", "node", block).groupBy("tree", "block").applyInPandas(reduce, NODES)


def paths_to_top(nodes: DataFrame) -> DataFrame:
    """Every node's siblings on the way to its tree's top, and the top."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "at", F.array().cast("array<string>").alias("siblings"), F.col("node").alias("top"))
    above = paths_to_top(stored(block_tops(nodes), "manifest-tops"))

    def complete(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, outer = block.sort_values("at"), outer.iloc[0]
        own = siblings_of(levels_of(block["node"].tolist(), int(block["size"].iloc[0]) <= BLOCK))
        block["siblings"] = [[*siblings, *outer["siblings"]] for siblings in own]
        block["top"] = outer["top"]
        return block[["tree", "at", "siblings", "top"]]

    return by_block(nodes).cogroup(above.groupBy("tree", "at")).applyInPandas(complete, PATHS)


def by_block(nodes: DataFrame):
    """Nodes grouped by tree and superblock."""
    return nodes.withColumn("block", F.expr(f"at div {BLOCK}")).groupBy("tree", "block")


def verified_leaves(leaves: DataFrame) -> DataFrame:
    """Every document's proof, and whether a received copy of it belongs to the dataset.

    Reads ``source, doc_id, leaf`` and ``received``, the leaf of the copy. Sources
    are ordered by their bytes, null first; a source's documents by id (null
    first), then leaf. Each row gives one row, repeated ones too, with the tops of
    its source and of the dataset, the digest of all siblings on the way
    (``proof_sha256``; of nothing for a single document), and the root that the
    received leaf folds to. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree")
    leaves = leaves.select(tree, F.col("doc_id").cast("long"), F.col("leaf").alias("node"), "received")
    leaves = stored(placed(leaves, "doc_id", "node"), "manifest-leaves")
    outer = stored(paths_to_top(stored(block_tops(leaves), "manifest-tops")), "manifest-paths")

    tops = outer.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("top").alias("node"))
    tops = stored(placed(tops, "source_tree"), "manifest-sources")
    roots = tops.select("at", "source_tree").join(paths_to_top(tops.drop("source_tree")), "at").select(
        F.col("source_tree").alias("tree"), F.col("siblings").alias("higher"), F.col("top").alias("root")
    )
    outer = outer.join(roots, "tree").withColumn("siblings", F.concat("siblings", "higher")).drop("higher")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, outer = block.sort_values("at"), outer.iloc[0]
        own = siblings_of(levels_of(block["node"].tolist(), int(block["size"].iloc[0]) <= BLOCK))
        proofs = [[*siblings, *outer["siblings"]] for siblings in own]
        roots = [folded(node, proof) for node, proof in zip(block["received"], proofs, strict=True)]
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"].astype("Int64").to_numpy(object, na_value=None), "leaf": block["node"].to_numpy(),
                "subroot": outer["top"], "root": outer["root"], "proof_sha256": [digest(*proof) for proof in proofs],
                "folded_root": roots, "verified": [root == outer["root"] for root in roots],
            }
        )

    return by_block(leaves).cogroup(outer.groupBy("tree", "at")).applyInPandas(finish, VERDICTS)
