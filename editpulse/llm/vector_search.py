"""Nearest neighbours by cosine over balanced posting lists.

Centroids fitted on a bounded sample are small enough for every worker; a graph
between near centroids finds those close to a vector without comparing all.
Vectors near the border of several cells are written to several lists. A query
reads the lists whose centroid is not much farther than the nearest one; how many
and how far is measured on some of the queries, compared with all vectors. Equal
vectors are searched once, and long lists are split into blocks, so neither a
frequent vector nor a full cell ends up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.storage import bounded_sample, read_table, stored

SAMPLE_VECTORS = 20_000
LIST_VECTORS, MOST_LISTS = 256, 4096
BLOCK_VECTORS = 4096
NEIGHBOURS, BEAM = 16, 32
COPIES, BORDER = 6, 1.3
#: The fewest lists and the least distance ratio that a query may read; tables that need more get more.
PROBES, REACH = 24, 1.6
#: So many queries are compared with all vectors, and this share of their neighbours must lie within each of both bounds.
TRIED_QUERIES, FOUND = 200, 0.98
#: Cosines that agree in so many digits are equal: vectors of one direction differ by rounding alone.
DIGITS = 13


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """About ``count`` centres; cells over twice the mean size are split, nearly empty ones dropped."""
    random = np.random.default_rng(3)
    centres = sample[random.permutation(len(sample))[:count]]
    for turn in range(12):
        cell = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 2048 + 1)])
        sizes = np.bincount(cell, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        held = (sizes > len(sample) / count / 8) & (np.linalg.norm(sums, axis=1) > 0)
        centres = unit(sums[held])
        if turn < 11:
            full = np.flatnonzero(sizes > 2 * len(sample) / count)
            extra = [sample[random.choice(np.flatnonzero(cell == i))] for i in full]
            centres = np.concatenate([centres, extra]) if extra else centres
    return centres


def centroid_graph(centres: np.ndarray) -> np.ndarray:
    """For each centre, half its links to the nearest ones and half spread at random for long steps."""
    count = min(NEIGHBOURS, len(centres))
    random = np.random.default_rng(4)
    near = [np.argsort(-(part @ centres.T), axis=1)[:, :count] for part in np.array_split(centres, len(centres) // 512 + 1)]
    return np.hstack([np.concatenate(near), random.integers(0, len(centres), (len(centres), count // 2 + 1))])


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, graph: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` nearest centres and their cosines, nearest first; up to ``BEAM`` are found by walking the graph.

    All vectors walk together: each keeps its best ``BEAM`` centres and looks at
    their neighbours until none of them improves.
    """
    if wanted > BEAM:
        score = vectors @ centres.T
        best = np.argsort(-score, axis=1)[:, :wanted]
        return best, np.take_along_axis(score, best, axis=1)
    beam = min(BEAM, len(centres))
    best = np.tile(np.linspace(0, len(centres) - 1, beam).astype(int), (len(vectors), 1))
    score = vectors @ centres[best[0]].T
    while True:
        top = np.take_along_axis(best, np.argsort(-score, axis=1)[:, : beam // 4 + 1], axis=1)
        seen = np.hstack([best, graph[top].reshape(len(vectors), -1)])
        seen.sort(axis=1)
        again = np.hstack([np.zeros((len(seen), 1), bool), seen[:, 1:] == seen[:, :-1]])
        values = np.where(again, -np.inf, np.einsum("nd,nkd->nk", vectors, centres[seen]))
        order = np.argsort(-values, axis=1)[:, :beam]
        fresh = np.take_along_axis(values, order, axis=1)
        if fresh.sum() <= score.sum() + 1e-9:
            break
        best, score = np.take_along_axis(seen, order, axis=1), fresh
    order = np.argsort(-score, axis=1)[:, :wanted]
    return np.take_along_axis(best, order, axis=1), np.take_along_axis(score, order, axis=1)


def listed(vectors: DataFrame, centres: np.ndarray, graph: np.ndarray, most: int, ratio: float, spread: bool) -> DataFrame:
    """One row for each ``vector`` of ``vectors(node, first, vector)`` and list it belongs to or reads.

    Lists are taken while their distance is within ``ratio`` of the nearest one's.
    With ``spread``, a list is skipped if its centre is nearer to one already
    taken than to the vector, which keeps the copies on different sides.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                values = unit(np.array(batch.column("vector").to_pylist(), float))
                near, cosine = nearest_centres(values, centres, graph, most)
                far = np.sqrt(np.maximum(2 - 2 * cosine, 0))
                taken = far <= ratio * far[:, :1] + 1e-9
                if spread:
                    between = np.sqrt(np.maximum(2 - 2 * np.einsum("nid,njd->nij", centres[near], centres[near]), 0))
                    for j in range(1, near.shape[1]):
                        taken[:, j] &= ~((between[:, :j, j] < far[:, j, None]) & taken[:, :j]).any(axis=1)
                row, column = np.nonzero(taken)
                columns = [batch.column(name).take(pa.array(row)) for name in batch.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(near[row, column])], [*batch.schema.names, "list"])

    columns = "node long, first long, vector array<double>, list long"
    return vectors.select("node", "first", "vector").mapInArrow(run, columns)


def needed_reads(asking: DataFrame, nodes: DataFrame, posted: DataFrame, centres: np.ndarray, k: int) -> tuple[int, float]:
    """How many lists, and up to which distance ratio, the queries must read to find their neighbours.

    Some queries are compared with every vector. Each true neighbour is then
    looked up in the lists, and the one nearest to the query counts.
    """
    tried = bounded_sample(asking.select("node", "vector"), F.col("node"), TRIED_QUERIES).collect()
    if not tried:
        return PROBES, REACH
    names = np.array([row["node"] for row in tried])
    values = unit(np.array([row["vector"] for row in tried], float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = values @ unit(np.array(batch.column("vector").to_pylist(), float)).T
                nodes = np.asarray(batch.column("node"))
                scores[names[:, None] == nodes] = -2
                best = np.argsort(-scores, axis=1)[:, :k]
                columns = [np.repeat(np.arange(len(names)), best.shape[1]), nodes[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["place", "node", "score"])

    near = nodes.select("node", "vector").mapInArrow(run, "place long, node long, score double").where("score > -2")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "node")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    held = posted.select("node", "list").join(F.broadcast(near.select("place", "node")), "node")
    held = held.groupBy("place", "node").agg(F.collect_set("list").alias("lists")).collect()
    if not held:
        return PROBES, REACH
    cosines = values @ centres.T
    far = np.sqrt(np.maximum(2 - 2 * cosines, 0))
    ranks = np.argsort(np.argsort(-cosines, axis=1), axis=1)
    reads = [ranks[row["place"], row["lists"]].min() + 1 for row in held]
    ratios = [far[row["place"], row["lists"]].min() / max(far[row["place"]].min(), 1e-9) for row in held]
    most, ratio = (np.quantile(some, FOUND, method="higher") for some in (reads, ratios))
    return max(PROBES, int(most)), max(REACH, float(ratio))


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of each query row, the query itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    ``queries`` is a condition on ``vec_id``. Null vectors, zero vectors and
    those with null or non-finite components take no part, nor do rows without
    ``vec_id``; of repeated ids with equal vectors one row counts. Returns
    ``query_id, rank, vec_id, score``: cosines in double precision, largest
    first, ties to the smaller id.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null and vector is not null").where(sound & F.exists("vector", lambda x: x != 0))
    # Equal vectors are one node with its first ids: no query needs more of them.
    first = Window.partitionBy("vector").orderBy("vec_id")
    heads = rows.distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    nodes = heads.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = nodes.withColumn("first", F.get("ids", F.lit(0))).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, "vector-nodes")
    total = nodes.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], result)

    sample = nodes.select("vector").where(F.rand(1) < 1.2 * SAMPLE_VECTORS / total).limit(SAMPLE_VECTORS).collect()
    sample = unit(np.array([row["vector"] for row in sample] or [nodes.first()["vector"]], float))
    centres = balanced_centroids(sample, int(np.clip(total // LIST_VECTORS, 1, min(MOST_LISTS, len(sample)))))
    graph = centroid_graph(centres)

    posted = stored(listed(nodes, centres, graph, COPIES, BORDER, spread=True), "posting-lists")
    sizes = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    sizes = stored(sizes, "posting-sizes")  # one row for each list, at most a few thousand
    asked = stored(rows.where(queries).distinct().join(nodes.select("node", "vector"), "vector").select("node", "vec_id"), "asked-ids")
    asking = nodes.join(asked.select("node").distinct(), "node", "left_semi")
    most, ratio = needed_reads(asking, nodes, posted, centres, k)
    reads = listed(asking, centres, graph, most, ratio, spread=False).join(F.broadcast(sizes), "list")
    reads = reads.select("node", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    parts = sizes.select("list", F.col("blocks").alias("parts"))
    posted = posted.join(F.broadcast(parts), "list")
    posted = posted.select("node", "first", "vector", "list", F.pmod(F.xxhash64("node"), "parts").alias("block"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query": [], "node": [], "first": [], "score": []}
        if left.num_rows and right.num_rows:
            right = right.sort_by("first")  # so that the stable sort below breaks ties by it
            theirs = unit(np.array(right.column("vector").to_pylist(), float))
            names, firsts, askers = (np.asarray(x) for x in (right.column("node"), right.column("first"), left.column("node")))
            for start in range(0, left.num_rows, 512):
                mine = unit(np.array(left.column("vector").slice(start, 512).to_pylist(), float))
                scores = (mine @ theirs.T).round(DIGITS)
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 2]
                out["query"].append(np.repeat(askers[start : start + 512], best.shape[1]))
                out["node"].append(names[best].ravel())
                out["first"].append(firsts[best].ravel())
                out["score"].append(np.take_along_axis(scores, best, axis=1).ravel())
        kinds = {"query": np.int64, "node": np.int64, "first": np.int64, "score": float}
        return pa.table({name: np.concatenate(parts or [np.empty(0, kinds[name])]) for name, parts in out.items()})

    found = reads.groupBy("list", "block").cogroup(posted.groupBy("list", "block")).applyInArrow(
        compare, "query long, node long, first long, score double"
    )
    found = found.groupBy("query", "node", "first").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 2)
    named = found.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    named = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    pairs = asked.select(F.col("node").alias("query"), F.col("vec_id").alias("query_id")).join(named, "query")
    order = Window.partitionBy("query_id").orderBy("place")
    ranked = pairs.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")
