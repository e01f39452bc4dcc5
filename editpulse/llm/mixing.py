"""Mixing sources to target weights by balanced sampling.

Every document is taken a whole number of times plus, with its source's
fractional inclusion probability, once more. The cube method decides who: it
moves the probabilities of a few documents at a time along directions that
change neither their number nor their words, until one of them reaches 0 or 1.
Blocks of a source run independently, leave at most two undecided documents
each, and these meet again in the next pass. At a source's end the number of
documents is given up first, then the words, so only one document is settled
without balance; a few short ones then change sides to make up for its words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.keyed_rows import with_decisions
from editpulse.llm.storage import read_table, stored

BLOCK_DOCUMENTS = 8192
WEIGHTS = (3.0, 1.0, 2.0)
MOST_REPEATS = 2.0
NEAR = 1e-9


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times a source's own.

    What a full source can't take is dealt again by weight among the others.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def balanced_flight(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, last: bool) -> np.ndarray:
    """Chances moved to 0 or 1 with their sum and their sum of sizes unchanged, but for two at most.

    If this is the ``last`` pass, those two are settled as well, and ``exchanged`` keeps the sum of sizes near.
    """
    before, chances, draws = chances, chances.copy(), random.random(len(chances) + 3)
    waiting = np.flatnonzero((chances > NEAR) & (chances < 1 - NEAR)).tolist()[::-1]
    active: list[int] = []
    for draw in draws:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 2:
            if active and last:
                chances[active[0]] = float(draw < chances[active[0]])
            break
        p, s = [float(chances[i]) for i in active], [float(sizes[i]) for i in active]
        if len(active) == 3:
            way = [s[1] - s[2], s[2] - s[0], s[0] - s[1]]
            way = way if any(way) else [1.0, -1.0, 0.0]
        elif s[0] == s[1]:
            way = [1.0, -1.0]
        elif last:
            way = [s[1], -s[0]]
        else:
            break
        up = min((1 - x) / w if w > 0 else x / -w for x, w in zip(p, way, strict=True) if w)
        down = min(x / w if w > 0 else (1 - x) / -w for x, w in zip(p, way, strict=True) if w)
        step = up if draw * (up + down) < down else -down
        for i, x, w in zip(active, p, way, strict=True):
            moved = x + step * w
            chances[i] = 0.0 if moved < NEAR else 1.0 if moved > 1 - NEAR else moved
        active = [i for i in active if 0 < chances[i] < 1]
    return exchanged(before, chances, sizes) if last else chances


def exchanged(before: np.ndarray, after: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The settled draw with single documents changed, long ones first, wherever this brings the words nearer."""
    excess, open_ = float((after - before) @ sizes), (before > NEAR) & (before < 1 - NEAR)
    for i in np.argsort(-sizes, kind="stable"):
        change = float(sizes[i]) if after[i] == 0 else -float(sizes[i])
        if open_[i] and abs(excess + change) < abs(excess):
            after[i], excess = 1 - after[i], excess + change
    return after


def mixed_sizes(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = MOST_REPEATS,
    seed: int = 11,
) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id, text`` and ``source``; other columns are ignored. Sources in
    code-point order (null last) weigh ``weights``, repeating, and share ``share``
    times all words. Returns one row for each input row: ``doc_id, text_hash,
    source, size`` (words; 0 for a null text), ``source_size, target`` and
    ``times``. Equal rows are drawn separately. A second run gives the same rows.
    The table of sources, one row each, is read by the driver to deal the words.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "source", words.alias("size")
    )
    rows = stored(rows, "document-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda row: (row["source"] is None, (row["source"] or "").encode()))
    sizes = [row["size"] for row in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], share, most)
    plan = [
        (row["source"], i, row["size"], target, min(most, target / row["size"]) if row["size"] else 0.0, row["n"])
        for i, (row, target) in enumerate(zip(sources, targets, strict=True))
    ]
    plan = spark.createDataFrame(
        plan, "source string, place long, source_size long, target double, ratio double, n long"
    )
    plan = plan.withColumnRenamed("source", "planned")
    pending = rows.join(plan, rows["source"].eqNullSafe(plan["planned"])).drop("planned")
    pending = pending.withColumn("whole", F.floor("ratio")).withColumn("chance", F.col("ratio") - F.col("whole"))
    columns = "doc_id long, text_hash long, source string, size long, source_size long, target double, whole long"
    schema = f"{columns}, place long, n long, chance double"
    names = [part.split()[0] for part in schema.split(", ")]

    def settle(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        place, number, last, turn = key
        block = block.sort_values(["doc_id", "text_hash"], kind="stable", ignore_index=True)
        random = np.random.default_rng([seed, int(place), int(number), int(turn)])
        order = np.lexsort([random.random(len(block)), -block["size"]])
        block = block.iloc[order].reset_index(drop=True)
        chances = balanced_flight(block["chance"].to_numpy(), block["size"].to_numpy(), random, bool(last))
        return block.assign(chance=chances)[names]

    decided, turn = None, 0
    while True:
        blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS)
        dealt = pending.withColumn("turn", F.lit(turn)).withColumn("last", blocks <= 1)
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash", "turn"), blocks))
        done = dealt.groupBy("place", "block", "last", "turn").applyInPandas(settle, schema)
        done = stored(done, "mix-decisions")
        settled = done.where("chance in (0, 1)")
        decided = settled if decided is None else decided.unionByName(settled)
        pending = done.where("chance not in (0, 1)")
        counts = pending.groupBy("place").agg(F.count("*").alias("n"))
        if pending.isEmpty():
            break
        pending, turn = pending.drop("n").join(counts, "place"), turn + 1
    return decided.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        (F.col("whole") + F.col("chance")).cast("long").alias("times"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    times = mixed_sizes(docs).groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("copies"), F.sum("times").alias("times")
    )
    return with_decisions(docs, stored(times.where("times > 0"), "chosen-times"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a weighted mix of sources takes from each document."""
    mixed = mixed_sizes(read_table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)
