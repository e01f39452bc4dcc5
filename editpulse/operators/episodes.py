"""Burst episodes: a user's consecutive flagged seconds merged into one event.

A burst stamped over adjacent seconds is flagged once per second; moderators
want one row per burst. Episodes are found without ordering all flags of a
user in one task: flagged seconds are grouped into fixed time blocks, runs of
consecutive seconds are found inside each block (a window bounded by the
block length), and only the runs that touch a block edge, at most two per
user and block, are stitched across blocks with a per-user window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.text import utc_instant_text, utc_second_text


def burst_episodes(flags: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """One row per maximal run of consecutive flagged seconds of a user.

    Input: flag rows (``username, proc_time, count``), one per user and
    second. Output: ``username, first_second, last_second, seconds, edits,
    peak_count``.
    """
    seconds = flags.select(
        "username",
        F.unix_seconds(utc_instant_text(F.col("proc_time"))).alias("s"),
        F.col("count"),
    ).withColumn("block", F.floor(F.col("s") / F.lit(block_seconds)))
    in_block = Window.partitionBy("username", "block").orderBy("s")
    runs = (
        seconds.withColumn("run", F.col("s") - F.row_number().over(in_block))
        .groupBy("username", "block", "run")
        .agg(
            F.min("s").alias("first"),
            F.max("s").alias("last"),
            F.count(F.lit(1)).alias("seconds"),
            F.sum("count").alias("edits"),
            F.max("count").alias("peak_count"),
        )
    )
    block_start = F.col("block") * F.lit(block_seconds)
    block_end = block_start + F.lit(block_seconds - 1)
    at_edge = (F.col("first") == block_start) | (F.col("last") == block_end)
    by_user = Window.partitionBy("username").orderBy("first")
    continues = (F.col("first") == block_start) & (F.lag("last").over(by_user) == F.col("first") - 1)
    edge_runs = runs.filter(at_edge).withColumn(
        "chain",
        F.sum(F.when(continues, 0).otherwise(1)).over(by_user.rowsBetween(Window.unboundedPreceding, 0)),
    )
    stitched = edge_runs.groupBy("username", "chain").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("seconds").alias("seconds"),
        F.sum("edits").alias("edits"),
        F.max("peak_count").alias("peak_count"),
    )
    columns = ["username", "first", "last", "seconds", "edits", "peak_count"]
    episodes = runs.filter(~at_edge).select(*columns).unionByName(stitched.select(*columns))
    return episodes.select(
        "username",
        utc_second_text(F.timestamp_seconds("first")).alias("first_second"),
        utc_second_text(F.timestamp_seconds("last")).alias("last_second"),
        F.col("seconds").cast("bigint").alias("seconds"),
        F.col("edits").cast("bigint").alias("edits"),
        F.col("peak_count").cast("bigint").alias("peak_count"),
    )
