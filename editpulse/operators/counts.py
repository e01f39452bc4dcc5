"""Counts over live edits: per ingest second, per user, per arrival window.

Inputs are the usable, de-duplicated live edits of ``normalize_live_edits``.
The exact counts key on the ingest second written in the message
(``proc_time``), never on arrival, so a message that arrives late still
counts in its own second and nothing is dropped for lateness.

Counting per arrival-time window instead gives partial counts; a store that
lets each partial window overwrite the stored row ends up with the last
fragment of each second. The ``arrival_window_*`` functions compute those
partial counts so the two ways of counting can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.text import bucket_start, utc_second_text

GLOBAL_ID = "a"


def _count():
    return F.count(F.lit(1)).alias("count")


def user_edit_counts(live_edits: DataFrame) -> DataFrame:
    """Edits per user per ingest second: the counts the burst detector judges."""
    return live_edits.groupBy("username", "proc_time").agg(_count())


def total_edit_counts(live_edits: DataFrame) -> DataFrame:
    """All edits per ingest second, the traffic trend; silent seconds have no row."""
    return live_edits.groupBy("proc_time").agg(_count()).select(
        F.lit(GLOBAL_ID).alias("global_id"), "proc_time", "count"
    )


def arrival_window_totals(live_edits: DataFrame, window: str = "500 milliseconds") -> DataFrame:
    """Partial totals per ingest second within tumbling arrival-time windows."""
    return live_edits.groupBy(
        bucket_start(F.col("arrival_ts"), window).alias("window_start"), "proc_time"
    ).agg(_count()).select("window_start", F.lit(GLOBAL_ID).alias("global_id"), "proc_time", "count")


def arrival_window_user_counts(live_edits: DataFrame, window: str = "1 second") -> DataFrame:
    """Partial per-user counts per ingest second within tumbling arrival-time windows."""
    return live_edits.groupBy(
        bucket_start(F.col("arrival_ts"), window).alias("window_start"), "username", "proc_time"
    ).agg(_count())


def merge_partial_counts(
    partial_counts: DataFrame, keys: tuple[str, ...] = ("username", "proc_time")
) -> DataFrame:
    """Sum partial counts per key back into exact counts (64-bit)."""
    return partial_counts.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))


def latest_partial_counts(
    partial_counts: DataFrame,
    keys: tuple[str, ...] = ("username", "proc_time"),
    version: str = "window_start",
) -> DataFrame:
    """Last write wins: per key, the count of the row with the greatest ``version``.

    This is what a store keyed by ``keys`` holds when every partial count
    overwrites the previous one.
    """
    return partial_counts.groupBy(*keys).agg(F.max_by("count", version).alias("count"))


def event_time_throughput(edits_with_instant: DataFrame, window: str = "5 seconds") -> DataFrame:
    """Messages per tumbling window of the edit instant ``rev_ts``; empty windows have no row."""
    return (
        edits_with_instant.filter(F.col("rev_ts").isNotNull())
        .groupBy(bucket_start(F.col("rev_ts"), window).alias("window_start"))
        .agg(_count())
    )


def approx_distinct_editors_per_second(live_edits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per ingest second from mergeable HLL sketches.

    Small seconds are exact (the sketch keeps a list of hashed names until it
    fills); large ones are within about 0.8 % relative standard error. The
    sketch can be stored per micro-batch and merged later with
    ``hll_union_agg``.
    """
    return live_edits.groupBy("proc_time").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_config_k))
        .cast("double")
        .alias("editors")
    )


def approx_count_quantiles(
    counts: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 100000,
) -> DataFrame:
    """Approximate quantiles of the ``count`` column, one row per quantile.

    Each value is an observed count whose rank is within ``1/accuracy`` of the
    requested quantile, so a threshold can be chosen from data.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = counts.agg(
        F.percentile_approx("count", qs, accuracy).alias("values")
    )
    return values.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("qv")
    ).select(F.col("qv.q").alias("q"), F.col("qv.value").cast("bigint").alias("value"))


def ingest_lag_by_second(live_edits: DataFrame, late_after_us: int = 10_000_000) -> DataFrame:
    """Per ingest second: messages, late ones, and the largest and smallest lag in microseconds."""
    lag = F.unix_micros("arrival_ts") - F.unix_micros("proc_ts")
    return (
        live_edits.select("proc_time", lag.alias("lag_us"))
        .groupBy("proc_time")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("lag_us") > late_after_us, F.lit(1))).alias("late"),
            F.max("lag_us").alias("max_lag_us"),
            F.min("lag_us").alias("min_lag_us"),
        )
    )


def silent_seconds(spark: SparkSession, live_edits: DataFrame) -> DataFrame:
    """Whole seconds strictly between the first and last active second with no message.

    The two bounds are computed first (one small aggregate); the candidate
    seconds are then generated by a distributed ``range`` and the active
    seconds removed with an anti-join, so no task holds the whole span.
    """
    active = live_edits.select(F.unix_seconds("proc_ts").alias("second")).distinct()
    bounds = active.agg(F.min("second").alias("lo"), F.max("second").alias("hi")).first()
    if bounds is None or bounds["lo"] is None or bounds["hi"] - bounds["lo"] < 2:
        return spark.createDataFrame([], "proc_time string")
    candidates = spark.range(bounds["lo"] + 1, bounds["hi"]).select(F.col("id").alias("second"))
    return candidates.join(active, "second", "left_anti").select(
        utc_second_text(F.timestamp_seconds("second")).alias("proc_time")
    )
