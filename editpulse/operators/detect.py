"""Burst detectors and the reviews built on their flags.

The default detector flags a user-second whose count is strictly above a
fixed threshold (100). The baseline detector compares each count with the
user's own historical mean per active bucket: it flags when
``count * active_buckets > factor * total_edits``, which avoids division, and
falls back to a fixed threshold for users without history.

Joins with history meet one row per user: history is counted per user and
bucket before any shuffle, then joined with the flagged users. No side is forced into a broadcast; AQE
converts a join to a broadcast only when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.text import utc_second_text
from editpulse.operators.counts import arrival_window_user_counts
from editpulse.operators.history import user_history_stats

GLOBAL_ID = "a"
FLAG_COLUMNS = ["global_id", "proc_time", "username", "count"]
CANDIDATE_THRESHOLDS = (50, 75, 100, 150, 200)


def _flag_rows(df: DataFrame) -> DataFrame:
    return df.select(F.lit(GLOBAL_ID).alias("global_id"), "proc_time", "username", "count")


def flag_bursts(user_counts: DataFrame, threshold: int = 100) -> DataFrame:
    """User-seconds with a count strictly above ``threshold``."""
    return _flag_rows(user_counts.filter(F.col("count") > threshold))


def _baseline_rule(factor: float, default_threshold: int) -> Column:
    with_history = F.col("count") * F.col("active_buckets") > F.lit(factor) * F.col("total_edits")
    return F.when(F.col("total_edits").isNotNull(), with_history).otherwise(
        F.col("count") > default_threshold
    )


def flag_against_baseline(
    user_counts: DataFrame,
    baseline: DataFrame,
    factor: float = 1,
    default_threshold: int = 100,
) -> DataFrame:
    """User-seconds above the user's own historical mean, or above ``default_threshold``
    for users without a baseline row. Users match exactly (case-sensitive)."""
    joined = user_counts.join(
        baseline.select("username", "total_edits", "active_buckets"), "username", "left"
    )
    return _flag_rows(joined.filter(_baseline_rule(factor, default_threshold)))


def detector_comparison(
    user_counts: DataFrame,
    baseline: DataFrame,
    threshold: int = 100,
    factor: float = 1,
    default_threshold: int = 100,
) -> DataFrame:
    """User-seconds flagged by either detector, with one boolean per detector."""
    joined = user_counts.join(
        baseline.select("username", "total_edits", "active_buckets"), "username", "left"
    )
    judged = joined.select(
        "username",
        "proc_time",
        "count",
        (F.col("count") > threshold).alias("fixed_flag"),
        F.coalesce(_baseline_rule(factor, default_threshold), F.lit(False)).alias("baseline_flag"),
    )
    return judged.filter(F.col("fixed_flag") | F.col("baseline_flag"))


def baseline_backtest(edits: DataFrame, factor: float = 1, default_threshold: int = 100) -> DataFrame:
    """What the baseline detector would have flagged in each month of history, knowing only the months before.

    Returns ``month, user_seconds, new_user_seconds`` (of users without earlier
    edits), ``baseline_flags`` and ``fixed_flags`` (over 100 edits). A user's
    seconds are counted by their number of edits, so few rows meet the baseline.
    """
    month = F.substring(utc_second_text(F.col("rev_ts")), 1, 7).alias("month")
    seconds = edits.groupBy("username", month, F.unix_seconds("rev_ts")).agg(F.count(F.lit(1)).alias("count"))
    alike = seconds.groupBy("username", "month", "count").agg(F.count(F.lit(1)).alias("n"))
    months = alike.groupBy("username", "month").agg(F.sum(F.col("count") * F.col("n")).alias("edits"), F.sum("n").alias("seconds"))
    before = Window.partitionBy("username").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    baseline = months.select(
        "username", "month", F.sum("edits").over(before).alias("total_edits"), F.sum("seconds").over(before).alias("active_buckets")
    )

    def seconds_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    return alike.join(baseline, ["username", "month"]).groupBy("month").agg(
        F.sum("n").alias("user_seconds"),
        seconds_where(F.col("total_edits").isNull()).alias("new_user_seconds"),
        seconds_where(_baseline_rule(factor, default_threshold)).alias("baseline_flags"),
        seconds_where(F.col("count") > 100).alias("fixed_flags"),
    )


def flags_as_coded(window_user_counts: DataFrame, threshold: int = 100) -> DataFrame:
    """Flags raised on partial arrival-window counts (a burst split over two windows is missed)."""
    return window_user_counts.filter(F.col("count") > threshold).select(
        "window_start", F.lit(GLOBAL_ID).alias("global_id"), "proc_time", "username", "count"
    )


def flag_subsecond_bursts(
    live_edits: DataFrame, window: str = "500 milliseconds", threshold: int = 50
) -> DataFrame:
    """Users with more than ``threshold`` edits of one ingest second arriving in one short window."""
    return flags_as_coded(arrival_window_user_counts(live_edits, window), threshold)


def flag_counts_by_threshold(
    user_counts: DataFrame, thresholds: tuple[int, ...] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """For each candidate threshold: flagged user-seconds and distinct flagged users.

    One pass: rows at or below the smallest threshold are dropped first, then
    every threshold is evaluated as a conditional aggregate.
    """
    candidates = user_counts.filter(F.col("count") > min(thresholds))
    aggs = []
    for t in thresholds:
        aggs.append(F.count(F.when(F.col("count") > t, F.lit(1))).alias(f"s_{t}"))
        aggs.append(F.count_distinct(F.when(F.col("count") > t, F.col("username"))).alias(f"u_{t}"))
    wide = candidates.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast("bigint").alias("threshold"),
                F.col(f"s_{t}").alias("flagged_seconds"),
                F.col(f"u_{t}").alias("flagged_users"),
            )
            for t in thresholds
        ]
    )
    return wide.select(F.inline(rows))


def flag_summary_by_user(flags: DataFrame) -> DataFrame:
    """Per flagged user: number of flags, first and last flagged second, peak and total."""
    return flags.groupBy("username").agg(
        F.count(F.lit(1)).alias("flagged_seconds"),
        F.min("proc_time").alias("first_flag"),
        F.max("proc_time").alias("last_flag"),
        F.max("count").alias("max_count"),
        F.sum("count").alias("flagged_edits"),
    )


def new_user_bursts(flags: DataFrame, edits: DataFrame) -> DataFrame:
    """Flags of users who have no valid history line at all."""
    history_users = edits.select("username").distinct()
    return flags.join(history_users, "username", "left_anti").select(*FLAG_COLUMNS)


def flagged_user_profiles(flags: DataFrame, edits: DataFrame, grain: str = "1 second") -> DataFrame:
    """Each flagged user beside their history baseline, volume and first/last edit.

    History is aggregated to one row per user before the join, so a busy account's
    lines are never shuffled; new accounts get NULL history columns.
    """
    flagged = flags.groupBy("username").agg(F.max("count").alias("max_count"))
    return flagged.join(user_history_stats(edits, grain), "username", "left").select(
        "username",
        "max_count",
        F.col("count").alias("baseline_count"),
        "total_edits",
        "active_buckets",
        "first_edit",
        "last_edit",
    )
