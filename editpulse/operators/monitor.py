"""Monitoring queries over stored totals, user counts and flags.

"Latest" always means a total order: ``proc_time`` descending, then
``username`` ascending in binary order. ``proc_time`` is fixed-width
``yyyy-MM-dd HH:mm:ss`` text, so it sorts the same as the instant.

Global top-n queries plan as ``TakeOrderedAndProject`` (each task keeps its
own top n, then one merge of at most n rows per task). Per-user top-n uses
``row_number`` under a filter, which Spark runs as a partial window group
limit before the shuffle, so a very active user never sends more than n rows
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.text import utc_second_text

TREND_MINUTES = 10


def latest_order() -> list[Column]:
    """Newest first: ``proc_time`` descending, then ``username`` ascending."""
    return [F.col("proc_time").desc(), F.col("username").asc()]


def _numbered(df: DataFrame, order: list[Column], n: int, name: str) -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based ``name`` column.

    The numbering window runs over at most ``n`` rows (after the limit).
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def latest_flags(flags: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest flag rows; a user may appear more than once."""
    return _numbered(flags, latest_order(), n, "position").select(
        "position", "proc_time", "username", "count"
    )


def latest_flagged_user(flags: DataFrame) -> DataFrame:
    """At most one row: the user of the newest flag."""
    return flags.orderBy(*latest_order()).limit(1).select("username")


def latest_flagged_user_activity(flags: DataFrame, user_counts: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` per-second counts of the most recently flagged user.

    The user is one row at most (a proven bound), so it is broadcast into a
    semi-join; counts after the flag are included.
    """
    user = F.broadcast(latest_flagged_user(flags))
    return (
        user_counts.join(user, "username", "left_semi")
        .orderBy(F.col("proc_time").desc())
        .limit(n)
        .select("username", "proc_time", "count")
    )


def recent_user_activity(user_counts: DataFrame, n: int = 10) -> DataFrame:
    """For every user, the ``n`` newest active seconds, numbered from 1 (newest)."""
    w = Window.partitionBy("username").orderBy(F.col("proc_time").desc())
    return (
        user_counts.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("username", "position", "proc_time", "count")
    )


def total_trend(totals: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest per-second totals, newest first; silent seconds are not filled in."""
    return totals.orderBy(F.col("proc_time").desc()).limit(n).select("proc_time", "count")


def trend_range(trend: DataFrame) -> DataFrame:
    """Chart range of a trend: ``lo = min(0, min_count)``, ``hi = max(50, 1.3 * max_count)``.

    One row; all NULL when the trend is empty.
    """
    stats = trend.agg(F.min("count").alias("min_count"), F.max("count").alias("max_count"))
    lo = F.when(F.col("min_count").isNotNull(), F.least(F.lit(0.0), F.col("min_count").cast("double")))
    hi = F.when(
        F.col("max_count").isNotNull(),
        F.greatest(F.lit(50.0), F.lit(1.3) * F.col("max_count").cast("double")),
    )
    return stats.select("min_count", "max_count", lo.alias("lo"), hi.alias("hi"))


def activity_histogram(recent_activity: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of each user's recent counts, one row per (user, bin).

    Bins span ``[m, M]`` (``[m - 0.5, m + 0.5]`` when all values are equal);
    a value goes to bin ``floor(bins * (v - m) / (M - m))`` and ``M`` to the
    last bin. Edges are computed from exact integers and rounded once. The
    values per user are bounded by the recent-activity limit, so they are
    gathered into one array and binned with higher-order functions.
    """
    per_user = recent_activity.groupBy("username").agg(
        F.collect_list("count").alias("vals"),
        F.min("count").alias("m"),
        F.max("count").alias("big_m"),
    )
    m, big_m, b = F.col("m"), F.col("big_m"), F.col("bin")
    span = big_m - m
    equal = span == 0

    def bin_of(v: Column) -> Column:
        # Integer floor division: the numerator minus its remainder divides exactly.
        scaled = F.lit(bins) * (v - m)
        quotient = ((scaled - F.pmod(scaled, span)) / span).cast("int")
        return F.when(equal, F.lit(bins // 2)).otherwise(F.least(quotient, F.lit(bins - 1)))

    lo = F.when(equal, (F.lit(2 * bins) * m - F.lit(bins) + F.lit(2) * b) / F.lit(2.0 * bins)).otherwise(
        (F.lit(bins) * m + b * span) / F.lit(float(bins))
    )
    hi = F.when(
        equal, (F.lit(2 * bins) * m - F.lit(bins) + F.lit(2) * (b + 1)) / F.lit(2.0 * bins)
    ).otherwise((F.lit(bins) * m + (b + 1) * span) / F.lit(float(bins)))
    exploded = per_user.select("username", "vals", "m", "big_m", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return exploded.select(
        "username",
        F.col("bin").cast("int").alias("bin"),
        lo.cast("double").alias("lo"),
        hi.cast("double").alias("hi"),
        F.size(F.filter("vals", lambda v: bin_of(v) == b)).cast("bigint").alias("n"),
    )


def user_activity(user_counts: DataFrame, username: str) -> DataFrame:
    """All per-second counts of one user, matched exactly as a literal."""
    return user_counts.filter(F.col("username") == F.lit(username)).select(
        "username", "proc_time", "count"
    )


def busiest_ingest_seconds(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` seconds with the most edits, ranked by count then earliest second."""
    order = [F.col("count").desc(), F.col("proc_time").asc()]
    return _numbered(totals, order, n, "rank").select("rank", "proc_time", "count")


def top_live_editors(user_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most live edits, with their number of active seconds."""
    per_user = user_counts.groupBy("username").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("active_seconds")
    )
    order = [F.col("total").desc(), F.col("username").asc()]
    return _numbered(per_user, order, n, "rank").select("rank", "username", "total", "active_seconds")


def preview(df: DataFrame, order: list[Column], n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a table in a stated order, numbered from 1."""
    return _numbered(df, order, n, "position")


def preview_edits(edit_table: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows of the edit table with the smallest revision id, compared as numbers."""
    order = [F.col("revid").try_cast("decimal(38,0)").asc(), F.col("revid").asc()]
    return preview(edit_table, order, n).select("position", "revid", "arttitle", "revtime", "username")


def dashboard_refresh(
    totals: DataFrame,
    flags: DataFrame,
    user_counts: DataFrame,
    trend_rows: int = 200,
    flag_rows: int = 5,
    drilldown_rows: int = 10,
) -> DataFrame:
    """One refresh of the monitoring panels as a single result.

    ``panel`` is ``trend`` (newest totals), ``flags`` (newest flags) or
    ``drilldown`` (newest counts of the latest flagged user); ``position``
    numbers rows within a panel, newest first.
    """
    trend = _numbered(totals, [F.col("proc_time").desc()], trend_rows, "position").select(
        F.lit("trend").alias("panel"),
        "position",
        "proc_time",
        F.lit(None).cast("string").alias("username"),
        "count",
    )
    newest_flags = latest_flags(flags, flag_rows).select(
        F.lit("flags").alias("panel"), "position", "proc_time", "username", "count"
    )
    drill = latest_flagged_user_activity(flags, user_counts, drilldown_rows)
    drilldown = drill.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("proc_time").desc()))
    ).select(F.lit("drilldown").alias("panel"), "position", "proc_time", "username", "count")
    return trend.unionByName(newest_flags).unionByName(drilldown)


def unexpected_traffic(live_edits: DataFrame, factor: float = 2) -> DataFrame:
    """``minute, count, trend_edits``: minutes with over ``factor`` times the mean edits of the ten before.

    Reads ``proc_ts``. Each minute's edits also go to the ten minutes that
    follow, whose trend they are part of, so no window runs over all minutes.
    The first ten minutes of all have no full trend and are never reported.
    """
    counts = live_edits.groupBy(F.expr("unix_seconds(proc_ts) div 60").alias("minute")).agg(F.count("*").alias("count"))
    zero = F.lit(0).cast("long")
    ahead = F.explode(F.sequence(F.col("minute") + 1, F.col("minute") + TREND_MINUTES)).alias("minute")
    shares = counts.select("minute", "count", zero.alias("trend")).unionByName(
        counts.select(ahead, zero.alias("count"), F.col("count").alias("trend"))
    )
    minutes = shares.groupBy("minute").agg(F.sum("count").alias("count"), F.sum("trend").alias("trend_edits"))
    high = minutes.filter((F.col("count") > 0) & (TREND_MINUTES * F.col("count") > factor * F.col("trend_edits")))
    first = F.broadcast(counts.agg(F.min("minute").alias("first")))  # a single row
    return high.join(first, F.col("minute") >= F.col("first") + TREND_MINUTES).select(
        F.substring(utc_second_text(F.timestamp_seconds(F.col("minute") * 60)), 1, 16).alias("minute"), "count", "trend_edits"
    )
