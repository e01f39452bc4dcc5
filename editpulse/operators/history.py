"""Rollups over valid history edits.

All rollups group on text slices of the edit-time token (``date`` and its first
seven characters for the month), exactly as written, so an edit stamped
``2006-08-31T23:30:00-0730`` counts on 2006-08-31 even though its instant is on
the next UTC day. Counts are per line: a repeated line counts twice.

Every aggregation here is a hash aggregate with a map-side partial step, so
a heavily skewed user or article (one bot account can hold a tenth of all
lines) is reduced to one row per task before the shuffle. Top-k per group
uses ``row_number`` with a filter, which Spark plans as a partial
``WindowGroupLimit`` before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.text import bucket_start, strip_trailing, utc_second_text

GLOBAL_ID = "a"


def _month(date: str = "date") -> Column:
    return F.substring(F.col(date), 1, 7)


def _count() -> Column:
    return F.count(F.lit(1)).alias("count")


def article_monthly_counts(edits: DataFrame) -> DataFrame:
    """Edits per article title per ``yyyy-MM`` of the edit-time token."""
    return edits.groupBy("arttitle", _month().alias("month")).agg(_count())


def article_daily_counts(edits: DataFrame) -> DataFrame:
    """Edits per article title per ``yyyy-MM-dd`` of the edit-time token."""
    return edits.groupBy("arttitle", F.col("date").alias("day")).agg(_count())


def user_daily_counts(edits: DataFrame) -> DataFrame:
    """Edits per user per ``yyyy-MM-dd`` of the edit-time token."""
    return edits.groupBy("username", F.col("date").alias("day")).agg(_count())


def article_id_monthly_counts(edits: DataFrame) -> DataFrame:
    """Edits per article id per month, so a renamed article counts as one."""
    return edits.groupBy("artid", _month().alias("month")).agg(_count())


def top_per_group(
    df: DataFrame, group: str, order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group under a total order, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_articles_by_month(monthly_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most edited titles of each month; ties broken by title in binary order."""
    ranked = top_per_group(
        monthly_counts, "month", [F.col("count").desc(), F.col("arttitle").asc()], n
    )
    return ranked.select("month", "rank", "arttitle", "count")


def top_editors_by_month(edits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most edits in each month; ties broken by user name."""
    counts = edits.groupBy(_month().alias("month"), "username").agg(_count())
    ranked = top_per_group(counts, "month", [F.col("count").desc(), F.col("username").asc()], n)
    return ranked.select("month", "rank", "username", "count")


def user_history_stats(edits: DataFrame, grain: str = "1 second") -> DataFrame:
    """Per user: mean edits per active bucket plus volume and first/last edit.

    Buckets are epoch-aligned UTC intervals of ``rev_ts`` of size ``grain``.
    ``count`` is ``floor(total_edits / active_buckets)``.
    """
    per_bucket = edits.groupBy("username", bucket_start(F.col("rev_ts"), grain).alias("bucket")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.min("rev_ts").alias("first_edit"),
        F.max("rev_ts").alias("last_edit"),
    )
    per_user = per_bucket.groupBy("username").agg(
        F.sum("edits").alias("total_edits"),
        F.count(F.lit(1)).alias("active_buckets"),
        F.min("first_edit").alias("first_edit"),
        F.max("last_edit").alias("last_edit"),
    )
    return per_user.select(
        "username",
        F.expr("total_edits div active_buckets").alias("count"),
        "total_edits",
        "active_buckets",
        "first_edit",
        "last_edit",
    )


def user_baseline(edits: DataFrame, grain: str = "1 second") -> DataFrame:
    """Each user's average edits per active bucket: the per-user detector threshold."""
    return user_history_stats(edits, grain).select(
        "username", "count", "total_edits", "active_buckets"
    )


def hourly_profile(edits: DataFrame) -> DataFrame:
    """Each user's edits, active seconds and mean edits per active second in each UTC hour of the day."""
    seconds = edits.groupBy("username", F.unix_seconds("rev_ts").alias("second")).agg(_count())
    hour = F.pmod(F.expr("floor(second / 3600)"), F.lit(24)).cast("int").alias("hour")
    return seconds.groupBy("username", hour).agg(
        F.sum("count").alias("total_edits"),
        F.count(F.lit(1)).alias("active_seconds"),
        (F.sum("count") / F.count(F.lit(1))).alias("mean_edits"),
    )


def editor_retention(edits: DataFrame) -> DataFrame:
    """``cohort, months_later, users``: how many who started in a month edit in each later one.

    Months are UTC calendar months of ``rev_ts``. Edits are reduced to one row
    per user and month before a user's months meet.
    """
    month = F.substring(utc_second_text(F.col("rev_ts")), 1, 7).alias("month")
    active = edits.select("username", month).distinct()
    first = F.min("month").over(Window.partitionBy("username")).alias("cohort")

    def number(text: str) -> Column:
        return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int")

    later = (number("month") - number("cohort")).alias("months_later")
    return active.select("month", first).groupBy("cohort", later).agg(F.count(F.lit(1)).alias("users"))


def history_burst_flags(edits: DataFrame, threshold: int = 100) -> DataFrame:
    """Users with more than ``threshold`` edits in one UTC second of edit time."""
    per_second = edits.groupBy("username", F.unix_seconds("rev_ts").alias("second")).agg(_count())
    return per_second.filter(F.col("count") > threshold).select(
        F.lit(GLOBAL_ID).alias("global_id"),
        utc_second_text(F.timestamp_seconds("second")).alias("edit_second"),
        "username",
        "count",
    )


def article_title_changes(edits: DataFrame) -> DataFrame:
    """Every (article id, title) pair of articles that appear under two or more titles."""
    pairs = edits.groupBy("artid", "arttitle").agg(
        F.count(F.lit(1)).alias("edits"),
        F.min("rev_ts").alias("first_edit"),
        F.max("rev_ts").alias("last_edit"),
    )
    titles = F.count(F.lit(1)).over(Window.partitionBy("artid"))
    return (
        pairs.withColumn("titles", titles)
        .filter(F.col("titles") >= 2)
        .select("artid", "arttitle", "edits", "first_edit", "last_edit")
    )


def revid_conflicts(parsed_lines: DataFrame) -> DataFrame:
    """Revision ids whose valid lines carry two or more different texts.

    Input is ``parse_edit_lines`` output. Texts are compared after trailing
    whitespace is removed, so exact repeats alone are not a conflict.
    """
    texts = (
        parsed_lines.filter(F.col("reason").isNull())
        .groupBy("revid", strip_trailing(F.col("value")).alias("text"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        texts.groupBy("revid")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("lines").alias("lines"))
        .filter(F.col("versions") >= 2)
    )


def edit_activity(edits: DataFrame) -> DataFrame:
    """Narrow what-who-when view: title, user and edit time as written."""
    return edits.select("arttitle", "username", F.col("revtime").alias("time"))


def edit_log_quality_report(parsed_lines: DataFrame) -> DataFrame:
    """Per dump file: lines read, valid lines, rejects by reason and repeated lines.

    A line is repeated when its exact text already occurred earlier in the same
    file, so per distinct text all occurrences but one are repeats.
    """
    per_text = parsed_lines.groupBy("src_file", "value", "reason").agg(
        F.count(F.lit(1)).alias("n")
    )

    def by_reason(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    return per_text.groupBy("src_file").agg(
        F.sum("n").alias("lines"),
        by_reason(F.col("reason").isNull()).alias("valid"),
        by_reason(F.col("reason") == "field_count").alias("field_count"),
        by_reason(F.col("reason") == "bad_timestamp").alias("bad_timestamp"),
        F.sum(F.col("n") - F.lit(1)).alias("repeated"),
    )


def approx_distinct_articles_by_month(edits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct article ids per month from mergeable HLL sketches.

    ``lg_config_k=14`` gives a relative standard error near 0.8 %; small months
    are counted exactly by the sketch's list mode.
    """
    return edits.groupBy(_month().alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("artid", lg_config_k)).cast("double").alias("articles")
    )
