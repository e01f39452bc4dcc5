"""Read-only queries over a folder of input tables.

Each function takes a ``SparkSession`` and ``data_dir``, a folder holding the
captured input tables as ``<name>.parquet`` (``edit_log``,
``edit_log_updates``, ``edit_stream``, ``keyed_count_lines``), and returns a
lazy DataFrame. The functions only wire sources to operators; the operators
hold the logic and can be applied to any DataFrame with the same columns,
batch or stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.text import utc_instant_text
from editpulse.operators import counts, delivery, detect, episodes, history, lines, monitor, parse, review, words
from editpulse.sources import edit_log as edit_log_source
from editpulse.sources.keyed_counts import (
    keyed_count_rejects as _keyed_count_rejects,
    read_keyed_count_lines,
)
from editpulse.sources.keyed_counts import read_keyed_counts as _read_keyed_counts
from editpulse.sources.messages import read_edit_stream as _read_edit_stream
from editpulse.sources.messages import read_messages


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Inputs -----------------------------------------------------------------


def edit_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return edit_log_source.read_edit_log(spark, table_path(data_dir, "edit_log"))


def edit_log_update_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return edit_log_source.read_edit_log_updates(spark, table_path(data_dir, "edit_log_updates"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "edit_stream"))


def valid_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.validate_edits(edit_log_lines(spark, data_dir))


def live_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.normalize_live_edits(messages(spark, data_dir))


def live_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Usable live edits, each message once, with only ``columns``."""
    return parse.usable_live_edits(messages(spark, data_dir), list(columns))


def live_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.user_edit_counts(live_columns(spark, data_dir, "username", "proc_time"))


def live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.total_edit_counts(live_columns(spark, data_dir, "proc_time"))


def live_flags(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    return detect.flag_bursts(live_user_counts(spark, data_dir), threshold)


def _clock(clock: str | None) -> Column | None:
    return utc_instant_text(F.lit(clock)) if clock is not None else None


# Sources and parsing ------------------------------------------------------


def read_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history lines with their file and byte position, nothing dropped."""
    return edit_log_lines(spark, data_dir)


def read_edit_stream(spark: SparkSession, data_dir: str, topic: str = parse.EDIT_TOPIC) -> DataFrame:
    """Distinct messages of the live edit topic."""
    return _read_edit_stream(messages(spark, data_dir), topic)


def normalize_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history line split into the nine edit columns."""
    return parse.normalize_edits(edit_log_lines(spark, data_dir))


def validate_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid history lines with their true edit instant."""
    return valid_edits(spark, data_dir)


def edit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines that cannot be typed, with the reason."""
    return parse.edit_rejects(edit_log_lines(spark, data_dir))


def normalize_live_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable live messages parsed into edit columns plus the ingest second."""
    return live_edits(spark, data_dir)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live messages of the edit topic that cannot be used, with the reason."""
    return parse.message_rejects(messages(spark, data_dir))


def read_keyed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good ``id,count`` lines of the count files."""
    return _read_keyed_counts(read_keyed_count_lines(spark, table_path(data_dir, "keyed_count_lines")))


def keyed_count_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed count lines with their raw text and reason."""
    return _keyed_count_rejects(read_keyed_count_lines(spark, table_path(data_dir, "keyed_count_lines")))


def sum_keyed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the loaded counts per id (exact text)."""
    return read_keyed_counts(spark, data_dir).groupBy("id").agg(F.sum("count").cast("bigint").alias("count"))


def edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, user and edit time of every valid history line."""
    return history.edit_activity(valid_edits(spark, data_dir))


def edit_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, valid, rejects by reason and repeated lines."""
    return history.edit_log_quality_report(parse.parse_edit_lines(edit_log_lines(spark, data_dir)))


def number_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history line with its 1-based line number within its file."""
    return lines.number_log_lines(edit_log_lines(spark, data_dir))


def stamp_ingest_time(spark: SparkSession, data_dir: str, clock: str | None = None) -> DataFrame:
    """History lines with the UTC ingest second appended (``clock`` as ``yyyy-MM-dd HH:mm:ss``;
    default: now)."""
    return lines.stamp_ingest_time(edit_log_lines(spark, data_dir), _clock(clock))


def history_messages(spark: SparkSession, data_dir: str, clock: str | None = None) -> DataFrame:
    """History lines as stamped messages keyed by line number (see ``replay_history_to_stream``)."""
    return lines.history_messages(edit_log_lines(spark, data_dir), _clock(clock))


# History rollups -------------------------------------------------------------


def article_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.article_monthly_counts(valid_edits(spark, data_dir))


def article_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.article_daily_counts(valid_edits(spark, data_dir))


def user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_daily_counts(valid_edits(spark, data_dir))


def article_id_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.article_id_monthly_counts(valid_edits(spark, data_dir))


def top_articles_by_month(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return history.top_articles_by_month(article_monthly_counts(spark, data_dir), n)


def top_editors_by_month(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return history.top_editors_by_month(valid_edits(spark, data_dir), n)


def user_baseline(spark: SparkSession, data_dir: str, grain: str = "1 second") -> DataFrame:
    return history.user_baseline(valid_edits(spark, data_dir), grain)


def baseline_backtest(spark: SparkSession, data_dir: str, factor: float = 1, default_threshold: int = 100) -> DataFrame:
    """What the baseline detector would have flagged in each month, knowing only the months before."""
    return detect.baseline_backtest(valid_edits(spark, data_dir), factor, default_threshold)


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the editors who started in a month are active in each later month."""
    return history.editor_retention(valid_edits(spark, data_dir))


def history_burst_flags(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    return history.history_burst_flags(valid_edits(spark, data_dir), threshold)


def article_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.article_title_changes(valid_edits(spark, data_dir))


def revid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revid_conflicts(parse.parse_edit_lines(edit_log_lines(spark, data_dir)))


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.title_words(valid_edits(spark, data_dir))


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.title_word_counts(valid_edits(spark, data_dir))


def peer_review_candidates(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return review.peer_review_candidates(valid_edits(spark, data_dir), n)


def approx_distinct_articles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.approx_distinct_articles_by_month(valid_edits(spark, data_dir))


# Live counts and detection ---------------------------------------------------


def total_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_totals(spark, data_dir)


def user_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_user_counts(spark, data_dir)


def arrival_window_totals(spark: SparkSession, data_dir: str, window: str = "500 milliseconds") -> DataFrame:
    return counts.arrival_window_totals(live_columns(spark, data_dir, "proc_time", "arrival_ts"), window)


def arrival_window_user_counts(spark: SparkSession, data_dir: str, window: str = "1 second") -> DataFrame:
    return counts.arrival_window_user_counts(
        live_columns(spark, data_dir, "username", "proc_time", "arrival_ts"), window
    )


def stored_user_counts_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.latest_partial_counts(arrival_window_user_counts(spark, data_dir))


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.merge_partial_counts(arrival_window_user_counts(spark, data_dir))


def flags_as_coded(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    return detect.flags_as_coded(arrival_window_user_counts(spark, data_dir), threshold)


def flag_bursts(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    return live_flags(spark, data_dir, threshold)


def flag_subsecond_bursts(
    spark: SparkSession, data_dir: str, window: str = "500 milliseconds", threshold: int = 50
) -> DataFrame:
    return detect.flag_subsecond_bursts(
        live_columns(spark, data_dir, "username", "proc_time", "arrival_ts"), window, threshold
    )


def flag_against_baseline(
    spark: SparkSession, data_dir: str, factor: float = 1, default_threshold: int = 100
) -> DataFrame:
    return detect.flag_against_baseline(
        live_user_counts(spark, data_dir), user_baseline(spark, data_dir), factor, default_threshold
    )


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.detector_comparison(live_user_counts(spark, data_dir), user_baseline(spark, data_dir))


def flag_counts_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.flag_counts_by_threshold(live_user_counts(spark, data_dir))


def burst_episodes(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    return episodes.burst_episodes(live_flags(spark, data_dir, threshold))


def flag_summary_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.flag_summary_by_user(live_flags(spark, data_dir))


def new_user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.new_user_bursts(live_flags(spark, data_dir), valid_edits(spark, data_dir))


def flagged_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.flagged_user_profiles(live_flags(spark, data_dir), valid_edits(spark, data_dir))


def event_time_throughput(spark: SparkSession, data_dir: str, window: str = "5 seconds") -> DataFrame:
    return counts.event_time_throughput(live_edits_with_instant(spark, data_dir), window)


def live_edits_with_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable live edits with the edit instant ``rev_ts`` (NULL when the edit time is invalid)."""
    return live_columns(spark, data_dir, "rev_ts")


def approx_distinct_editors_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.approx_distinct_editors_per_second(live_columns(spark, data_dir, "username", "proc_time"))


def approx_user_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.approx_count_quantiles(live_user_counts(spark, data_dir))


def ingest_lag_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.ingest_lag_by_second(live_columns(spark, data_dir, "proc_time", "proc_ts", "arrival_ts"))


def silent_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.silent_seconds(spark, live_columns(spark, data_dir, "proc_ts"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.duplicate_deliveries(messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.offset_gaps(messages(spark, data_dir))


# Monitoring --------------------------------------------------------------------


def latest_flags(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return monitor.latest_flags(live_flags(spark, data_dir), n)


def latest_flagged_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.latest_flagged_user(live_flags(spark, data_dir))


def latest_flagged_user_activity(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    user_counts = live_user_counts(spark, data_dir)
    return monitor.latest_flagged_user_activity(detect.flag_bursts(user_counts), user_counts, n)


def recent_user_activity(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return monitor.recent_user_activity(live_user_counts(spark, data_dir), n)


def total_trend(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return monitor.total_trend(live_totals(spark, data_dir), n)


def trend_range(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return monitor.trend_range(total_trend(spark, data_dir, n))


def activity_histogram(spark: SparkSession, data_dir: str, n: int = 10, bins: int = 10) -> DataFrame:
    return monitor.activity_histogram(recent_user_activity(spark, data_dir, n), bins)


def user_activity(spark: SparkSession, data_dir: str, username: str) -> DataFrame:
    return monitor.user_activity(live_user_counts(spark, data_dir), username)


def busiest_ingest_seconds(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return monitor.busiest_ingest_seconds(live_totals(spark, data_dir), n)


def unexpected_traffic(spark: SparkSession, data_dir: str, factor: float = 2) -> DataFrame:
    """Minutes whose live edits are far above those of the ten minutes before."""
    return monitor.unexpected_traffic(live_columns(spark, data_dir, "proc_ts"), factor)


def top_live_editors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return monitor.top_live_editors(live_user_counts(spark, data_dir), n)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    user_counts = live_user_counts(spark, data_dir)
    return monitor.dashboard_refresh(live_totals(spark, data_dir), detect.flag_bursts(user_counts), user_counts)
