"""Jobs that write tables or run streams, each as a function of ``(spark, data_dir)``.

Each function runs its job over the input tables in ``data_dir`` and returns
the resulting table read back. Output goes to ``root``; by default a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``), so
separate runs never mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.operators import coordination, core, monitor
from editpulse.operators.parse import EDIT_COLUMNS, EDIT_TOPIC, VALID_EDIT_COLUMNS, parse_edit_lines
from editpulse.plans import batch, history_jobs
from editpulse.plans.history_jobs import (
    REJECT_SCHEMA,
    VALID,
    HistoryTables,
    apply_history_updates,
    edit_table,
    load_history,
    quarantine_rejects,
    run_history_batch,
    stage_parsed_lines,
    write_user_baseline,
)
from editpulse.session import new_run_folder
from editpulse.sinks.catalog import HISTORY_TABLES, LIVE_TABLES, create_tables
from editpulse.sinks.messages import publish_messages
from editpulse.sinks.tables import read_table, table_exists, upsert
from editpulse.sources.keyed_counts import parse_keyed_counts, read_keyed_count_lines
from editpulse.sources.messages import read_message_stream
from editpulse.streaming import live, replay

ACCOUNT_OVERVIEW = """
    SELECT username, sum(history_edits) AS history_edits, sum(live_edits) AS live_edits,
           sum(flagged_seconds) AS flagged_seconds
    FROM (
        SELECT username, count(*) AS history_edits, 0L AS live_edits, 0L AS flagged_seconds
        FROM {database}.current_edits GROUP BY username
        UNION ALL SELECT username, 0L, sum(count), 0L FROM {database}.current_user_counts GROUP BY username
        UNION ALL SELECT username, 0L, 0L, count(*) FROM {database}.current_flags GROUP BY username
    )
    GROUP BY username"""


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or new_run_folder(spark, name)


# Validation and quarantine ------------------------------------------------------------


def validate_edits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Type every history line once: rejects go to the quarantine table, valid edits are returned.

    The parsed lines of the run are kept under ``root/_runs`` (partitioned by
    status), so the returned valid edits are read from there, not re-parsed.
    """
    tables = HistoryTables(_root(spark, root, "history"))
    staged = stage_parsed_lines(batch.edit_log_lines(spark, data_dir), f"{tables.run_folder()}/parsed_lines")
    quarantine_rejects(staged, tables.edit_rejects)
    return staged.filter(F.col("status") == VALID).select(*VALID_EDIT_COLUMNS)


def edit_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the quarantine table of history lines that cannot be typed; return it."""
    tables = HistoryTables(_root(spark, root, "history"))
    parsed = parse_edit_lines(batch.edit_log_lines(spark, data_dir))
    quarantine_rejects(parsed.withColumn("status", F.coalesce("reason", F.lit(VALID))), tables.edit_rejects)
    return read_table(spark, tables.edit_rejects, ["src_file", "byte_offset", "value", "reason"], REJECT_SCHEMA)


def message_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the quarantine table of unusable live messages, keyed by message; return it."""
    path = f"{_root(spark, root, 'live')}/message_rejects"
    upsert(batch.message_rejects(spark, data_dir), path, keys=["partition_id", "msg_offset"])
    return read_table(spark, path, ["partition_id", "msg_offset", "value", "reason"])


def read_keyed_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the count files: malformed lines are set aside with their raw text, good rows returned."""
    root = _root(spark, root, "counts")
    parsed = parse_keyed_counts(read_keyed_count_lines(spark, batch.table_path(data_dir, "keyed_count_lines")))
    with_status = parsed.withColumn("status", F.coalesce(F.col("reason"), F.lit(VALID)))
    staging = f"{root}/_runs/{uuid.uuid4().hex}/parsed_counts"
    with_status.write.partitionBy("status").parquet(staging)
    staged = spark.read.parquet(staging)
    upsert(
        staged.filter(F.col("status") != VALID).select("src_file", "byte_offset", "value", "reason"),
        f"{root}/keyed_count_rejects",
        keys=["src_file", "byte_offset"],
    )
    return staged.filter(F.col("status") == VALID).select("src_file", "byte_offset", "id", "count")


# History -------------------------------------------------------------------------


def load_edit_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the history dump into the edit table keyed by revision id; return the table."""
    tables = load_history(batch.edit_log_lines(spark, data_dir), _root(spark, root, "history"))
    return edit_table(spark, tables).select(*EDIT_COLUMNS, "rev_ts")


def _history_with_updates(spark: SparkSession, data_dir: str, root: str | None) -> HistoryTables:
    tables = load_history(batch.edit_log_lines(spark, data_dir), _root(spark, root, "history"))
    return apply_history_updates(batch.edit_log_update_lines(spark, data_dir), tables.root)


def upsert_edit_history_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the dump, then merge the later loads; return the edit table with ``load_id``."""
    tables = _history_with_updates(spark, data_dir, root)
    return edit_table(spark, tables)


def current_edits_by_sql(
    spark: SparkSession, data_dir: str, root: str | None = None, database: str = "edit_history"
) -> DataFrame:
    """Load the dump and the later loads, declare the tables, and read the current edits through SQL.

    An earlier declaration of ``database`` is replaced; its data stays.
    """
    tables = _history_with_updates(spark, data_dir, root)
    create_tables(spark, database, tables.root, reset=True)
    return spark.table(f"`{database}`.current_edits")


def changed_revisions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Revisions whose title, user or time the later loads changed, old and new values."""
    tables = _history_with_updates(spark, data_dir, root)
    return history_jobs.changed_revisions(spark, tables)


def article_monthly_counts_after_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Revisions per title and month over the merged edit table."""
    tables = _history_with_updates(spark, data_dir, root)
    history_jobs.refresh_counts(spark, tables)
    return history_jobs.monthly_revisions(spark, tables)


def refresh_history_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the dump, then the later loads, and bring all counts and thresholds up to date after each.

    Returns the stored edits per user and day.
    """
    tables = load_history(batch.edit_log_lines(spark, data_dir), _root(spark, root, "history"))
    history_jobs.refresh_counts(spark, tables)
    apply_history_updates(batch.edit_log_update_lines(spark, data_dir), tables.root)
    history_jobs.refresh_counts(spark, tables, since=1)
    return history_jobs.daily_revisions(spark, tables)


def withdraw_history_load(spark: SparkSession, data_dir: str, load_id: int = 6, root: str | None = None) -> DataFrame:
    """Load the dump and the later loads, then take back load ``load_id``; return the edit table."""
    tables = _history_with_updates(spark, data_dir, root)
    history_jobs.refresh_counts(spark, tables)
    return edit_table(spark, history_jobs.withdraw_load(spark, tables.root, load_id))


def repair_rejected_edits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the dump, then add the rejected lines that are only badly written; return these."""
    tables = load_history(batch.edit_log_lines(spark, data_dir), _root(spark, root, "history"))
    return history_jobs.repair_rejected_edits(spark, tables.root)


def archive_live_edits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the dump and add the captured live edits; return the edit table."""
    tables = load_history(batch.edit_log_lines(spark, data_dir), _root(spark, root, "history"))
    messages = batch.messages(spark, data_dir).filter(F.col("topic") == EDIT_TOPIC)
    history_jobs.archive_live_edits(messages, tables.root)
    return edit_table(spark, tables).select(*EDIT_COLUMNS, "rev_ts")


def core_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user of the dump sits among users who edit many articles that such users edit."""
    return core.core_editors(batch.valid_edits(spark, data_dir))


def coordinated_accounts(spark: SparkSession, data_dir: str, seconds: int = 60, articles: int = 3) -> DataFrame:
    """Groups of accounts that edit the same articles within ``seconds``, on ``articles`` articles or more."""
    edits = batch.live_columns(spark, data_dir, "username", "artid", "proc_ts")
    return coordination.coordinated_accounts(edits, seconds, articles)


def history_batch_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the history batch job; return the stored article monthly counts."""
    tables = run_history_batch(batch.edit_log_lines(spark, data_dir), _root(spark, root, "history"))
    return read_table(spark, tables.article_monthly_counts, ["arttitle", "month", "count"])


def build_user_baseline(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the per-user threshold table from history; return it."""
    tables = write_user_baseline(batch.edit_log_lines(spark, data_dir), _root(spark, root, "history"))
    return read_table(spark, tables.user_baseline, ["username", "count", "total_edits", "active_buckets"])


def baseline_hourly_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each user's edit rate by UTC hour of day from history; return the table."""
    tables = history_jobs.write_hourly_profile(batch.edit_log_lines(spark, data_dir), _root(spark, root, "history"))
    return read_table(spark, tables.hourly_profile)


def preview_edits(spark: SparkSession, data_dir: str, n: int = 10, root: str | None = None) -> DataFrame:
    """The first ``n`` rows of the edit table by numeric revision id; loads the history where ``root`` has no table."""
    if root and table_exists(spark, HistoryTables(root).edits):
        return monitor.preview_edits(edit_table(spark, HistoryTables(root)), n)
    return monitor.preview_edits(load_edit_history(spark, data_dir, root), n)


def replay_history_to_stream(
    spark: SparkSession,
    data_dir: str,
    clock: str | None = None,
    topic: str = EDIT_TOPIC,
    bootstrap_servers: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Publish the history dump as stamped messages keyed by line number.

    Without brokers the message values are written as text under ``root``.
    Returns the published ``src_file, key, value`` rows.
    """
    out = _root(spark, root, "replay")
    messages = batch.history_messages(spark, data_dir, clock)
    staged = f"{out}/messages"
    messages.write.mode("overwrite").parquet(staged)
    published = spark.read.parquet(staged)
    publish_messages(published, topic, bootstrap_servers, None if bootstrap_servers else f"{out}/{topic}")
    return published


# Live ----------------------------------------------------------------------------


def run_live_monitor(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    baseline_path: str | None = None,
    slices: int = 8,
) -> live.LiveTables:
    """Replay the captured message log through the live monitor until it is drained."""
    root = _root(spark, root, "live")
    folder = f"{root}/_replay"
    per_slice = replay.write_replay_files(batch.messages(spark, data_dir), folder, slices)
    now = {"availableNow": True}
    stream = read_message_stream(spark, folder, max_files_per_trigger=per_slice)
    started = [
        live.start_live_monitor(stream, root, baseline_path=baseline_path, trigger=now),
        live.start_message_quarantine(read_message_stream(spark, folder), root, trigger=now),
    ]
    for query in started:
        query.awaitTermination()
    return live.LiveTables(root)


def live_burst_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flags of the live monitor after the whole message log has been processed."""
    tables = run_live_monitor(spark, data_dir, root)
    return live.stored_flags(spark, tables)


def live_baseline_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flags of the live monitor judged against the per-user threshold table."""
    root = _root(spark, root, "live")
    history_tables = write_user_baseline(batch.edit_log_lines(spark, data_dir), f"{root}/history")
    tables = run_live_monitor(spark, data_dir, root, baseline_path=history_tables.user_baseline)
    return live.stored_flags(spark, tables)


def stream_upsert_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stored per-second totals after the live monitor drained the message log."""
    return live.stored_totals(spark, run_live_monitor(spark, data_dir, root))


def stream_upsert_user_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stored per-user, per-second counts after the live monitor drained the message log."""
    return live.stored_user_counts(spark, run_live_monitor(spark, data_dir, root))


def compact_user_count_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fold the per-batch user counts into one snapshot and return it."""
    tables = run_live_monitor(spark, data_dir, root)
    return live.compact(spark, tables.user_counts, live.USER_KEYS)


def replay_captured_messages(
    spark: SparkSession, data_dir: str, threshold: int = 100, runs: int = 2, root: str | None = None
) -> DataFrame:
    """Replay the capture to the burst detector in order of arrival; return when each burst was noticed.

    The replay stops and resumes ``runs - 1`` times, at equal steps of arrival time.
    """
    root = _root(spark, root, "noticed")
    first, last = batch.messages(spark, data_dir).agg(
        F.unix_micros(F.min("arrival_ts")), F.unix_micros(F.max("arrival_ts"))
    ).first()
    for run in range(1, runs + 1):
        until = (first or 0) + ((last or 0) - (first or 0)) * run // runs
        replay.replay_bursts(spark, batch.table_path(data_dir, "edit_stream"), root, until, threshold)
    return replay.read_noticed_bursts(spark, root)


def append_mode_user_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-user one-second counts emitted as windows close (append-only feed)."""
    root = _root(spark, root, "append-feed")
    folder = f"{root}/_replay"
    per_slice = replay.write_replay_files(batch.messages(spark, data_dir), folder)
    stream = read_message_stream(spark, folder, max_files_per_trigger=per_slice)
    query = replay.start_append_mode_user_counts(
        stream, f"{root}/user_counts", f"{root}/_checkpoints/append", trigger={"availableNow": True}
    )
    query.awaitTermination()
    return replay.read_append_feed(spark, f"{root}/user_counts")


def dashboard_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One monitoring refresh read from the stored live tables."""
    tables = run_live_monitor(spark, data_dir, root)
    return monitor.dashboard_refresh(
        live.stored_totals(spark, tables), live.stored_flags(spark, tables), live.stored_user_counts(spark, tables)
    )


def account_overview(
    spark: SparkSession, data_dir: str, root: str | None = None, database: str = "accounts"
) -> DataFrame:
    """Each account's history edits, live edits and flagged seconds, by SQL over the declared tables.

    Loads the history and all later loads and drains the message log first. An
    earlier declaration of ``database`` is replaced; its data stays.
    """
    tables = _history_with_updates(spark, data_dir, root)
    run_live_monitor(spark, data_dir, tables.root)
    create_tables(spark, database, tables.root, [*HISTORY_TABLES, *LIVE_TABLES], reset=True)
    return spark.sql(ACCOUNT_OVERVIEW.format(database=f"`{database}`"))
