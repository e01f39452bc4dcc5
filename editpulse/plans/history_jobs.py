"""Batch jobs that load history and keep the history tables current.

Tables, all under one ``root`` folder:

* ``edits``: the normalized edit table, partitioned by ``load_id``; the dump is
  load 0. A load holds one row for each of its revisions, and the row of the
  highest load is the current one. So a load can be applied again, and loads can be
  grouped into runs in any way. Captured live edits are the last load.
* ``withdrawn_loads``: for each load that was ever taken back, whether it still is. Its
  rows stay stored, and readers pass over them.
* ``edit_rejects`` / ``update_rejects`` / ``live_rejects``: quarantined lines and
  messages with a reason.
* ``monthly_changes`` / ``daily_changes`` / ``second_changes``: what each load changed
  in the revisions per title and month, user and day, user and second. Their
  sums are the current counts (``monthly_revisions``, ``daily_revisions``).
* ``article_daily_counts`` / ``article_monthly_counts`` / ``user_daily_counts``:
  line counts per title or user and day or month, partitioned by month and
  replaced by key on rerun.
* ``user_baseline``: the per-user threshold table, keyed by user name.
* ``hourly_profile``: each user's edit rate by hour of day.

Raw lines are parsed once per job: the parsed lines are written to a staging
folder of the run (partitioned by status), and every table is fed from there,
which also cuts the lineage back to the raw text.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.operators import history
from editpulse.operators.parse import (
    EDIT_COLUMNS,
    MESSAGE_KEY,
    distinct_messages,
    parse_edit_lines,
    parse_live_messages,
    repair_edit_lines,
    validate_edits,
)
from editpulse.operators.versions import latest_per_key
from editpulse.sinks.tables import (
    only_partitions,
    read_table,
    remove_own_folder,
    replace_partitions,
    replace_table,
    table_exists,
    upsert,
)

EDIT_TABLE_COLUMNS = EDIT_COLUMNS + ["rev_ts", "src_file", "byte_offset", "load_id"]
EDIT_TABLE_SCHEMA = (
    "revision string, artid string, revid string, arttitle string, revtime string, date string, "
    "time string, username string, userid string, rev_ts timestamp, src_file string, byte_offset bigint, load_id int"
)
EDIT_VERSION = ["load_id", "src_file", "byte_offset"]
AUDITED = ["arttitle", "username", "revtime"]
#: Live edits are newer than any history load.
LIVE_LOAD = 2**31 - 1
#: The tables of changes: their keys.
CHANGES = {
    "monthly_changes": ["arttitle", "month"],
    "daily_changes": ["username", "day"],
    "second_changes": ["username", "second"],
}
VALID = "valid"
REPAIRED = "repaired"


@dataclass(frozen=True)
class HistoryTables:
    """Locations of the history tables under ``root``."""

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def edits(self) -> str:
        return self._at("edits")

    @property
    def withdrawn_loads(self) -> str:
        return self._at("withdrawn_loads")

    @property
    def edit_rejects(self) -> str:
        return self._at("edit_rejects")

    @property
    def update_rejects(self) -> str:
        return self._at("update_rejects")

    @property
    def live_rejects(self) -> str:
        return self._at("live_rejects")

    def changes(self, name: str) -> str:
        return self._at(name)

    @property
    def article_daily_counts(self) -> str:
        return self._at("article_daily_counts")

    @property
    def article_monthly_counts(self) -> str:
        return self._at("article_monthly_counts")

    @property
    def user_daily_counts(self) -> str:
        return self._at("user_daily_counts")

    @property
    def user_baseline(self) -> str:
        return self._at("user_baseline")

    @property
    def hourly_profile(self) -> str:
        return self._at("hourly_profile")

    def run_folder(self) -> str:
        return self._at(f"_runs/{uuid.uuid4().hex}")


def _without_clock(edits: DataFrame) -> DataFrame:
    """Valid edits without ``date`` and ``time``, which ``revtime`` holds too, to move and stage fewer bytes."""
    return edits.drop("date", "time")


def _with_clock(edits: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of edits from ``_without_clock``."""
    clock = {"date": F.substring("revtime", 1, 10), "time": F.substring("revtime", 12, 8)}
    return edits.withColumns(clock).select(*columns)


def stage_parsed_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse raw lines once and write them to ``folder``, partitioned by ``status``.

    ``status`` is ``valid`` or the reject reason. Raw text is kept only for
    rejected lines, which the quarantine needs.
    """
    parsed = parse_edit_lines(lines)
    staged = parsed.withColumn("status", F.coalesce(F.col("reason"), F.lit(VALID))).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )
    # Three status values: each task writes at most three files, so no shuffle is needed.
    narrow = _without_clock(staged)
    narrow.write.partitionBy("status").parquet(folder)
    return _with_clock(read_table(lines.sparkSession, folder, schema=narrow.schema), staged.columns)


QUARANTINE_BUCKETS = 64
REJECT_SCHEMA = "src_file string, byte_offset bigint, value string, reason string, file_bucket int"
LOAD_REJECT_SCHEMA = f"{REJECT_SCHEMA}, load_id int"


def quarantine_rejects(staged: DataFrame, path: str) -> None:
    """Upsert the rejected lines of a staged parse into the quarantine table at ``path``.

    The table is partitioned by a hash bucket of the source file, so a load
    rewrites only the buckets of the files it read.
    """
    rejects = staged.filter(F.col("status") != VALID).select(
        "src_file",
        "byte_offset",
        "value",
        "reason",
        *[c for c in ("load_id",) if c in staged.columns],
        F.pmod(F.xxhash64("src_file"), F.lit(QUARANTINE_BUCKETS)).cast("int").alias("file_bucket"),
    )
    keys = ["src_file", "byte_offset", *[c for c in ("load_id",) if c in staged.columns]]
    upsert(rejects, path, keys=keys, partition_by=["file_bucket"])


def merge_edit_versions(valid_rows: DataFrame, tables: HistoryTables) -> None:
    """Add versioned rows to the loads they belong to; within a load the line read last wins.

    A load that was withdrawn counts again, with these rows alone.
    """
    rows = valid_rows.select(*EDIT_TABLE_COLUMNS)
    spark, key, version = valid_rows.sparkSession, ["load_id", "revid"], ["src_file", "byte_offset"]

    def write_loads(loads: DataFrame) -> None:
        latest = _with_clock(latest_per_key(_without_clock(loads), key, version), EDIT_TABLE_COLUMNS)
        replace_partitions(latest, tables.edits, ["load_id"], gather=False)

    withdrawn = withdrawn_loads(spark, tables)
    if withdrawn:
        again = rows.filter(F.col("load_id").isin(withdrawn))
        write_loads(again)
        _mark_withdrawn(again.select("load_id").distinct(), tables, False)
        rows = rows.filter(~F.col("load_id").isin(withdrawn))
    if table_exists(spark, tables.edits):
        stored = read_table(spark, tables.edits, schema=EDIT_TABLE_SCHEMA)
        if not only_partitions(stored, rows, ["load_id"]).isEmpty():
            upsert(rows, tables.edits, key, version=version, partition_by=["load_id"], gather=False)
            return
    write_loads(rows)


def withdrawn_loads(spark: SparkSession, tables: HistoryTables) -> list[int]:
    """Numbers of the loads that are taken back (as many as there are such loads)."""
    if not table_exists(spark, tables.withdrawn_loads):
        return []
    marks = read_table(spark, tables.withdrawn_loads, schema="withdrawn boolean, load_id int")
    return [row["load_id"] for row in marks.filter("withdrawn").collect()]


def _mark_withdrawn(loads: DataFrame, tables: HistoryTables, withdrawn: bool) -> None:
    replace_partitions(loads.withColumn("withdrawn", F.lit(withdrawn)), tables.withdrawn_loads, ["load_id"])


def stored_edits(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """All stored rows of the edit table, replaced ones too, without withdrawn loads."""
    return _not_withdrawn(read_table(spark, tables.edits, schema=EDIT_TABLE_SCHEMA), tables)


def _not_withdrawn(rows: DataFrame, tables: HistoryTables) -> DataFrame:
    withdrawn = withdrawn_loads(rows.sparkSession, tables)
    return rows.filter(~F.col("load_id").isin(withdrawn)) if withdrawn else rows


def current_edits(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """The current row of each revision: the newest of the later loads, else the dump's.

    Later loads are small next to the dump, which is read without a shuffle
    where Spark can broadcast their revision ids.
    """
    edits = stored_edits(spark, tables)
    newest = edits.filter("load_id > 0").groupBy("revid").agg(
        F.max_by(F.struct(*EDIT_TABLE_COLUMNS), F.struct(*EDIT_VERSION)).alias("row")
    ).select("row.*")
    dump = _without_clock(edits.filter("load_id = 0")).join(newest.select("revid"), "revid", "left_anti")
    return _with_clock(dump, EDIT_TABLE_COLUMNS).unionByName(newest)


def changed_revisions(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """Revisions whose title, user or time now differs from the dump, with both values."""
    dump = stored_edits(spark, tables).filter("load_id = 0").select("revid", *[F.col(c).alias(f"old_{c}") for c in AUDITED])
    later = current_edits(spark, tables).filter("load_id > 0")
    later = later.select("revid", *[F.col(c).alias(f"new_{c}") for c in AUDITED], "load_id")
    differs = " or ".join(f"not old_{c} <=> new_{c}" for c in AUDITED)
    columns = ["revid", *[f"{age}_{c}" for c in AUDITED for age in ("old", "new")], "load_id"]
    return dump.join(later, "revid").filter(differs).select(columns)


def _revision_changes(edits: DataFrame, since: int) -> DataFrame:
    """What the loads from ``since`` on add to the counts (``change`` 1) and take away (-1), revision by revision.

    Only revisions that these loads hold are looked up in earlier ones.
    """
    facts = F.struct(
        "arttitle", "username", F.col("date").alias("day"), F.unix_seconds("rev_ts").alias("second")
    ).alias("facts")
    rows = edits.select("load_id", "revid", facts)
    later = max(since, 1)
    touched = rows.filter(F.col("load_id") >= later).select("revid").distinct()
    before = F.lag("facts").over(Window.partitionBy("revid").orderBy("load_id")).alias("before")
    versions = rows.join(touched, "revid", "left_semi").select("load_id", "facts", before).filter(F.col("load_id") >= later)
    added = versions.select("load_id", "facts", F.lit(1).cast("long").alias("change"))
    replaced = versions.filter("before is not null")
    changes = added.unionByName(replaced.select("load_id", F.col("before").alias("facts"), F.lit(-1).cast("long").alias("change")))
    if since <= 0:
        dump = rows.filter("load_id = 0")
        changes = changes.unionByName(dump.select("load_id", "facts", F.lit(1).cast("long").alias("change")))
    return changes.select("load_id", "facts.*", F.substring("facts.day", 1, 7).alias("month"), "change")


def refresh_counts(spark: SparkSession, tables: HistoryTables, since: int = 0) -> None:
    """Bring the counts and thresholds in line with the loads from number ``since`` on.

    Each load has its own partition of changes, written anew, so a run that
    stopped can be repeated. Thresholds are computed for the users that the
    loads touch, or touched when they were last counted, from their edits per
    second; other users keep theirs.
    """
    run = tables.run_folder()
    _revision_changes(stored_edits(spark, tables), since).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    users = changes.select("username")
    if table_exists(spark, tables.changes("second_changes")):
        counted = spark.read.parquet(tables.changes("second_changes")).filter(F.col("load_id") >= since)
        users = users.unionByName(counted.select("username"))
    users.distinct().write.parquet(f"{run}/users")
    users = spark.read.parquet(f"{run}/users")
    for name, keys in CHANGES.items():
        # Changes that cancel out are kept, so that every load rewrites its partition.
        sums = changes.groupBy("load_id", *keys).agg(F.sum("change").alias("change"))
        replace_partitions(sums, tables.changes(name), ["load_id"], gather=False)
    seconds = _summed(spark, tables, "second_changes", users)
    fresh = seconds.groupBy("username").agg(
        F.expr("sum(count) div count(*)").alias("count"), F.sum("count").alias("total_edits"),
        F.count("*").alias("active_buckets"),
    )
    if table_exists(spark, tables.user_baseline):
        stored = read_table(spark, tables.user_baseline)
        fresh = fresh.unionByName(stored.join(users, "username", "left_anti"))
    replace_table(fresh, tables.user_baseline)
    remove_own_folder(spark, run)


def _summed(spark: SparkSession, tables: HistoryTables, name: str, users: DataFrame | None = None) -> DataFrame:
    """Current counts of a table of changes: its keys with at least one revision, optionally of some users."""
    stored = _not_withdrawn(spark.read.parquet(tables.changes(name)), tables)
    if users is not None:
        stored = stored.join(users, "username", "left_semi")
    return stored.groupBy(*CHANGES[name]).agg(F.sum("change").alias("count")).filter("count > 0")


def monthly_revisions(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """``arttitle, month, count``: current revisions of each title and month that has any."""
    return _summed(spark, tables, "monthly_changes")


def daily_revisions(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """``username, day, count``: current revisions of each user and day that has any."""
    return _summed(spark, tables, "daily_changes")


def load_history(lines: DataFrame, root: str) -> HistoryTables:
    """Load a history dump: quarantine bad lines, upsert valid ones by revision id.

    Within the dump the line read last wins (greatest ``src_file``, then
    ``byte_offset``). Rows already stored whose revision is not in the dump
    are kept; running twice leaves the table unchanged.
    """
    tables = HistoryTables(root)
    _load(lines.withColumn("load_id", F.lit(0)), tables, tables.edit_rejects)
    return tables


def apply_history_updates(update_lines: DataFrame, root: str) -> HistoryTables:
    """Apply later loads (``load_id`` 1, 2, ...) to the edit table.

    For each revision the version from the highest load wins, within a load
    the greatest byte offset. Invalid update lines are quarantined and change
    nothing. Only the partitions of these loads are written.
    """
    tables = HistoryTables(root)
    _load(update_lines, tables, tables.update_rejects)
    return tables


def _load(lines: DataFrame, tables: HistoryTables, rejects: str) -> None:
    run = tables.run_folder()
    staged = stage_parsed_lines(lines, f"{run}/lines")
    quarantine_rejects(staged, rejects)
    merge_edit_versions(staged.filter(F.col("status") == VALID), tables)
    remove_own_folder(lines.sparkSession, run)


def withdraw_load(spark: SparkSession, root: str, load_id: int) -> HistoryTables:
    """Take back one load: the edit table, counts and thresholds become as if it had never been applied.

    Nothing stored is deleted, and applying the load again brings it back.
    """
    tables = HistoryTables(root)
    _mark_withdrawn(spark.range(1).select(F.lit(load_id).cast("int").alias("load_id")), tables, True)
    refresh_counts(spark, tables, load_id if table_exists(spark, tables.changes("second_changes")) else 0)
    return tables


def repair_rejected_edits(spark: SparkSession, root: str) -> DataFrame:
    """Add quarantined lines of the dump that are only badly written to the edit table; return them.

    They count as lines of the dump. In the quarantine their reason becomes
    ``repaired``; the other lines keep theirs.
    """
    tables = HistoryTables(root)
    rejects = read_table(spark, tables.edit_rejects, schema=LOAD_REJECT_SCHEMA)
    repaired = repair_edit_lines(rejects)
    merge_edit_versions(repaired.withColumn("load_id", F.lit(0)), tables)
    marked = rejects.join(repaired.select("src_file", "byte_offset"), ["src_file", "byte_offset"], "left_semi")
    marked = marked.withColumn("reason", F.lit(REPAIRED))
    upsert(marked, tables.edit_rejects, keys=["src_file", "byte_offset"], partition_by=["file_bucket"])
    return repair_edit_lines(read_table(spark, tables.edit_rejects, schema=LOAD_REJECT_SCHEMA))


def archive_live_edits(messages: DataFrame, root: str) -> HistoryTables:
    """Add captured live edits to the edit table as its last load; quarantine the other messages.

    A live edit replaces the row of its revision from history. Among live edits
    of one revision the latest arrival wins, then the greatest log partition and
    offset. Messages without a real edit time are set aside like unusable ones.
    """
    tables, run = HistoryTables(root), HistoryTables(root).run_folder()
    parsed = parse_live_messages(messages)
    reason = F.coalesce("reason", F.when(F.col("rev_ts").isNull(), F.lit("bad_timestamp"))).alias("reason")
    # The text is kept for the quarantine alone.
    value = F.when(reason.isNotNull(), F.col("value")).alias("value")
    parsed = parsed.select(*EDIT_COLUMNS, "rev_ts", "arrival_ts", *MESSAGE_KEY, value, reason)
    distinct_messages(parsed).write.parquet(f"{run}/messages")
    parsed = messages.sparkSession.read.parquet(f"{run}/messages")
    rejects = parsed.filter("reason is not null").select(*MESSAGE_KEY, "value", "reason")
    upsert(rejects, tables.live_rejects, MESSAGE_KEY)
    # The place in the order of arrival stands for the file, as text that sorts alike.
    place = F.format_string("live-%020d-%010d", F.unix_micros("arrival_ts"), "partition_id")
    edits = parsed.filter("reason is null").withColumn("src_file", place)
    edits = edits.withColumn("byte_offset", F.col("msg_offset")).withColumn("load_id", F.lit(LIVE_LOAD))
    merge_edit_versions(edits, tables)
    remove_own_folder(messages.sparkSession, run)
    return tables


def run_history_batch(lines: DataFrame, root: str) -> HistoryTables:
    """The history batch job: edit table, quarantine, daily and monthly article counts, daily user counts.

    The dump is parsed once; counts are per line (repeats count) and replace
    stored counts with the same key, so a rerun does not add up.
    """
    tables = HistoryTables(root)
    run = tables.run_folder()
    staged = stage_parsed_lines(lines.withColumn("load_id", F.lit(0)), f"{run}/lines")
    quarantine_rejects(staged, tables.edit_rejects)
    valid = staged.filter(F.col("status") == VALID)
    merge_edit_versions(valid, tables)
    daily = history.article_daily_counts(valid).withColumn("month", F.substring("day", 1, 7))
    upsert(daily, tables.article_daily_counts, keys=["arttitle", "day"], partition_by=["month"])
    monthly = history.article_monthly_counts(valid).withColumn("part_month", F.col("month"))
    upsert(monthly, tables.article_monthly_counts, keys=["arttitle", "month"], partition_by=["part_month"])
    by_user = history.user_daily_counts(valid).withColumn("month", F.substring("day", 1, 7))
    upsert(by_user, tables.user_daily_counts, keys=["username", "day"], partition_by=["month"])
    remove_own_folder(lines.sparkSession, run)
    return tables


def write_user_baseline(lines: DataFrame, root: str, grain: str = "1 second") -> HistoryTables:
    """Learn each user's mean edits per active bucket and write the threshold table.

    Stored rows of users present in this history are replaced; others are kept.
    """
    tables = HistoryTables(root)
    upsert(history.user_baseline(validate_edits(lines), grain), tables.user_baseline, keys=["username"])
    return tables


def write_hourly_profile(lines: DataFrame, root: str) -> HistoryTables:
    """Write each user's mean edits per active second by hour of day, replacing earlier rows of the same hours."""
    tables = HistoryTables(root)
    upsert(history.hourly_profile(validate_edits(lines)), tables.hourly_profile, keys=["username", "hour"])
    return tables


def edit_table(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """Current rows of the edit table without storage columns."""
    return current_edits(spark, tables).select(*EDIT_COLUMNS, "rev_ts", "load_id")
