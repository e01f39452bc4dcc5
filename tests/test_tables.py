"""Table jobs: reruns, split loads and untouched keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from editpulse.operators import history
from editpulse.plans import batch, history_jobs
from editpulse.sinks import tables as stored_tables
from editpulse.sinks.tables import only_partitions, read_table, replace_partitions, replace_table, upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _edits(spark, root):
    return _rows(history_jobs.edit_table(spark, history_jobs.HistoryTables(root)))


def _counts(spark, root):
    """The stored counts and thresholds, as the jobs keep them and recounted from the edit table."""
    tables = history_jobs.HistoryTables(root)
    edits = history_jobs.edit_table(spark, tables)
    kept = [
        history_jobs.monthly_revisions(spark, tables), history_jobs.daily_revisions(spark, tables),
        read_table(spark, tables.user_baseline),
    ]
    recounted = [history.article_monthly_counts(edits), history.user_daily_counts(edits), history.user_baseline(edits)]
    return [_rows(df) for df in kept], [_rows(df) for df in recounted]


def test_tables_follow_the_loads_however_these_are_grouped(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.001")
    lines = batch.edit_log_lines(spark, data_dir)
    updates = batch.edit_log_update_lines(spark, data_dir)
    one, several = f"{scratch}/one", f"{scratch}/several"

    history_jobs.load_history(lines, one)
    history_jobs.apply_history_updates(updates, one)
    history_jobs.refresh_counts(spark, history_jobs.HistoryTables(one))

    history_jobs.load_history(lines, several)
    history_jobs.refresh_counts(spark, history_jobs.HistoryTables(several))
    for since, until in ((1, 6), (7, 12)):
        history_jobs.apply_history_updates(updates.filter(F.col("load_id").between(since, until)), several)
        history_jobs.refresh_counts(spark, history_jobs.HistoryTables(several), since)

    before = _edits(spark, one)
    assert before == _edits(spark, several)
    kept, recounted = _counts(spark, one)
    assert kept == recounted
    assert _counts(spark, several) == (kept, recounted)

    # Applying loads again changes nothing, also when later ones are there.
    history_jobs.apply_history_updates(updates.filter("load_id = 3"), one)
    history_jobs.load_history(lines, one)
    history_jobs.refresh_counts(spark, history_jobs.HistoryTables(one), 3)
    assert _edits(spark, one) == before
    assert _counts(spark, one) == (kept, recounted)


def test_users_without_revisions_leave_the_thresholds(spark, scratch):
    def lines(load_id, *users):
        rows = [(load_id, "log.txt", i, f"REVISION 7 {i} T 2005-03-04T05:06:0{i}Z {user} 12") for i, user in enumerate(users)]
        return spark.createDataFrame(rows, "load_id int, src_file string, byte_offset bigint, value string")

    tables = history_jobs.load_history(lines(0, "A", "B", "B").drop("load_id"), scratch)
    history_jobs.refresh_counts(spark, tables)
    history_jobs.apply_history_updates(lines(1, "B"), scratch)
    history_jobs.refresh_counts(spark, tables, 1)
    assert _rows(read_table(spark, tables.user_baseline)) == [("B", 1, 3, 3)]


def _failing(df):
    """``df`` with a column that stops the job when it is computed."""
    return df.withColumn("v", F.raise_error(F.lit("stopped")).cast("bigint"))


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_failed_write_keeps_the_stored_rows(spark, scratch, partition_by):
    path, schema = f"{scratch}/t", "k string, part string, v bigint"
    rows = [("a", "p1", 1), ("b", "p2", 1)]
    with pytest.raises(Exception, match="stopped"):
        upsert(_failing(spark.createDataFrame(rows, schema)), path, ["k"], partition_by=partition_by)
    upsert(spark.createDataFrame(rows, schema), path, ["k"], partition_by=partition_by)
    read = read_table(spark, path, ["k", "part", "v"])
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            if partition_by:
                replace_partitions(_failing(read), f"{scratch}/t", partition_by)
            else:
                replace_table(_failing(read), path)
        assert _rows(read_table(spark, path, ["k", "part", "v"])) == rows
    upsert(spark.createDataFrame([("a", "p1", 2)], schema), path, ["k"], partition_by=partition_by)
    assert _rows(read_table(spark, path, ["k", "part", "v"])) == [("a", "p1", 2), ("b", "p2", 1)]
    if not partition_by:
        assert _rows(read) == rows  # a reader that started before the replacement still finds its rows


def test_upsert_reads_only_the_partitions_it_changes(spark, scratch):
    schema = "k string, part string"
    stored = spark.createDataFrame([("a", "p1"), ("b", "p2"), ("c", None)], schema)
    replace_partitions(stored, scratch + "/t", ["part"])
    stored = read_table(spark, scratch + "/t", schema=schema)
    some = only_partitions(stored, spark.createDataFrame([("x", "p1"), ("y", None)], schema), ["part"])
    assert _rows(some.select("k")) == [("a",), ("c",)]
    assert len(some.inputFiles()) >= 2
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "p1" in plan.split("PartitionFilters")[1]


def test_live_edits_replace_history_rows_and_may_be_archived_in_parts(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.001")
    messages = batch.messages(spark, data_dir).filter("topic = 'edit-events'")
    roots = f"{scratch}/one", f"{scratch}/parts"
    for root, parts in zip(roots, ([messages], [messages.filter("msg_offset % 2 = 1"), messages.filter("msg_offset % 2 = 0"), messages])):
        history_jobs.load_history(batch.edit_log_lines(spark, data_dir), root)
        for part in parts:
            history_jobs.archive_live_edits(part, root)
    assert _edits(spark, roots[0]) == _edits(spark, roots[1])


def test_history_batch_rerun_replaces_counts(spark, data_root, scratch):
    lines = batch.edit_log_lines(spark, str(data_root / "sf0.001"))
    tables = history_jobs.run_history_batch(lines, scratch)
    first = _rows(read_table(spark, tables.article_monthly_counts, ["arttitle", "month", "count"]))
    daily = _rows(read_table(spark, tables.article_daily_counts, ["arttitle", "day", "count"]))
    history_jobs.run_history_batch(lines, scratch)
    assert _rows(read_table(spark, tables.article_monthly_counts, ["arttitle", "month", "count"])) == first
    assert _rows(read_table(spark, tables.article_daily_counts, ["arttitle", "day", "count"])) == daily
    rejects = read_table(spark, tables.edit_rejects)
    assert rejects.count() == batch.edit_rejects(spark, str(data_root / "sf0.001")).count()


def test_upsert_keeps_untouched_keys_and_partitions(spark, scratch):
    path = f"{scratch}/t"
    schema = "k string, part string, v bigint"
    upsert(spark.createDataFrame([("a", "p1", 1), ("b", "p1", 1), ("c", "p2", 1)], schema), path, ["k"],
           partition_by=["part"])
    upsert(spark.createDataFrame([("a", "p1", 2), ("d", "p1", 2)], schema), path, ["k"], partition_by=["part"])
    assert _rows(read_table(spark, path, ["k", "part", "v"])) == [
        ("a", "p1", 2), ("b", "p1", 1), ("c", "p2", 1), ("d", "p1", 2)]


def test_versioned_upsert_ignores_older_versions(spark, scratch):
    path = f"{scratch}/t"
    schema = "k string, version int, v string"
    upsert(spark.createDataFrame([("a", 2, "new")], schema), path, ["k"], version=["version"])
    upsert(spark.createDataFrame([("a", 1, "old"), ("b", 1, "b")], schema), path, ["k"], version=["version"])
    assert _rows(read_table(spark, path, ["k", "version", "v"])) == [("a", 2, "new"), ("b", 1, "b")]


def test_baseline_table_replaces_users_it_sees(spark, data_root, scratch):
    lines = batch.edit_log_lines(spark, str(data_root / "sf0.001"))
    tables = history_jobs.write_user_baseline(lines, scratch)
    upsert(spark.createDataFrame([("someone_else", 1, 1, 1)],
                                 "username string, count bigint, total_edits bigint, active_buckets bigint"),
           tables.user_baseline, ["username"])
    history_jobs.write_user_baseline(lines, scratch)
    stored = read_table(spark, tables.user_baseline)
    assert stored.filter(F.col("username") == "someone_else").count() == 1
    assert stored.count() == batch.user_baseline(spark, str(data_root / "sf0.001")).count() + 1


def test_quarantine_jobs_can_rerun_into_the_same_folder(spark, data_root, scratch):
    from editpulse.plans import jobs

    data_dir = str(data_root / "sf0.001")
    first = _rows(jobs.edit_rejects(spark, data_dir, root=scratch))
    assert _rows(jobs.edit_rejects(spark, data_dir, root=scratch)) == first
    valid = jobs.validate_edits(spark, data_dir, root=scratch).count()
    assert valid == batch.valid_edits(spark, data_dir).count()
    good = _rows(jobs.read_keyed_counts(spark, data_dir, root=scratch))
    assert _rows(jobs.read_keyed_counts(spark, data_dir, root=scratch)) == good


def test_repaired_lines_join_the_edit_table_and_the_others_stay_rejected(spark, scratch):
    # Lines made up for the test.
    lines = [
        "REVISION 1 10 A 2020-01-01T00:00:00Z u 7", " REVISION  1 11 B  c 2020-01-01 01:02:03+05:30 u 7 \t",
        "REVISION 1 12 2020-01-01 01:02:03Z u 7", "REVISION 1 x3 D e 2020-01-01T00:00:00Z u 7", "REVISION 1 14 F 2020-02-30T00:00:00Z u 7",
        "", "REVISION 1 10 A 2020-01-01T00:00:00+00:00 new 7",
    ]
    rows = [("dump", i, line) for i, line in enumerate(lines)]
    history_jobs.load_history(spark.createDataFrame(rows, "src_file string, byte_offset long, value string"), scratch)
    for _ in range(2):
        repaired = history_jobs.repair_rejected_edits(spark, scratch).collect()
        assert {(r["byte_offset"], r["arttitle"], r["revtime"], r["username"]) for r in repaired} == {
            (1, "B_c", "2020-01-01 01:02:03", "u"), (6, "A", "2020-01-01 00:00:00", "new"),
        }
        assert [(row[2], row[7]) for row in _edits(spark, scratch)] == [("10", "new"), ("11", "u")]
        rejects = read_table(spark, history_jobs.HistoryTables(scratch).edit_rejects, ["byte_offset", "reason"])
        reasons = {1: "repaired", 2: "bad_timestamp", 3: "field_count", 4: "bad_timestamp", 5: "field_count", 6: "repaired"}
        assert dict(_rows(rejects)) == reasons


@pytest.fixture
def dealt(monkeypatch):
    """The partition columns by which rows were shuffled once more just before a write."""
    seen = []
    monkeypatch.setattr(stored_tables, "rebalanced", lambda df, by: seen.append(list(by)) or df)
    return seen


def test_edits_are_not_shuffled_again_before_they_are_written(spark, data_root, scratch, dealt):
    lines = batch.edit_log_lines(spark, str(data_root / "sf0.001"))
    history_jobs.load_history(lines, scratch)
    once = _edits(spark, scratch)
    history_jobs.load_history(lines, scratch)
    assert ["file_bucket"] in dealt and ["load_id"] not in dealt
    assert _edits(spark, scratch) == once


def test_archived_messages_are_kept_without_their_text(spark, data_root, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(history_jobs, "distinct_messages", lambda df: kept.append(df) or df.distinct())
    history_jobs.archive_live_edits(batch.messages(spark, str(data_root / "sf0.001")), scratch)
    assert kept[0].filter("reason is null and value is not null").isEmpty()
    assert not kept[0].filter("reason is not null and value is not null").isEmpty()


def test_counts_are_not_shuffled_again_before_they_are_written(spark, data_root, scratch, dealt):
    tables = history_jobs.load_history(batch.edit_log_lines(spark, str(data_root / "sf0.001")), scratch)
    dealt.clear()
    history_jobs.refresh_counts(spark, tables)
    assert dealt == []
    kept, recounted = _counts(spark, scratch)
    assert kept == recounted
