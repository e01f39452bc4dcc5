"""The live monitor on Structured Streaming: exact counts, restarts, replays and late data."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from messages import burst_rows, messages_df
from editpulse.operators import counts, detect, parse
from editpulse.plans import batch, jobs


def _as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def _write_file(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_partial_window_counts_as_a_last_write_store_holds_them(spark):
    # The burst fixture: at_limit 100 and over 101 in second 0; split sends 60 + 60
    # edits of second 1 in two arrival windows; over sends 51 + 50 in second 3.
    rows = (burst_rows("at_limit", 0, 100, 100, 0) + burst_rows("over", 0, 200, 101, 100)
            + burst_rows("split", 1, 1900, 60, 300) + burst_rows("split", 1, 2100, 60, 400)
            + burst_rows("over", 3, 3100, 51, 500) + burst_rows("over", 3, 3600, 50, 600))
    edits = parse.normalize_live_edits(messages_df(spark, rows))
    exact = counts.user_edit_counts(edits)
    assert _as_set(exact, ["username", "count"]) == {("at_limit", 100), ("over", 101), ("split", 120)}
    assert sorted(r["count"] for r in counts.total_edit_counts(edits).collect()) == [101, 120, 201]
    assert _as_set(detect.flag_bursts(exact), ["username", "proc_time"]) == {
        ("over", "2018-06-01 00:00:00"), ("split", "2018-06-01 00:00:01"), ("over", "2018-06-01 00:00:03")}
    partial = counts.arrival_window_user_counts(edits)
    stored = counts.latest_partial_counts(partial)
    assert _as_set(stored, ["username", "proc_time", "count"]) == {
        ("at_limit", "2018-06-01 00:00:00", 100), ("over", "2018-06-01 00:00:00", 101),
        ("split", "2018-06-01 00:00:01", 60), ("over", "2018-06-01 00:00:03", 101)}
    assert _as_set(detect.flags_as_coded(partial), ["username", "proc_time"]) == {
        ("over", "2018-06-01 00:00:00"), ("over", "2018-06-01 00:00:03")}
    assert _as_set(counts.merge_partial_counts(partial), ["username", "proc_time", "count"]) == _as_set(
        exact, ["username", "proc_time", "count"])
    sub = detect.flag_subsecond_bursts(edits)
    assert sorted((r["username"], r["count"]) for r in sub.collect()) == [
        ("at_limit", 100), ("over", 51), ("over", 101), ("split", 60), ("split", 60)]
    totals_as_coded = counts.latest_partial_counts(
        counts.arrival_window_totals(edits), keys=("proc_time",))
    assert sorted(r["count"] for r in totals_as_coded.collect()) == [50, 60, 201]


def test_append_feed_emits_closed_windows_only(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.001")
    feed = jobs.append_mode_user_counts(spark, data_dir, scratch)
    exact = {tuple(r) for r in batch.user_edit_counts(spark, data_dir).collect()}
    emitted = {tuple(r) for r in feed.select("username", "proc_time", "count").collect()}
    assert emitted and emitted <= exact
    assert feed.groupBy("username", "proc_time").count().filter(F.col("count") > 1).count() == 0
