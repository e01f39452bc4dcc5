"""Monitoring queries on hand-made counts."""

from __future__ import annotations

from editpulse.operators import detect, monitor


def counts_df(spark, data):
    return spark.createDataFrame(data, "username string, proc_time string, count bigint")


def collect(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_histogram_of_spread_values(spark):
    values = [1, 1, 2, 3, 5, 8, 13, 21, 34, 101]
    recent = counts_df(spark, [("u", f"2018-06-01 00:00:{i:02d}", v) for i, v in enumerate(values)])
    hist = monitor.activity_histogram(monitor.recent_user_activity(recent)).orderBy("bin")
    assert [r["n"] for r in hist.collect()] == [6, 1, 1, 1, 0, 0, 0, 0, 0, 1]
    assert [r["lo"] for r in hist.collect()] == [1.0, 11.0, 21.0, 31.0, 41.0, 51.0, 61.0, 71.0, 81.0, 91.0]
    assert hist.collect()[-1]["hi"] == 101.0


def test_histogram_of_equal_values(spark):
    recent = counts_df(spark, [("u", f"2018-06-01 00:00:{i:02d}", 3) for i in range(10)])
    hist = monitor.activity_histogram(recent).orderBy("bin").collect()
    assert [r["n"] for r in hist] == [0, 0, 0, 0, 0, 10, 0, 0, 0, 0]
    assert (hist[0]["lo"], hist[-1]["hi"]) == (2.5, 3.5)


def test_latest_flags_and_drilldown(spark):
    user_counts = counts_df(spark, [
        ("at_limit", "2018-06-01 00:00:00", 100), ("over", "2018-06-01 00:00:00", 101),
        ("split", "2018-06-01 00:00:01", 120), ("over", "2018-06-01 00:00:03", 101),
        ("over", "2018-06-01 00:00:04", 3)])
    flags = detect.flag_bursts(user_counts)
    assert collect(monitor.latest_flags(flags), "position", "username", "proc_time") == [
        (1, "over", "2018-06-01 00:00:03"), (2, "split", "2018-06-01 00:00:01"), (3, "over", "2018-06-01 00:00:00")]
    assert collect(monitor.latest_flagged_user(flags), "username") == [("over",)]
    assert collect(monitor.latest_flagged_user_activity(flags, user_counts), "proc_time", "count") == [
        ("2018-06-01 00:00:04", 3), ("2018-06-01 00:00:03", 101), ("2018-06-01 00:00:00", 101)]


def test_no_flags_gives_empty_results(spark):
    user_counts = counts_df(spark, [("a", "2018-06-01 00:00:00", 5)])
    flags = detect.flag_bursts(user_counts)
    assert monitor.latest_flags(flags).count() == 0
    assert monitor.latest_flagged_user(flags).count() == 0
    assert monitor.latest_flagged_user_activity(flags, user_counts).count() == 0


def test_trend_range(spark):
    totals = spark.createDataFrame([("2018-06-01 00:00:00", 201), ("2018-06-01 00:00:01", 120),
                                    ("2018-06-01 00:00:03", 101)], "proc_time string, count bigint")
    trend = monitor.total_trend(totals)
    assert collect(trend, "count") == [(101,), (120,), (201,)]
    r = monitor.trend_range(trend).first()
    assert (r["min_count"], r["max_count"], r["lo"]) == (101, 201, 0.0)
    assert abs(r["hi"] - 261.3) < 1e-9
    empty = monitor.trend_range(totals.limit(0)).first()
    assert tuple(empty) == (None, None, None, None)


def test_user_lookup_is_literal(spark):
    user_counts = counts_df(spark, [("O'Brien", "2018-06-01 00:00:00", 2), ("o'brien", "2018-06-01 00:00:00", 1)])
    assert collect(monitor.user_activity(user_counts, "O'Brien"), "count") == [(2,)]


def test_threshold_table_never_grows_with_threshold(spark):
    user_counts = counts_df(spark, [("a", "s1", 60), ("a", "s2", 120), ("b", "s1", 101), ("c", "s1", 250)])
    result = collect(detect.flag_counts_by_threshold(user_counts).orderBy("threshold"),
                     "threshold", "flagged_seconds", "flagged_users")
    assert result == [(50, 4, 3), (75, 3, 3), (100, 3, 3), (150, 1, 1), (200, 1, 1)]


def test_dashboard_refresh_panels_match_their_queries(spark, data_root):
    from editpulse.plans import batch

    data_dir = str(data_root / "sf0.01")
    panels = batch.dashboard_refresh(spark, data_dir).cache()

    def panel(name):
        return collect(panels.filter(panels.panel == name).orderBy("position"), "proc_time", "username", "count")

    assert panel("trend") == [(t, None, c) for t, c in collect(batch.total_trend(spark, data_dir), "proc_time", "count")]
    assert panel("flags") == collect(batch.latest_flags(spark, data_dir), "proc_time", "username", "count")
    assert panel("drilldown") == collect(
        batch.latest_flagged_user_activity(spark, data_dir), "proc_time", "username", "count")
    panels.unpersist()
