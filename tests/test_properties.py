"""Properties that must hold whatever the data: totals, thresholds, partitioning, arbitrary lines."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editpulse.functions import text
from editpulse.operators import counts, detect, parse
from editpulse.plans import batch


def test_rollups_sum_to_valid_lines(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    valid = batch.valid_edits(spark, data_dir).count()
    for rollup in (batch.article_monthly_counts, batch.user_daily_counts, batch.article_daily_counts,
                   batch.article_id_monthly_counts):
        assert rollup(spark, data_dir).agg(F.sum("count")).first()[0] == valid
    lines = batch.edit_log_lines(spark, data_dir).count()
    assert valid + batch.edit_rejects(spark, data_dir).count() == lines


def test_user_counts_sum_to_totals(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    per_second = batch.user_edit_counts(spark, data_dir).groupBy("proc_time").agg(F.sum("count").alias("s"))
    totals = batch.total_edit_counts(spark, data_dir)
    assert per_second.join(totals, "proc_time").filter(F.col("s") != F.col("count")).count() == 0
    assert per_second.count() == totals.count()


def test_raising_threshold_never_adds_flags(spark, data_root):
    user_counts = batch.user_edit_counts(spark, str(data_root / "sf0.1")).cache()
    previous = None
    for t in (10, 50, 100, 150):
        flagged = {tuple(r) for r in detect.flag_bursts(user_counts, t).select("username", "proc_time").collect()}
        assert previous is None or flagged <= previous
        previous = flagged
    user_counts.unpersist()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    msgs = batch.messages(spark, str(data_root / "sf0.01"))

    def user_counts(df):
        return {tuple(r) for r in counts.user_edit_counts(parse.normalize_live_edits(df)).collect()}

    assert user_counts(msgs.repartition(3)) == user_counts(msgs.repartition(11, "msg_offset"))


token = st.text(alphabet=st.sampled_from(list("aZ09_:-T+ \t\r\n'(é漢")), max_size=12)
line = st.lists(token, min_size=0, max_size=9).map(" ".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(line, min_size=1, max_size=8))
def test_arbitrary_lines_are_valid_or_rejected_never_lost(spark, values):
    # Made-up lines of random tokens for the test.
    rows = [("f", i, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "src_file string, byte_offset bigint, value string")
    assert parse.validate_edits(lines).count() + parse.edit_rejects(lines).count() == len(values)
    assert parse.normalize_edits(lines).count() == len(values)


def test_messages_are_cleaned_as_by_both_patterns(spark):
    # Made-up text for the test: every order of four pieces, most of them whitespace or line separators.
    pieces = ["a", " ", "\n", "\r", "\t", "\x0b", "\x85", "\u2028", "\u2029", "\xa0", ""]
    rows = [("".join(some),) for some in itertools.product(pieces, repeat=4)] + [(None,)]
    value = F.col("value")
    cleaned = spark.createDataFrame(rows, "value string").select(
        text.live_text(value).alias("now"), text.strip_trailing(text.repair_newlines(value)).alias("patterns"))
    assert cleaned.filter("not (now <=> patterns)").collect() == []


def test_ingest_seconds_are_real_utc_seconds(spark):
    # Made-up dates and times for the test.
    rows = [("2024-02-29", "23:59:59", 1709251199), ("0000-01-01", "00:00:00", -62167219200), ("2023-02-29", "00:00:00", None),
            ("2024-01-01", "24:00:00", None), ("2024-01-01", "00:00:60", None), ("2024-1-01", "00:00:00", None),
            ("2024-01-01", "00:00:00\u2028", None), ("2024-01-01\r", "00:00:00", None), (None, "00:00:00", None)]
    seconds = spark.createDataFrame(rows, "day string, time string, expected bigint").select(
        "expected", F.unix_seconds(text.ingest_instant(F.col("day"), F.col("time"))).alias("found"))
    assert seconds.filter("not (found <=> expected)").collect() == []
