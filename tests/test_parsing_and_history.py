"""Parsing of irregular lines and the history rollups on small hand-made logs."""

from __future__ import annotations

import datetime as dt

import pytest

from editpulse.operators import history, parse, words
from editpulse.sources.keyed_counts import keyed_count_rejects, read_keyed_counts

# A made-up history log (all names are invented).
F1 = [
    "REVISION 5120007 72000031 Oruna_Velt 2006-08-28T14:11:16Z TidyBot 433328",
    "REVISION 10 101 Alpha 2006-08-28T14:11:16Z TidyBot 433328",
    "REVISION 10 102 Alpha 2006-08-28T23:59:59Z Editor1 7",
    "REVISION 10 103 Alpha 2006-08-31T23:59:59Z Editor1 7",
    "REVISION 10 104 Alpha 2006-09-01T00:00:00Z TidyBot 433328",
    "REVISION 20 105 Café_(film) 2006-09-01T08:00:00Z ip:192.0.2.1 ip:192.0.2.1",
]


def lines_df(spark, values, src="dump-0.log"):
    rows, offset = [], 0
    for v in values:
        rows.append((src, offset, v))
        offset += len(v.encode()) + 1
    return spark.createDataFrame(rows, "src_file string, byte_offset bigint, value string")


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_normalized_columns(spark):
    first = parse.normalize_edits(lines_df(spark, F1[:1])).first()
    assert (first["revtime"], first["date"], first["time"]) == ("2006-08-28 14:11:16", "2006-08-28", "14:11:16")
    assert first["username"] == "TidyBot" and first["userid"] == "433328"


def test_rollups(spark):
    edits = parse.validate_edits(lines_df(spark, F1))
    assert rows(history.article_monthly_counts(edits), "arttitle", "month", "count") == [
        ("Alpha", "2006-08", 3), ("Alpha", "2006-09", 1), ("Café_(film)", "2006-09", 1),
        ("Oruna_Velt", "2006-08", 1)]
    assert rows(history.user_daily_counts(edits), "username", "day", "count") == [
        ("Editor1", "2006-08-28", 1), ("Editor1", "2006-08-31", 1), ("TidyBot", "2006-08-28", 2),
        ("TidyBot", "2006-09-01", 1), ("ip:192.0.2.1", "2006-09-01", 1)]
    assert rows(history.article_daily_counts(edits), "arttitle", "day", "count") == [
        ("Alpha", "2006-08-28", 2), ("Alpha", "2006-08-31", 1), ("Alpha", "2006-09-01", 1),
        ("Café_(film)", "2006-09-01", 1), ("Oruna_Velt", "2006-08-28", 1)]
    assert rows(history.user_baseline(edits, "1 day"), "username", "count", "total_edits", "active_buckets") == [
        ("Editor1", 1, 2, 2), ("TidyBot", 1, 3, 2), ("ip:192.0.2.1", 1, 1, 1)]


@pytest.mark.parametrize(
    "line, reason",
    [
        ("REVISION 10 101 Alpha 2006-08-28T14:11:16Z TidyBot 433328 ", None),
        ("REVISION 10 101 Alpha 2006-08-28T14:11:16Z TidyBot 433328\r", None),
        ("", "field_count"),
        ("REVISION 10 101 Alpha 2006-08-28T14:11:16Z TidyBot", "field_count"),
        ("REVISION 10 101  Alpha 2006-08-28T14:11:16Z TidyBot 433328", "field_count"),
        ("REVISION 10 101 Al pha 2006-08-28T14:11:16Z TidyBot 433328", "field_count"),
        ("REVISION 10 101 Alpha 2006-02-30T00:00:00Z TidyBot 433328", "bad_timestamp"),
        ("REVISION 10 101 Alpha 2006-13-01T00:00:00Z TidyBot 433328", "bad_timestamp"),
        ("REVISION 10 101 Alpha 2006-08-28T14:11:16+05:30 TidyBot 433328", "bad_timestamp"),
        ("revision 10 101 Alpha 2006-08-28T14:11:16Z TidyBot 433328", None),
    ],
)
def test_irregular_lines(spark, line, reason):
    parsed = parse.parse_edit_lines(lines_df(spark, [line])).first()
    assert parsed["reason"] == reason
    assert parse.validate_edits(lines_df(spark, [line])).count() == (1 if reason is None else 0)
    assert parse.edit_rejects(lines_df(spark, [line])).count() == (0 if reason is None else 1)


def test_offset_time_keeps_written_clock_and_true_instant(spark):
    edit = parse.validate_edits(lines_df(spark, ["REVISION 10 101 Alpha 2006-08-28T14:11:16-0730 TidyBot 433328"])).first()
    assert edit["time"] == "14:11:16"
    instant = edit["rev_ts"].replace(tzinfo=None) if edit["rev_ts"].tzinfo else edit["rev_ts"]
    assert instant == dt.datetime(2006, 8, 28, 21, 41, 16)


def test_repeated_line_counts_twice(spark):
    edits = parse.validate_edits(lines_df(spark, [F1[1], F1[1]]))
    assert rows(history.article_monthly_counts(edits), "count") == [(2,)]


def test_live_line_with_newline_before_stamp(spark):
    # Made-up live messages whose ingest stamp follows a newline.
    values = ["REVISION 10 101 Alpha 2006-08-28T14:11:16Z TidyBot 433328\n 2018-06-01 00:00:01",
              "REVISION 10 102 Alpha 2006-08-28T14:11:16Z TidyBot 433328 \n2018-06-01 00:00:01",
              None, "PING", "REVISION 10 103 Alpha 2006-08-28T14:11:16Z TidyBot 433328 2018-02-30 00:00:01"]
    arrival = dt.datetime(2018, 6, 1)
    msgs = spark.createDataFrame(
        [("edit-events", 0, i, None, v, arrival) for i, v in enumerate(values)],
        "topic string, partition_id int, msg_offset bigint, msg_key string, value string, arrival_ts timestamp")
    live = parse.normalize_live_edits(msgs)
    assert rows(live, "userid", "proc_time") == [("433328", "2018-06-01 00:00:01")] * 2
    assert rows(parse.message_rejects(msgs), "msg_offset", "reason") == [
        (2, "null_value"), (3, "field_count"), (4, "bad_ingest_time")]


def test_title_words(spark):
    edits = parse.validate_edits(lines_df(spark, F1[:1] + ["REVISION 1 2 Ninefold_Lake_(Café) 2006-08-28T14:11:16Z A 1"]))
    assert rows(words.title_words(edits), "word") == [("caf",), ("ninefold_lake_",), ("oruna_velt",)]
    assert rows(words.title_word_counts(edits), "word", "count") == [
        ("caf", 1), ("ninefold_lake_", 1), ("oruna_velt", 1)]


def test_keyed_counts(spark):
    values = ["id,count", "10,2", " 10 , 3 ", '"11",4', "12,12.0", "13,n/a", "14,", "15,1e3", "16,1,2",
              "", "17,-5", "18,9223372036854775807", "19,9223372036854775808", "007,1"]
    lines = lines_df(spark, values, "counts.csv")
    good = rows(read_keyed_counts(lines), "id", "count")
    assert good == [("007", 1), ("10", 2), ("10", 3), ("11", 4), ("17", -5), ("18", 9223372036854775807)]
    assert read_keyed_counts(lines).count() + keyed_count_rejects(lines).count() == len(values)


def test_history_burst_flags(spark):
    burst = [f"REVISION 1 {i} T 2006-08-28T14:11:16Z Bot 1" for i in range(101)]
    at_limit = [f"REVISION 1 {i} T 2006-08-28T14:11:17Z Bot 1" for i in range(100)]
    edits = parse.validate_edits(lines_df(spark, burst + at_limit))
    assert rows(history.history_burst_flags(edits), "edit_second", "username", "count") == [
        ("2006-08-28 14:11:16", "Bot", 101)]


def test_explode_words_on_any_column(spark):
    from editpulse.operators.words import explode_words

    df = spark.createDataFrame([("Hello, wörld_2!",), ("",), (None,)], "text string")
    assert rows(explode_words(df, "text"), "count", "word") == [(1, "hello"), (1, "rld_2"), (1, "w")]


def test_stamp_uses_the_current_utc_second_by_default(spark):
    import re

    from editpulse.operators.lines import stamp_ingest_time

    stamped = stamp_ingest_time(lines_df(spark, [F1[0] + " \r", ""])).collect()
    assert all(re.fullmatch(r".* \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", r["value"]) for r in stamped)
    assert all("\n" not in r["value"] and "\r" not in r["value"] for r in stamped)
    assert stamped[1]["value"].startswith(" ")
