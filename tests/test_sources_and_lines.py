"""Readers and line numbering: exact round trips that must not depend on how input is split."""

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

from editpulse.operators.lines import number_log_lines
from editpulse.plans import batch
from editpulse.sources.edit_log import read_edit_log_text


def _write_text_files(rows, folder):
    by_file = defaultdict(list)
    for src, offset, value in rows:
        by_file[src].append((offset, value))
    for src, lines in by_file.items():
        with open(os.path.join(folder, src), "wb") as out:
            for _, value in sorted(lines):
                out.write(value.encode("utf-8") + b"\n")


def test_text_reader_round_trip_with_tiny_splits(spark, data_root, scratch):
    table = batch.read_edit_log(spark, str(data_root / "sf0.001"))
    rows = [tuple(r) for r in table.collect()]
    _write_text_files(rows, scratch)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
        got = sorted(tuple(r) for r in read_edit_log_text(spark, scratch).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(rows)


def test_line_numbers_do_not_depend_on_chunking(spark, data_root):
    lines = batch.read_edit_log(spark, str(data_root / "sf0.01"))
    whole = {tuple(r) for r in number_log_lines(lines).collect()}
    tiny_chunks = {tuple(r) for r in number_log_lines(lines.repartition(7), chunk_bytes=1000).collect()}
    assert whole == tiny_chunks
    per_file = defaultdict(list)
    for src, offset, line_no, _ in whole:
        per_file[src].append((offset, line_no))
    for numbered in per_file.values():
        assert [n for _, n in sorted(numbered)] == list(range(1, len(numbered) + 1))


def test_replayed_messages_parse_back(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.001")
    stamped = batch.history_messages(spark, data_dir, clock="2026-11-02 14:00:00")
    as_messages = stamped.selectExpr(
        "'edit-events' AS topic", "0 AS partition_id", "monotonically_increasing_id() AS msg_offset",
        "key AS msg_key", "value", "TIMESTAMP'2026-11-02 14:00:01' AS arrival_ts")
    from editpulse.operators.parse import normalize_live_edits
    live = normalize_live_edits(as_messages)
    valid_history = batch.valid_edits(spark, data_dir).count()
    assert live.count() >= valid_history
    assert {r[0] for r in live.select("proc_time").distinct().collect()} == {"2026-11-02 14:00:00"}


def test_text_files_of_one_name_in_two_folders_keep_their_own_offsets(spark, scratch):
    for folder, text in (("a", "one\nthree\n"), ("b", "seven\nten\n")):
        Path(scratch, folder).mkdir()
        Path(scratch, folder, "log.txt").write_text(text)
    found = read_edit_log_text(spark, f"{scratch}/*").select("value", "byte_offset").collect()
    assert {tuple(row) for row in found} == {("one", 0), ("three", 4), ("seven", 0), ("ten", 6)}


def test_count_files_with_carriage_returns_are_set_aside(spark):
    from editpulse.sources.keyed_counts import parse_keyed_counts

    lines = [("6\r,7", "bad_id"), ("5,12\r", "bad_count"), ('"8"\r,1', "bad_id"), ("5,12", None)]
    rows = [("f", i, line) for i, (line, _) in enumerate(lines)]
    parsed = parse_keyed_counts(spark.createDataFrame(rows, "src_file string, byte_offset bigint, value string"))
    assert {(r["value"], r["reason"]) for r in parsed.collect()} == set(lines)
