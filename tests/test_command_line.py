"""The command-line runner lists every query and runs one."""

from __future__ import annotations

import pyarrow.parquet as pq

from editpulse.__main__ import main, runnable


def test_lists_queries_and_jobs():
    names = runnable()
    assert {"article_monthly_counts", "latest_flags", "history_batch_job", "live_burst_monitor"} <= set(names)
    assert "live_columns" not in names


def test_runs_a_query_to_parquet(spark, data_root, scratch):
    out = f"{scratch}/monthly"
    assert main(["run", "article_monthly_counts", str(data_root / "sf0.001"), "--out", out,
                 "--master", "local[2]", "--shuffle-partitions", "4"]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["arttitle", "month", "count"] and table.num_rows > 0
