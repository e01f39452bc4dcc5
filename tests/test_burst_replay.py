"""When a replay of captured messages notices each burst."""

from __future__ import annotations

from editpulse.plans import jobs
from messages import burst_rows, messages_df


def test_stops_between_runs_change_nothing(spark, scratch):
    # Arrivals out of step with the offsets, one message delivered twice.
    rows = burst_rows("a", 5, 9000, 2, 0) + burst_rows("a", 5, 6000, 2, 10) + burst_rows("a", 5, 20000, 1, 20)
    rows += burst_rows("b", 5, 4000, 3, 30) + burst_rows("b", 6, 7000, 2, 40) + rows[:1]
    messages_df(spark, rows).repartition(3).write.parquet(f"{scratch}/edit_stream.parquet")
    for runs in (1, 3):
        found = jobs.replay_captured_messages(spark, scratch, threshold=2, runs=runs, root=f"{scratch}/{runs}")
        assert sorted((r["username"], r["count"], r["delay_us"]) for r in found.collect()) == [("a", 5, 4_000_000), ("b", 3, -1_000_000)]
