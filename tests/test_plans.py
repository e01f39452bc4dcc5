"""Physical plan properties that matter at scale."""

from __future__ import annotations

import inspect

import pytest

from editpulse.operators.parse import usable_live_edits
from editpulse.plans import batch
from editpulse.sources.messages import read_message_stream

HELPERS = {"table_path", "edit_log_lines", "edit_log_update_lines", "messages", "live_edits_with_instant", "live_columns"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_queries():
    for name, fn in inspect.getmembers(batch, inspect.isfunction):
        if fn.__module__ == batch.__name__ and not name.startswith("_") and name not in HELPERS:
            yield name


@pytest.mark.parametrize("name", sorted(_batch_queries()))
def test_no_python_evaluation(spark, data_root, name):
    kwargs = {"username": "x"} if name == "user_activity" else {}
    plan = _plan(getattr(batch, name)(spark, str(data_root / "sf0.001"), **kwargs))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = batch.total_edit_counts(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "msg_key" not in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, data_root):
    for df in (batch.top_articles_by_month(spark, str(data_root / "sf0.001")),
               batch.recent_user_activity(spark, str(data_root / "sf0.001"))):
        df._jdf.queryExecution().executedPlan()
        optimized = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in optimized


def test_dedup_shuffle_carries_no_raw_text(spark, data_root):
    df = batch.user_edit_counts(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    dedup = [line for line in plan.splitlines() if "HashAggregate" in line and "msg_offset" in line]
    assert dedup and all("value" not in line for line in dedup)
    assert "SortAggregate" not in plan
    assert all("arttitle" not in line for line in dedup)


def test_tokenizer_runs_once_under_joins(spark, data_root):
    df = batch.flag_against_baseline(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    tokenizing = [line for line in plan.splitlines() if "regexp_replace" in line]
    assert tokenizing and all("Generate inline(array(struct(_tokens" in line for line in tokenizing)


def test_stream_without_a_delay_shuffles_only_ids_and_named_columns(spark, data_root):
    stream = read_message_stream(spark, str(data_root / "sf0.001" / "edit_stream.parquet"))
    remembered = usable_live_edits(stream, ["username"])._jdf.queryExecution().analyzed().children().head()
    assert remembered.nodeName().startswith("Deduplicate")
    names = remembered.output().mkString(",")
    assert "username" in names and "arrival_ts" not in names
