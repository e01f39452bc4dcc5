"""Every exactly-defined query against its reference SQL, on two sample folders."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from editpulse.plans import batch, batch_sql, jobs

BATCH_QUERIES = [
    "read_edit_log", "read_edit_stream", "read_keyed_counts", "normalize_edits", "validate_edits",
    "edit_rejects", "normalize_live_edits", "message_rejects", "edit_activity", "edit_log_quality_report",
    "number_log_lines", "sum_keyed_counts", "keyed_count_rejects", "article_monthly_counts", "user_daily_counts",
    "article_daily_counts", "article_id_monthly_counts", "user_baseline", "top_articles_by_month",
    "top_editors_by_month", "history_burst_flags", "article_title_changes", "revid_conflicts",
    "title_words", "title_word_counts", "total_edit_counts", "user_edit_counts", "flag_bursts",
    "flag_against_baseline", "arrival_window_totals", "arrival_window_user_counts",
    "stored_user_counts_as_coded", "flags_as_coded", "merge_partial_counts", "flag_subsecond_bursts",
    "event_time_throughput", "flag_counts_by_threshold", "detector_comparison", "flag_summary_by_user", "burst_episodes",
    "flagged_user_profiles", "new_user_bursts", "duplicate_deliveries", "offset_gaps",
    "ingest_lag_by_second", "silent_seconds", "latest_flags", "latest_flagged_user",
    "latest_flagged_user_activity", "recent_user_activity", "total_trend", "trend_range",
    "activity_histogram", "busiest_ingest_seconds", "top_live_editors", "unexpected_traffic", "editor_retention", "baseline_backtest",
]
JOB_QUERIES = [
    "validate_edits", "edit_rejects", "message_rejects", "read_keyed_counts",
    "load_edit_history", "upsert_edit_history_updates", "changed_revisions",
    "article_monthly_counts_after_updates", "preview_edits", "refresh_history_tables", "archive_live_edits",
    "baseline_hourly_profile", "account_overview", "withdraw_history_load", "repair_rejected_edits",
    "replay_captured_messages",
]
FOLDERS = ["sf0.01", "odd"]


def _sql(name: str) -> str:
    return getattr(batch_sql, f"{name.upper()}_SQL")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_query_matches_reference(spark, data_root, name, folder):
    data_dir = data_root / folder
    assert_same_rows(getattr(batch, name)(spark, str(data_dir)), _sql(name), data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stamped_lines_match_reference(spark, data_root, folder):
    data_dir = data_root / folder
    df = batch.stamp_ingest_time(spark, str(data_dir), clock=batch_sql.TEST_CLOCK)
    assert_same_rows(df, batch_sql.STAMP_INGEST_TIME_SQL, data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_lookup_matches_reference(spark, data_root, folder):
    data_dir = data_root / folder
    df = batch.user_activity(spark, str(data_dir), username=batch_sql.TEST_USERNAME)
    assert_same_rows(df, batch_sql.USER_ACTIVITY_SQL, data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", JOB_QUERIES)
def test_table_job_matches_reference(spark, data_root, scratch, name, folder):
    data_dir = data_root / folder
    assert_same_rows(getattr(jobs, name)(spark, str(data_dir), root=scratch), _sql(name), data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_coordinated_accounts_match_reference(spark, data_root, folder):
    data_dir = data_root / folder
    assert_same_rows(jobs.coordinated_accounts(spark, str(data_dir)), batch_sql.COORDINATED_ACCOUNTS_SQL, data_dir)


def test_history_batch_job_matches_reference(spark, data_root, scratch):
    data_dir = data_root / "sf0.01"
    df = jobs.history_batch_job(spark, str(data_dir), root=scratch)
    assert_same_rows(df, batch_sql.ARTICLE_MONTHLY_COUNTS_SQL, data_dir)


def test_replayed_history_matches_reference(spark, data_root, scratch):
    data_dir = data_root / "sf0.01"
    df = jobs.replay_history_to_stream(spark, str(data_dir), clock=batch_sql.TEST_CLOCK, root=scratch)
    assert_same_rows(df, batch_sql.REPLAY_HISTORY_TO_STREAM_SQL, data_dir)
