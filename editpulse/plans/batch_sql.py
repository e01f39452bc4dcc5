"""Reference SQL (DuckDB dialect) for the queries whose result is exactly defined.

Each constant states what the query of the same name in ``batch`` or ``jobs``
returns, written independently and as plainly as possible over the input
tables registered as views under their names (``edit_log``,
``edit_log_updates``, ``edit_stream``, ``keyed_count_lines``). The test suite
runs both and compares the rows. Approximate queries have no entry.
"""

from __future__ import annotations

# Test clock for the stamping queries and the example account for the lookup.
TEST_CLOCK = "2026-11-02 14:00:00"
TEST_USERNAME = "Tamsin_O'Vell"

_PARSED_LINES = r"""
parsed_lines AS (
    SELECT src_file, byte_offset, value, tk, coalesce(len(tk), 0) AS n_tk,
           CASE WHEN coalesce(len(tk), 0) = 7
                 AND regexp_full_match(tk[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{4})')
                THEN try_strptime(regexp_replace(tk[5], 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') END AS rev_ts
    FROM (SELECT src_file, byte_offset, value,
                 string_split(regexp_replace(value, '\s+$', ''), ' ') AS tk
          FROM {source})
),
checked_lines AS (
    SELECT *, CASE WHEN n_tk <> 7 THEN 'field_count'
                   WHEN rev_ts IS NULL THEN 'bad_timestamp' END AS reason
    FROM parsed_lines
),
valid_edits AS (
    SELECT tk[1] AS revision, tk[2] AS artid, tk[3] AS revid, tk[4] AS arttitle,
           substr(tk[5], 1, 10) || ' ' || substr(tk[5], 12, 8) AS revtime,
           substr(tk[5], 1, 10) AS date, substr(tk[5], 12, 8) AS time,
           tk[6] AS username, tk[7] AS userid, rev_ts, src_file, byte_offset, value
    FROM checked_lines WHERE reason IS NULL
)"""

VALID_EDITS_CTE = "WITH " + _PARSED_LINES.replace("{source}", "edit_log")

_LIVE = r"""
live_parsed AS (
    SELECT topic, partition_id, msg_offset, msg_key, value, arrival_ts, tk,
           coalesce(len(tk), 0) AS n_tk,
           CASE WHEN regexp_full_match(tk[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND regexp_full_match(tk[9], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(tk[8] || ' ' || tk[9], '%Y-%m-%d %H:%M:%S') END AS proc_ts
    FROM (SELECT *, string_split(regexp_replace(regexp_replace(value, '\s*\n\s*', ' ', 'g'), '\s+$', ''), ' ') AS tk
          FROM edit_stream WHERE topic = 'edit-events')
),
live_checked AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                   WHEN n_tk <> 9 THEN 'field_count'
                   WHEN proc_ts IS NULL THEN 'bad_ingest_time' END AS reason
    FROM live_parsed
),
live_edits AS (
    SELECT DISTINCT tk[1] AS revision, tk[2] AS artid, tk[3] AS revid, tk[4] AS arttitle,
           substr(tk[5], 1, 10) || ' ' || substr(tk[5], 12, 8) AS revtime,
           substr(tk[5], 1, 10) AS date, substr(tk[5], 12, 8) AS time,
           tk[6] AS username, tk[7] AS userid, tk[8] || ' ' || tk[9] AS proc_time,
           proc_ts, arrival_ts, partition_id, msg_offset,
           CASE WHEN regexp_full_match(tk[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{4})')
                THEN try_strptime(regexp_replace(tk[5], 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') END AS edit_ts
    FROM live_checked WHERE reason IS NULL
),
user_counts AS (
    SELECT username, proc_time, count(*) AS count FROM live_edits GROUP BY username, proc_time
),
totals AS (
    SELECT 'a' AS global_id, proc_time, count(*) AS count FROM live_edits GROUP BY proc_time
),
flags AS (
    SELECT 'a' AS global_id, proc_time, username, count FROM user_counts WHERE count > 100
)"""

LIVE_CTE = "WITH " + _LIVE

_BASELINE = r"""
baseline AS (
    SELECT username, total_edits // active_buckets AS count, total_edits, active_buckets
    FROM (SELECT username, count(*) AS total_edits,
                 count(DISTINCT epoch_us(rev_ts) // 1000000) AS active_buckets
          FROM valid_edits GROUP BY username)
)"""

BOTH_CTE = "WITH " + _PARSED_LINES.replace("{source}", "edit_log") + "," + _LIVE + "," + _BASELINE

# History -------------------------------------------------------------------------

READ_EDIT_LOG_SQL = "SELECT src_file, byte_offset, value FROM edit_log"

NORMALIZE_EDITS_SQL = r"""
SELECT tk[1] AS revision, tk[2] AS artid, tk[3] AS revid, tk[4] AS arttitle,
       substr(tk[5], 1, 10) || ' ' || substr(tk[5], 12, 8) AS revtime,
       substr(tk[5], 1, 10) AS date, substr(tk[5], 12, 8) AS time,
       tk[6] AS username, tk[7] AS userid, src_file, byte_offset
FROM (SELECT src_file, byte_offset, string_split(regexp_replace(value, '\s+$', ''), ' ') AS tk FROM edit_log)
"""

VALIDATE_EDITS_SQL = VALID_EDITS_CTE + """
SELECT revision, artid, revid, arttitle, revtime, date, time, username, userid, rev_ts, src_file, byte_offset
FROM valid_edits"""

EDIT_REJECTS_SQL = VALID_EDITS_CTE + """
SELECT src_file, byte_offset, value, reason FROM checked_lines WHERE reason IS NOT NULL"""

EDIT_ACTIVITY_SQL = VALID_EDITS_CTE + """
SELECT arttitle, username, revtime AS time FROM valid_edits"""

EDIT_LOG_QUALITY_REPORT_SQL = VALID_EDITS_CTE + """
SELECT src_file, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
       count(*) - count(DISTINCT value) AS repeated
FROM checked_lines GROUP BY src_file"""

ARTICLE_MONTHLY_COUNTS_SQL = VALID_EDITS_CTE + """
SELECT arttitle, substr(date, 1, 7) AS month, count(*) AS count FROM valid_edits GROUP BY ALL"""

ARTICLE_DAILY_COUNTS_SQL = VALID_EDITS_CTE + """
SELECT arttitle, date AS day, count(*) AS count FROM valid_edits GROUP BY ALL"""

USER_DAILY_COUNTS_SQL = VALID_EDITS_CTE + """
SELECT username, date AS day, count(*) AS count FROM valid_edits GROUP BY ALL"""

ARTICLE_ID_MONTHLY_COUNTS_SQL = VALID_EDITS_CTE + """
SELECT artid, substr(date, 1, 7) AS month, count(*) AS count FROM valid_edits GROUP BY ALL"""

TOP_ARTICLES_BY_MONTH_SQL = VALID_EDITS_CTE + """,
monthly AS (SELECT arttitle, substr(date, 1, 7) AS month, count(*) AS count FROM valid_edits GROUP BY ALL)
SELECT month, rank, arttitle, count FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY count DESC, arttitle) AS rank FROM monthly)
WHERE rank <= 10"""

TOP_EDITORS_BY_MONTH_SQL = VALID_EDITS_CTE + """,
monthly AS (SELECT substr(date, 1, 7) AS month, username, count(*) AS count FROM valid_edits GROUP BY ALL)
SELECT month, rank, username, count FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY count DESC, username) AS rank FROM monthly)
WHERE rank <= 10"""

USER_BASELINE_SQL = VALID_EDITS_CTE + "," + _BASELINE + """
SELECT username, count, total_edits, active_buckets FROM baseline"""

HISTORY_BURST_FLAGS_SQL = VALID_EDITS_CTE + """
SELECT 'a' AS global_id, strftime(make_timestamp(sec * 1000000), '%Y-%m-%d %H:%M:%S') AS edit_second,
       username, count
FROM (SELECT username, epoch_us(rev_ts) // 1000000 AS sec, count(*) AS count FROM valid_edits GROUP BY ALL)
WHERE count > 100"""

ARTICLE_TITLE_CHANGES_SQL = VALID_EDITS_CTE + """,
pairs AS (SELECT artid, arttitle, count(*) AS edits, min(rev_ts) AS first_edit, max(rev_ts) AS last_edit
          FROM valid_edits GROUP BY artid, arttitle)
SELECT * FROM pairs WHERE artid IN (SELECT artid FROM pairs GROUP BY artid HAVING count(*) >= 2)"""

REVID_CONFLICTS_SQL = VALID_EDITS_CTE + r"""
SELECT revid, count(DISTINCT regexp_replace(value, '\s+$', '')) AS versions, count(*) AS lines
FROM valid_edits GROUP BY revid HAVING count(DISTINCT regexp_replace(value, '\s+$', '')) >= 2"""

TITLE_WORDS_SQL = VALID_EDITS_CTE + """
SELECT 1::BIGINT AS count, word FROM (
    SELECT unnest(regexp_split_to_array(lower(arttitle), '[^A-Za-z0-9_]+')) AS word FROM valid_edits)
WHERE word <> ''"""

TITLE_WORD_COUNTS_SQL = VALID_EDITS_CTE + """
SELECT word, count(*) AS count FROM (
    SELECT unnest(regexp_split_to_array(lower(arttitle), '[^A-Za-z0-9_]+')) AS word FROM valid_edits)
WHERE word <> '' GROUP BY word"""

NUMBER_LOG_LINES_SQL = """
SELECT src_file, byte_offset, row_number() OVER (PARTITION BY src_file ORDER BY byte_offset) AS line_no, value
FROM edit_log"""

STAMP_INGEST_TIME_SQL = rf"""
SELECT src_file, byte_offset, regexp_replace(value, '\s+$', '') || ' {TEST_CLOCK}' AS value FROM edit_log"""

REPLAY_HISTORY_TO_STREAM_SQL = rf"""
SELECT src_file, CAST(row_number() OVER (PARTITION BY src_file ORDER BY byte_offset) AS VARCHAR) AS key,
       regexp_replace(value, '\s+$', '') || ' {TEST_CLOCK}' AS value
FROM edit_log"""

# Keyed counts ----------------------------------------------------------------------

_KEYED = r"""
WITH parsed AS (
    SELECT src_file, byte_offset, value, f,
           regexp_replace(trim(f[1]), '^"(.*)"$', '\1') AS id, trim(f[2]) AS raw_count
    FROM (SELECT *, string_split(value, ',') AS f FROM keyed_count_lines)
),
good AS (
    SELECT src_file, byte_offset, id, CAST(raw_count AS BIGINT) AS count FROM parsed
    WHERE len(f) = 2 AND regexp_full_match(id, '[0-9]+') AND regexp_full_match(raw_count, '-?[0-9]+')
      AND TRY_CAST(raw_count AS BIGINT) IS NOT NULL
)"""

READ_KEYED_COUNTS_SQL = _KEYED + "\nSELECT * FROM good"

SUM_KEYED_COUNTS_SQL = _KEYED + "\nSELECT id, CAST(sum(count) AS BIGINT) AS count FROM good GROUP BY id"

KEYED_COUNT_REJECTS_SQL = _KEYED + """
SELECT src_file, byte_offset, value,
       CASE WHEN coalesce(len(f), 0) <> 2 THEN 'field_count'
            WHEN NOT coalesce(regexp_full_match(id, '[0-9]+'), false) THEN 'bad_id'
            ELSE 'bad_count' END AS reason
FROM parsed
WHERE NOT (coalesce(len(f), 0) = 2 AND coalesce(regexp_full_match(id, '[0-9]+'), false)
           AND coalesce(regexp_full_match(raw_count, '-?[0-9]+'), false)
           AND TRY_CAST(raw_count AS BIGINT) IS NOT NULL)"""

# Live ---------------------------------------------------------------------------------

READ_EDIT_STREAM_SQL = """
SELECT DISTINCT partition_id, msg_offset, msg_key, value, arrival_ts FROM edit_stream WHERE topic = 'edit-events'"""

NORMALIZE_LIVE_EDITS_SQL = LIVE_CTE + """
SELECT revision, artid, revid, arttitle, revtime, date, time, username, userid, proc_time, proc_ts,
       arrival_ts, partition_id, msg_offset
FROM live_edits"""

MESSAGE_REJECTS_SQL = LIVE_CTE + """
SELECT DISTINCT partition_id, msg_offset, value, reason FROM live_checked WHERE reason IS NOT NULL"""

TOTAL_EDIT_COUNTS_SQL = LIVE_CTE + "\nSELECT * FROM totals"

USER_EDIT_COUNTS_SQL = LIVE_CTE + "\nSELECT * FROM user_counts"

ARRIVAL_WINDOW_TOTALS_SQL = LIVE_CTE + """
SELECT make_timestamp((epoch_us(arrival_ts) // 500000) * 500000) AS window_start, 'a' AS global_id,
       proc_time, count(*) AS count
FROM live_edits GROUP BY 1, 3"""

_ARRIVAL_USER = """,
window_counts AS (
    SELECT make_timestamp((epoch_us(arrival_ts) // 1000000) * 1000000) AS window_start, username, proc_time,
           count(*) AS count
    FROM live_edits GROUP BY 1, 2, 3
)"""

ARRIVAL_WINDOW_USER_COUNTS_SQL = LIVE_CTE + _ARRIVAL_USER + "\nSELECT * FROM window_counts"

STORED_USER_COUNTS_AS_CODED_SQL = LIVE_CTE + _ARRIVAL_USER + """
SELECT username, proc_time, arg_max(count, window_start) AS count FROM window_counts GROUP BY ALL"""

MERGE_PARTIAL_COUNTS_SQL = LIVE_CTE + _ARRIVAL_USER + """
SELECT username, proc_time, CAST(sum(count) AS BIGINT) AS count FROM window_counts GROUP BY ALL"""

FLAGS_AS_CODED_SQL = LIVE_CTE + _ARRIVAL_USER + """
SELECT window_start, 'a' AS global_id, proc_time, username, count FROM window_counts WHERE count > 100"""

FLAG_SUBSECOND_BURSTS_SQL = LIVE_CTE + """
SELECT window_start, 'a' AS global_id, proc_time, username, count FROM (
    SELECT make_timestamp((epoch_us(arrival_ts) // 500000) * 500000) AS window_start, username, proc_time,
           count(*) AS count
    FROM live_edits GROUP BY 1, 2, 3)
WHERE count > 50"""

FLAG_BURSTS_SQL = LIVE_CTE + "\nSELECT * FROM flags"

FLAG_AGAINST_BASELINE_SQL = BOTH_CTE + """
SELECT 'a' AS global_id, u.proc_time, u.username, u.count
FROM user_counts u LEFT JOIN baseline b ON u.username = b.username
WHERE CASE WHEN b.username IS NOT NULL THEN u.count * b.active_buckets > b.total_edits ELSE u.count > 100 END"""

DETECTOR_COMPARISON_SQL = BOTH_CTE + """
SELECT username, proc_time, count, fixed_flag, baseline_flag FROM (
    SELECT u.username, u.proc_time, u.count, u.count > 100 AS fixed_flag,
           CASE WHEN b.username IS NOT NULL THEN u.count * b.active_buckets > b.total_edits
                ELSE u.count > 100 END AS baseline_flag
    FROM user_counts u LEFT JOIN baseline b ON u.username = b.username)
WHERE fixed_flag OR baseline_flag"""

FLAG_COUNTS_BY_THRESHOLD_SQL = LIVE_CTE + """
SELECT t AS threshold, count(u.username) AS flagged_seconds, count(DISTINCT u.username) AS flagged_users
FROM (SELECT unnest([50, 75, 100, 150, 200])::BIGINT AS t) th
LEFT JOIN user_counts u ON u.count > th.t
GROUP BY t"""

BURST_EPISODES_SQL = LIVE_CTE + """,
numbered AS (
    SELECT username, epoch(strptime(proc_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS s, count,
           epoch(strptime(proc_time, '%Y-%m-%d %H:%M:%S'))::BIGINT
             - row_number() OVER (PARTITION BY username ORDER BY proc_time) AS run
    FROM flags
)
SELECT username, strftime(make_timestamp(min(s) * 1000000), '%Y-%m-%d %H:%M:%S') AS first_second,
       strftime(make_timestamp(max(s) * 1000000), '%Y-%m-%d %H:%M:%S') AS last_second,
       count(*) AS seconds, sum(count)::BIGINT AS edits, max(count) AS peak_count
FROM numbered GROUP BY username, run"""

FLAG_SUMMARY_BY_USER_SQL = LIVE_CTE + """
SELECT username, count(*) AS flagged_seconds, min(proc_time) AS first_flag, max(proc_time) AS last_flag,
       max(count) AS max_count, sum(count)::BIGINT AS flagged_edits
FROM flags GROUP BY username"""

NEW_USER_BURSTS_SQL = BOTH_CTE + """
SELECT f.* FROM flags f WHERE NOT EXISTS (SELECT 1 FROM valid_edits v WHERE v.username = f.username)"""

FLAGGED_USER_PROFILES_SQL = BOTH_CTE + """
SELECT f.username, f.max_count, b.count AS baseline_count, b.total_edits, b.active_buckets,
       h.first_edit, h.last_edit
FROM (SELECT username, max(count) AS max_count FROM flags GROUP BY username) f
LEFT JOIN baseline b ON b.username = f.username
LEFT JOIN (SELECT username, min(rev_ts) AS first_edit, max(rev_ts) AS last_edit FROM valid_edits GROUP BY username) h
       ON h.username = f.username"""

EVENT_TIME_THROUGHPUT_SQL = LIVE_CTE + """
SELECT make_timestamp((epoch_us(edit_ts) // 5000000) * 5000000) AS window_start, count(*) AS count
FROM live_edits WHERE edit_ts IS NOT NULL GROUP BY 1"""

INGEST_LAG_BY_SECOND_SQL = LIVE_CTE + """
SELECT proc_time, count(*) AS messages, count(*) FILTER (WHERE lag_us > 10000000) AS late,
       max(lag_us) AS max_lag_us, min(lag_us) AS min_lag_us
FROM (SELECT proc_time, epoch_us(arrival_ts) - epoch_us(proc_ts) AS lag_us FROM live_edits)
GROUP BY proc_time"""

SILENT_SECONDS_SQL = LIVE_CTE + """,
active AS (SELECT DISTINCT epoch_us(proc_ts) // 1000000 AS sec FROM live_edits)
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS proc_time
FROM (SELECT unnest(range((SELECT min(sec) + 1 FROM active), (SELECT max(sec) FROM active))) AS s)
WHERE s NOT IN (SELECT sec FROM active)"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, partition_id, msg_offset, count(*) AS deliveries FROM edit_stream
GROUP BY ALL HAVING count(*) > 1"""

OFFSET_GAPS_SQL = """
SELECT topic, partition_id, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset) AS distinct_offsets,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing
FROM edit_stream GROUP BY topic, partition_id"""

# Monitoring ----------------------------------------------------------------------------

LATEST_FLAGS_SQL = LIVE_CTE + """
SELECT position, proc_time, username, count FROM (
    SELECT *, row_number() OVER (ORDER BY proc_time DESC, username) AS position FROM flags)
WHERE position <= 5"""

LATEST_FLAGGED_USER_SQL = LIVE_CTE + """
SELECT username FROM flags ORDER BY proc_time DESC, username LIMIT 1"""

LATEST_FLAGGED_USER_ACTIVITY_SQL = LIVE_CTE + """
SELECT username, proc_time, count FROM user_counts
WHERE username = (SELECT username FROM flags ORDER BY proc_time DESC, username LIMIT 1)
ORDER BY proc_time DESC LIMIT 10"""

_RECENT = """,
recent AS (
    SELECT username, position, proc_time, count FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY proc_time DESC) AS position FROM user_counts)
    WHERE position <= 10
)"""

RECENT_USER_ACTIVITY_SQL = LIVE_CTE + _RECENT + "\nSELECT * FROM recent"

TOTAL_TREND_SQL = LIVE_CTE + """
SELECT proc_time, count FROM totals ORDER BY proc_time DESC LIMIT 200"""

TREND_RANGE_SQL = LIVE_CTE + """,
trend AS (SELECT proc_time, count FROM totals ORDER BY proc_time DESC LIMIT 200)
SELECT min(count) AS min_count, max(count) AS max_count,
       CASE WHEN min(count) IS NOT NULL THEN least(0, min(count))::DOUBLE END AS lo,
       CASE WHEN max(count) IS NOT NULL THEN greatest(50.0, 1.3 * max(count))::DOUBLE END AS hi
FROM trend"""

ACTIVITY_HISTOGRAM_SQL = LIVE_CTE + _RECENT + """,
span AS (SELECT username, min(count) AS m, max(count) AS mx FROM recent GROUP BY username),
bins AS (SELECT username, m, mx, unnest(range(10)) AS bin FROM span),
binned AS (
    SELECT r.username, CASE WHEN s.mx = s.m THEN 5 ELSE least((10 * (r.count - s.m)) // (s.mx - s.m), 9) END AS bin
    FROM recent r JOIN span s ON r.username = s.username
)
SELECT b.username, b.bin::INTEGER AS bin,
       CASE WHEN b.mx = b.m THEN (20 * b.m - 10 + 2 * b.bin) / 20.0
            ELSE (10 * b.m + b.bin * (b.mx - b.m)) / 10.0 END::DOUBLE AS lo,
       CASE WHEN b.mx = b.m THEN (20 * b.m - 10 + 2 * (b.bin + 1)) / 20.0
            ELSE (10 * b.m + (b.bin + 1) * (b.mx - b.m)) / 10.0 END::DOUBLE AS hi,
       count(x.bin) AS n
FROM bins b LEFT JOIN binned x ON x.username = b.username AND x.bin = b.bin
GROUP BY b.username, b.bin, b.m, b.mx"""

USER_ACTIVITY_SQL = LIVE_CTE + """
SELECT username, proc_time, count FROM user_counts WHERE username = 'Tamsin_O''Vell'"""

BUSIEST_INGEST_SECONDS_SQL = LIVE_CTE + """
SELECT rank, proc_time, count FROM (
    SELECT *, row_number() OVER (ORDER BY count DESC, proc_time) AS rank FROM totals)
WHERE rank <= 10"""

TOP_LIVE_EDITORS_SQL = LIVE_CTE + """
SELECT rank, username, total, active_seconds FROM (
    SELECT username, sum(count)::BIGINT AS total, count(*) AS active_seconds,
           row_number() OVER (ORDER BY sum(count) DESC, username) AS rank
    FROM user_counts GROUP BY username)
WHERE rank <= 10"""

# Table jobs -------------------------------------------------------------------------------

_LOADED = """,
loaded AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT revision, artid, revid, arttitle, revtime, date, time, username, userid, rev_ts,
               0 AS load_id, src_file, byte_offset,
               row_number() OVER (PARTITION BY revid ORDER BY src_file DESC, byte_offset DESC) AS rn
        FROM valid_edits)
    WHERE rn = 1
)"""

_UPDATES = r"""
update_lines AS (
    SELECT load_id, src_file, byte_offset, value, tk,
           CASE WHEN coalesce(len(tk), 0) = 7
                 AND regexp_full_match(tk[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{4})')
                THEN try_strptime(regexp_replace(tk[5], 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') END AS rev_ts
    FROM (SELECT *, string_split(regexp_replace(value, '\s+$', ''), ' ') AS tk FROM edit_log_updates)
),
merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY revid ORDER BY load_id DESC, src_file DESC, byte_offset DESC) AS rn
        FROM (
            SELECT revision, artid, revid, arttitle, revtime, date, time, username, userid, rev_ts, load_id,
                   src_file, byte_offset FROM loaded
            UNION ALL
            SELECT tk[1], tk[2], tk[3], tk[4], substr(tk[5], 1, 10) || ' ' || substr(tk[5], 12, 8),
                   substr(tk[5], 1, 10), substr(tk[5], 12, 8), tk[6], tk[7], rev_ts, load_id, src_file, byte_offset
            FROM update_lines WHERE len(tk) = 7 AND rev_ts IS NOT NULL))
    WHERE rn = 1
)"""

LOAD_EDIT_HISTORY_SQL = VALID_EDITS_CTE + _LOADED + """
SELECT revision, artid, revid, arttitle, revtime, date, time, username, userid, rev_ts FROM loaded"""

UPSERT_EDIT_HISTORY_UPDATES_SQL = VALID_EDITS_CTE + _LOADED + "," + _UPDATES + """
SELECT revision, artid, revid, arttitle, revtime, date, time, username, userid, rev_ts, load_id FROM merged"""

CHANGED_REVISIONS_SQL = VALID_EDITS_CTE + _LOADED + "," + _UPDATES + """
SELECT o.revid, o.arttitle AS old_arttitle, n.arttitle AS new_arttitle, o.username AS old_username,
       n.username AS new_username, o.revtime AS old_revtime, n.revtime AS new_revtime, n.load_id
FROM loaded o JOIN merged n ON o.revid = n.revid
WHERE o.arttitle IS DISTINCT FROM n.arttitle OR o.username IS DISTINCT FROM n.username
   OR o.revtime IS DISTINCT FROM n.revtime"""

ARTICLE_MONTHLY_COUNTS_AFTER_UPDATES_SQL = VALID_EDITS_CTE + _LOADED + "," + _UPDATES + """
SELECT arttitle, substr(date, 1, 7) AS month, count(*) AS count FROM merged GROUP BY ALL"""

PREVIEW_EDITS_SQL = VALID_EDITS_CTE + _LOADED + """
SELECT row_number() OVER (ORDER BY TRY_CAST(revid AS DECIMAL(38, 0)), revid) AS position,
       revid, arttitle, revtime, username
FROM loaded ORDER BY TRY_CAST(revid AS DECIMAL(38, 0)), revid LIMIT 10"""

REFRESH_HISTORY_TABLES_SQL = VALID_EDITS_CTE + _LOADED + "," + _UPDATES + """
SELECT username, date AS day, count(*) AS count FROM merged GROUP BY ALL"""

BASELINE_HOURLY_PROFILE_SQL = VALID_EDITS_CTE + """
SELECT username, CAST(epoch_us(rev_ts) // 3600000000 % 24 AS INT) AS hour, count(*) AS total_edits,
       count(DISTINCT epoch_us(rev_ts) // 1000000) AS active_seconds, total_edits / active_seconds AS mean_edits
FROM valid_edits GROUP BY ALL"""

ARCHIVE_LIVE_EDITS_SQL = VALID_EDITS_CTE + _LOADED + "," + _LIVE + """,
newest AS (
    SELECT * FROM live_edits WHERE edit_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY revid ORDER BY arrival_ts DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT revision, artid, revid, arttitle, revtime, date, time, username, userid, rev_ts
FROM loaded WHERE revid NOT IN (SELECT revid FROM newest)
UNION ALL SELECT revision, artid, revid, arttitle, revtime, date, time, username, userid, edit_ts FROM newest"""

UNEXPECTED_TRAFFIC_SQL = LIVE_CTE + """,
minutes AS (SELECT date_trunc('minute', proc_ts) AS start, count(*) AS count FROM live_edits GROUP BY ALL),
judged AS (
    SELECT start, count, (SELECT coalesce(sum(b.count), 0) FROM minutes b
                       WHERE b.start < m.start AND b.start >= m.start - INTERVAL 10 MINUTE) AS trend_edits
    FROM minutes m WHERE start >= (SELECT min(start) FROM minutes) + INTERVAL 10 MINUTE
)
SELECT strftime(start, '%Y-%m-%d %H:%M') AS minute, count, CAST(trend_edits AS BIGINT) AS trend_edits
FROM judged WHERE 10 * count > 2 * trend_edits"""

ACCOUNT_OVERVIEW_SQL = VALID_EDITS_CTE + _LOADED + "," + _UPDATES + "," + _LIVE + """
SELECT username, CAST(sum(h) AS BIGINT) AS history_edits, CAST(sum(l) AS BIGINT) AS live_edits,
       CAST(sum(f) AS BIGINT) AS flagged_seconds
FROM (SELECT username, 1 AS h, 0 AS l, 0 AS f FROM merged
      UNION ALL SELECT username, 0, count, 0 FROM user_counts
      UNION ALL SELECT username, 0, 0, 1 FROM flags)
GROUP BY username"""

EDITOR_RETENTION_SQL = VALID_EDITS_CTE + """,
active AS (SELECT DISTINCT username, date_trunc('month', rev_ts AT TIME ZONE 'UTC') AS month FROM valid_edits),
started AS (SELECT username, min(month) AS first FROM active GROUP BY username)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INT) AS months_later,
       count(*) AS users
FROM active JOIN started USING (username) GROUP BY ALL"""

BASELINE_BACKTEST_SQL = VALID_EDITS_CTE + """,
seconds AS (
    SELECT username, strftime(rev_ts AT TIME ZONE 'UTC', '%Y-%m') AS month, epoch_us(rev_ts) // 1000000 AS second,
           count(*) AS count
    FROM valid_edits GROUP BY ALL
),
months AS (SELECT username, month, sum(count) AS edits, count(*) AS active FROM seconds GROUP BY ALL),
known AS (
    SELECT m.username, m.month, sum(b.edits) AS total_edits, sum(b.active) AS active_buckets
    FROM months m LEFT JOIN months b ON b.username = m.username AND b.month < m.month GROUP BY ALL
)
SELECT month, count(*) AS user_seconds, count(*) FILTER (total_edits IS NULL) AS new_user_seconds,
       count(*) FILTER (CASE WHEN total_edits IS NULL THEN count > 100
                             ELSE count * active_buckets > total_edits END) AS baseline_flags,
       count(*) FILTER (count > 100) AS fixed_flags
FROM seconds JOIN known USING (username, month) GROUP BY month"""

WITHDRAW_HISTORY_LOAD_SQL = UPSERT_EDIT_HISTORY_UPDATES_SQL.replace(
    "FROM edit_log_updates", "FROM edit_log_updates WHERE load_id <> 6"
)

REPAIR_REJECTED_EDITS_SQL = VALID_EDITS_CTE + r""",
fields AS (
    SELECT src_file, byte_offset, regexp_extract(
        trim(value, ' ' || chr(9) || chr(13)),
        '^([^ ]+) +([0-9]+) +([0-9]+) +([^ ].*?) +([0-9]{4}-[0-9]{2}-[0-9]{2})(?:T| +)([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:?[0-9]{2}) +([^ ]+) +([^ ]+)$',
        ['revision', 'artid', 'revid', 'title', 'date', 'time', 'zone', 'username', 'userid']) AS f
    FROM checked_lines WHERE reason IS NOT NULL
)
SELECT f.revision, f.artid, f.revid, regexp_replace(f.title, ' +', '_', 'g') AS arttitle,
       f.date || ' ' || f.time AS revtime, f.date AS date, f.time AS time, f.username, f.userid,
       try_strptime(f.date || f.time || replace(replace(f.zone, ':', ''), 'Z', '+0000'), '%Y-%m-%d%H:%M:%S%z') AS rev_ts,
       src_file, byte_offset
FROM fields WHERE f.revision <> '' AND rev_ts IS NOT NULL"""

COORDINATED_ACCOUNTS_SQL = "WITH RECURSIVE " + _LIVE + """,
present AS (SELECT DISTINCT username, artid, epoch_us(proc_ts) // 1000000 AS second FROM live_edits),
links AS (
    SELECT a.username, b.username AS other
    FROM present a JOIN present b ON a.artid = b.artid AND a.username <> b.username AND abs(a.second - b.second) <= 60
    GROUP BY ALL HAVING count(DISTINCT a.artid) >= 3
),
reach AS (
    SELECT username, other FROM links
    UNION SELECT r.username, l.other FROM reach r JOIN links l ON l.username = r.other
)
SELECT username, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.username = r.username) AS links
FROM reach r GROUP BY username"""

REPLAY_CAPTURED_MESSAGES_SQL = LIVE_CTE + """,
placed AS (
    SELECT username, proc_time, proc_ts, arrival_ts, count(*) OVER (PARTITION BY username, proc_time) AS count,
           row_number() OVER (PARTITION BY username, proc_time ORDER BY arrival_ts) AS place
    FROM live_edits
)
SELECT username, proc_time, count, arrival_ts AS flagged_at, epoch_us(arrival_ts) - epoch_us(proc_ts) AS delay_us
FROM placed WHERE place = 101"""
