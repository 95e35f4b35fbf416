"""DuckDB queries for the expected output of each stream after it has processed the full log."""

from holdfast.queries.shared_sql import (
    CSV_ROWS,
    DATED_EVENTS,
    FEATURES,
    FILLED_FIELDS,
    COMPLAINT_FLAG,
    LABEL,
    LOG_FIELDS,
    SCORING_USERS,
    SUMS,
    forest_decision_paths,
)

_ON_TIME = f"""(
    SELECT * FROM {DATED_EVENTS}
    WHERE event_time BETWEEN received_at - INTERVAL 72 HOUR AND received_at + INTERVAL 72 HOUR)"""

STREAM_CSV_CLEAN_INGEST = (
    f"SELECT file_name, {FILLED_FIELDS} FROM {CSV_ROWS} WHERE user_id IS NOT NULL"
)

STREAM_USER_FEATURES = f"""
SELECT user_id, count(*) AS event_count, {FEATURES}, {LABEL}, max(event_time) AS last_event_time
FROM usage_log WHERE user_id IS NOT NULL GROUP BY user_id"""

STREAM_RISK_WATCHLIST = f"""
SELECT user_id, event_count, avg(share) AS churn_probability
FROM {forest_decision_paths(SCORING_USERS)} JOIN {SCORING_USERS} USING (user_id)
WHERE is_leaf GROUP BY 1, 2 HAVING avg(share) > 0.5"""

STREAM_HOURLY_USAGE = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS event_count, {SUMS}
FROM {_ON_TIME} GROUP BY 1"""

STREAM_RESENT_EVENT_REMOVAL = f"SELECT DISTINCT {LOG_FIELDS} FROM {_ON_TIME}"

STREAM_REPEAT_COMPLAINT_ALERTS = f"""
SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous_time,
    count(*) OVER (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 168 HOUR PRECEDING)
        AS complaints_7_days
FROM (SELECT DISTINCT user_id, event_time FROM {DATED_EVENTS} WHERE complaint_flag > 0)
QUALIFY complaints_7_days > 1"""

STREAM_ACTIVITY_SPELLS = f"""
WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 336 HOUR
        AS after_silence
    FROM {_ON_TIME}),
spells AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY user_id ORDER BY event_time) AS spell_no
    FROM gaps)
SELECT user_id, min(event_time) AS spell_start, max(event_time) AS spell_end, count(*) AS event_count,
    sum({COMPLAINT_FLAG})::BIGINT AS complaints
FROM spells GROUP BY user_id, spell_no"""
