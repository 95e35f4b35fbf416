"""DuckDB reference queries for the per-user tables."""

from holdfast.queries.shared_sql import (
    ARCHIVE_USERS,
    CSV_ROWS,
    DATED_EVENTS,
    FEATURES,
    COMPLAINT_FLAG,
    LABEL,
    LOG_FIELDS,
    MEGABYTES,
    MINUTES,
    SCORING_USERS,
)

USER_FEATURES_JOB = f"""
SELECT *, [total_call_duration, avg_data_usage, total_complaints::DOUBLE] AS features
FROM (SELECT user_id, {FEATURES}, {LABEL} FROM {CSV_ROWS} WHERE user_id IS NOT NULL GROUP BY user_id)"""

ARCHIVE_USER_FEATURES = f"SELECT * FROM {ARCHIVE_USERS}"

USER_CALL_TOTAL = f"SELECT user_id, total_call_duration FROM {ARCHIVE_USERS}"

USER_DATA_AVG = f"SELECT user_id, avg_data_usage FROM {ARCHIVE_USERS}"

USER_COMPLAINTS = f"SELECT user_id, total_complaints FROM {ARCHIVE_USERS}"

USER_LABEL = "SELECT user_id, max(churn_label) AS label FROM usage_log WHERE user_id IS NOT NULL GROUP BY 1"

FEATURE_VECTORS = f"""
SELECT user_id, total_call_duration AS slot_0, avg_data_usage AS slot_1, total_complaints::DOUBLE AS slot_2
FROM {ARCHIVE_USERS}"""

HORIZON_FEATURES = f"""
WITH past AS (
    SELECT user_id, {FEATURES}, count(*) FILTER (churn_label = 1) > 0 AS churned_before
    FROM {DATED_EVENTS} WHERE event_time < '2024-06-01' GROUP BY user_id),
ahead AS (
    SELECT user_id, {LABEL} FROM {DATED_EVENTS}
    WHERE event_time >= '2024-06-01' AND event_time < '2024-07-01' GROUP BY user_id)
SELECT past.*, coalesce(label, 0) AS label FROM past LEFT JOIN ahead USING (user_id)"""

HORIZON_SNAPSHOTS = f"""
WITH cutoffs AS (SELECT DATE '2024-02-03' + 7 * week::INT AS cutoff_date FROM range(18) weeks(week)),
known AS (
    SELECT cutoff_date, user_id, count(*) AS event_count, {FEATURES}
    FROM {DATED_EVENTS} JOIN cutoffs ON event_time < cutoff_date AND received_at < cutoff_date
    GROUP BY cutoff_date, user_id HAVING count(*) FILTER (churn_label = 1) = 0)
SELECT *, EXISTS (
    SELECT 1 FROM usage_log e WHERE e.user_id = known.user_id AND churn_label = 1
        AND event_time >= cutoff_date AND event_time < cutoff_date + 30)::INT AS label
FROM known"""

MONTHLY_USER_FEATURES = f"""
WITH months AS (
    SELECT user_id, date_trunc('month', event_time)::DATE AS event_month, {FEATURES}, {LABEL}
    FROM {DATED_EVENTS} GROUP BY 1, 2)
SELECT m.*,
    CASE WHEN isfinite(m.total_call_duration) AND isfinite(p.total_call_duration)
        AND p.total_call_duration > 0 THEN m.total_call_duration / p.total_call_duration END AS minutes_ratio,
    m.total_complaints - p.total_complaints AS complaints_change
FROM months m
LEFT JOIN months p ON p.user_id = m.user_id AND p.event_month + INTERVAL 1 MONTH = m.event_month"""

ROLLING_30_DAY_FEATURES = f"""
SELECT d.user_id, event_date, count(*) AS event_count, {FEATURES}
FROM (SELECT DISTINCT user_id, event_time::DATE AS event_date FROM {DATED_EVENTS}) d
JOIN {DATED_EVENTS} e ON e.user_id = d.user_id AND event_time::DATE BETWEEN event_date - 29 AND event_date
GROUP BY 1, 2"""

RECENCY_FEATURES = f"""
SELECT user_id, (DATE '2024-07-01' - min(active_on))::INT AS tenure_days,
    (DATE '2024-07-01' - max(active_on))::INT AS days_since_event, count(DISTINCT active_on) AS active_days,
    nullif(max(gap), 0)::INT AS longest_gap_days,
    (DATE '2024-07-01' - max(active_on) FILTER (complaint_flag > 0))::INT AS days_since_complaint
FROM (
    SELECT *, event_time::DATE AS active_on,
        event_time::DATE - lag(event_time::DATE) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM {DATED_EVENTS} WHERE event_time < '2024-07-01')
GROUP BY user_id"""

USAGE_TREND_FEATURES = f"""
WITH events AS (
    SELECT *, (event_time::DATE - DATE '2024-04-08') // 7 AS week
    FROM {DATED_EVENTS} WHERE event_time >= '2024-04-08' AND event_time < '2024-07-01'),
weeks AS (
    SELECT user_id, week, count(event_time) AS events,
        sum({MINUTES}) AS m, sum({MEGABYTES}) AS d, sum({COMPLAINT_FLAG})::DOUBLE AS c
    FROM (SELECT DISTINCT user_id, unnest(range(12)) AS week FROM events)
    LEFT JOIN events USING (user_id, week) GROUP BY 1, 2)
SELECT user_id, (count(*) FILTER (events > 0))::INT AS active_weeks,
    CASE WHEN bool_and(isfinite(m)) THEN regr_slope(m, week) FILTER (isfinite(m)) END AS minutes_slope,
    CASE WHEN bool_and(isfinite(d)) THEN regr_slope(d, week) FILTER (isfinite(d)) END AS megabytes_slope,
    regr_slope(c, week) AS complaints_slope
FROM weeks GROUP BY user_id"""

MEDIAN_FILLED_FEATURES = """
WITH readings AS (
    SELECT user_id, CASE WHEN isfinite(call_duration_mins) THEN call_duration_mins::DOUBLE END AS m,
        CASE WHEN isfinite(data_usage_mb) THEN data_usage_mb::DOUBLE END AS d
    FROM usage_log WHERE user_id IS NOT NULL),
own AS (SELECT user_id, median(m) AS own_m, median(d) AS own_d FROM readings GROUP BY user_id)
SELECT user_id, sum(coalesce(m, own_m, (SELECT median(m) FROM readings), 0)) AS total_call_duration,
    avg(coalesce(d, own_d, (SELECT median(d) FROM readings), 0)) AS avg_data_usage,
    count(*) - count(m) AS filled_minutes, count(*) - count(d) AS filled_megabytes
FROM readings JOIN own USING (user_id) GROUP BY user_id"""

MONTHLY_FEATURE_REFRESH_JOB = f"""
SELECT user_id, count(*) AS event_count, {FEATURES}, {LABEL},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM (
    SELECT {LOG_FIELDS}, false AS is_new FROM usage_log UNION ALL SELECT {LOG_FIELDS}, true FROM {CSV_ROWS})
WHERE user_id IS NOT NULL GROUP BY user_id"""

LABEL_NOTICE_MERGE = f"""
SELECT user_id, total_call_duration, avg_data_usage, total_complaints, churn_label AS label, notice_id
FROM {SCORING_USERS} FULL JOIN (
    SELECT * FROM label_notices WHERE user_id IS NOT NULL AND decided_at IS NOT NULL AND churn_label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY decided_at DESC, notice_id DESC) = 1
) USING (user_id)"""

TRAIN_TEST_SPLIT = f"""
SELECT user_id, label,
    if(('0x' || left(md5('42:' || user_id), 8))::BIGINT % 100 >= 80, 'test', 'train') AS side
FROM {ARCHIVE_USERS}"""
