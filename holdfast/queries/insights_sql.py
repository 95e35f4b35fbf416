"""DuckDB SQL for the exact (non-approximate) user and churn reports."""

from holdfast.queries.shared_sql import (
    ARCHIVE_USERS,
    DATED_EVENTS,
    HAS_FINITE_FEATURES,
    FINITE_MINUTES,
    SCORING_USERS,
    TRAINABLE_USERS,
    unpivot_features,
)

_WITH_CHURN_TIME = f"""(
    SELECT *, min(event_time) FILTER (churn_label = 1) OVER (PARTITION BY user_id) AS churn_time,
        min(event_time) OVER (PARTITION BY user_id) AS first_time
    FROM {DATED_EVENTS})"""

FEATURE_SUMMARY_BY_LABEL = f"""
SELECT label, feature, count(*) AS users, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM {unpivot_features(TRAINABLE_USERS)} GROUP BY label, feature"""

FEATURE_CORRELATIONS = f"""
WITH names AS (
    SELECT unnest(['total_call_duration', 'avg_data_usage', 'total_complaints', 'label']) AS name,
        unnest([1, 2, 3, 4]) AS place),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY place ORDER BY value)
        + (count(*) OVER (PARTITION BY place, value) - 1) / 2 AS mean_rank
    FROM (
        SELECT user_id, unnest([1, 2, 3, 4]) AS place,
            unnest([total_call_duration, avg_data_usage, total_complaints::DOUBLE, label::DOUBLE]) AS value
        FROM {TRAINABLE_USERS}))
SELECT f.name AS first_name, s.name AS second_name, count(a.user_id) AS users,
    nullif(corr(a.value, b.value), 'NaN') AS pearson,
    nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
FROM names f JOIN names s ON f.place < s.place
LEFT JOIN ranked a ON a.place = f.place
LEFT JOIN ranked b ON b.place = s.place AND b.user_id = a.user_id
GROUP BY 1, 2"""

CHURN_RATE_BY_FEATURE_DECILE = f"""
SELECT feature, (1 + 10 * smaller // everyone)::INT AS decile, min(value) AS min_value,
    max(value) AS max_value, count(*) AS users, sum(label)::BIGINT AS churners, avg(label) AS churn_rate
FROM (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS smaller,
        count(*) OVER (PARTITION BY feature) AS everyone
    FROM {unpivot_features(TRAINABLE_USERS)})
GROUP BY 1, 2"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT feature, value, true AS trained FROM {unpivot_features(ARCHIVE_USERS)} WHERE {HAS_FINITE_FEATURES}
    UNION ALL SELECT feature, value, false FROM {unpivot_features(SCORING_USERS)} WHERE {HAS_FINITE_FEATURES}),
gaps AS (
    SELECT *, count(*) FILTER (trained) OVER upto / nullif(count(*) FILTER (trained) OVER whole, 0)
        - count(*) FILTER (NOT trained) OVER upto / nullif(count(*) FILTER (NOT trained) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (trained) AS train_users, count(*) FILTER (NOT trained) AS scoring_users,
    median(value) FILTER (trained) AS train_median, median(value) FILTER (NOT trained) AS scoring_median,
    max(abs(gap)) AS max_gap
FROM (SELECT unnest(['total_call_duration', 'avg_data_usage', 'total_complaints']) AS feature)
LEFT JOIN gaps USING (feature) GROUP BY feature"""

MONTHLY_CHURN_RATE = f"""
WITH exposed AS (
    SELECT user_id, date_trunc('month', event_time)::DATE AS event_month,
        min(event_time) = min(first_time) AS is_new, bool_or(event_time = churn_time) AS leaves,
        {FINITE_MINUTES} AS talked
    FROM {_WITH_CHURN_TIME} WHERE churn_time IS NULL OR churn_time >= date_trunc('month', event_time)
    GROUP BY 1, 2)
SELECT event_month, count(*) AS exposed_users, count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (leaves) AS churners, churners / exposed_users AS churn_rate,
    sum(talked) AS exposed_minutes, coalesce(sum(talked) FILTER (leaves), 0) AS churner_minutes
FROM exposed GROUP BY event_month"""

COHORT_RETENTION = f"""
WITH users AS (
    SELECT date_trunc('month', min(event_time))::DATE AS cohort_month,
        list(DISTINCT date_trunc('month', event_time)::DATE) AS months
    FROM {DATED_EVENTS} GROUP BY user_id),
cohorts AS (SELECT cohort_month, count(*) AS size FROM users GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, active)::INT AS months_later, count(*) AS active_users,
    count(*) FILTER (active > cohort_month AND NOT list_contains(months, (active - INTERVAL 1 MONTH)::DATE))
        AS returning_users,
    count(*) / max(size) AS active_share
FROM (SELECT *, unnest(months) AS active FROM users) JOIN cohorts USING (cohort_month) GROUP BY 1, 2"""

CHURN_SURVIVAL_CURVE = f"""
WITH users AS (
    SELECT min(event_time)::DATE AS started, (min(event_time) FILTER (churn_label = 1))::DATE AS left_on,
        max(event_time)::DATE AS last_seen
    FROM {DATED_EVENTS} WHERE event_time::DATE BETWEEN '2024-01-01' AND '2024-06-30' GROUP BY user_id),
endings AS (
    SELECT date_trunc('month', started)::DATE AS cohort_month,
        (coalesce(left_on, last_seen) - started)::INT AS tenure_days,
        count(left_on) AS churners, count(*) - count(left_on) AS censored
    FROM users GROUP BY 1, 2),
risks AS (
    SELECT cohort_month, tenure_days,
        (SELECT sum(churners + censored) FROM endings later
            WHERE later.cohort_month = e.cohort_month AND later.tenure_days >= e.tenure_days
        )::BIGINT AS at_risk,
        churners, censored
    FROM endings e)
SELECT *, product(1 - churners / at_risk) OVER (PARTITION BY cohort_month ORDER BY tenure_days) AS survival
FROM risks"""

CHURN_AFTER_COMPLAINT = f"""
WITH complaints AS (
    SELECT *, least(row_number() OVER (PARTITION BY user_id ORDER BY event_time), 5)::INT AS complaint_no
    FROM (
        SELECT DISTINCT user_id, event_time, churn_time FROM {_WITH_CHURN_TIME}
        WHERE complaint_flag > 0 AND event_time < '2024-06-01'
            AND (churn_time IS NULL OR event_time < churn_time)))
SELECT complaint_no, count(*) AS complaints,
    count(*) FILTER (churn_time <= event_time + INTERVAL 720 HOUR) AS followed_by_churn,
    followed_by_churn / count(*) AS churn_rate
FROM complaints GROUP BY complaint_no"""

USAGE_BEFORE_CHURN = f"""
SELECT ceil((churn_time::DATE - event_time::DATE) / 7)::INT AS weeks_before,
    count(DISTINCT user_id) AS users, count(*) AS event_count,
    avg(call_duration_mins::DOUBLE) FILTER (isfinite(call_duration_mins)) AS mean_minutes,
    avg(data_usage_mb::DOUBLE) FILTER (isfinite(data_usage_mb)) AS mean_megabytes,
    count(*) FILTER (complaint_flag > 0) / count(*) AS complaint_rate
FROM {_WITH_CHURN_TIME} WHERE churn_time::DATE - event_time::DATE BETWEEN 1 AND 56 GROUP BY 1"""
