"""DuckDB SQL for the scoring queries whose results do not depend on a newly trained model."""

from holdfast.queries.shared_sql import (
    ARCHIVE_USERS,
    DATED_EVENTS,
    FEATURES,
    HAS_FINITE_FEATURES,
    SCORING_USERS,
    TRAINABLE_USERS,
    VALID_SCORES,
    unpivot_features,
    forest_decision_paths,
)

SCHEDULED_RUN_RESTART_JOB = f"""
SELECT 'clean' AS stage, count(user_id) AS row_count, 1 AS finished_in FROM usage_log
UNION ALL SELECT 'features', count(*), 1 FROM {ARCHIVE_USERS}
UNION ALL SELECT 'model', count(*), 2 FROM {TRAINABLE_USERS}
UNION ALL SELECT 'scores', count(*), 2 FROM {SCORING_USERS} WHERE {HAS_FINITE_FEATURES}"""

DEPLOYED_FOREST_SCORES = f"""
SELECT user_id, sum(share) AS churn_votes, avg(share) AS churn_probability,
    (avg(share) > 0.5)::INT AS prediction
FROM {forest_decision_paths(SCORING_USERS)} WHERE is_leaf GROUP BY user_id"""

RISK_REASONS = f"""
SELECT user_id, avg(share) FILTER (node_no = 1) AS base_probability,
    sum(if(credited = 0, change, 0)) / count(DISTINCT tree_no) AS minutes_effect,
    sum(if(credited = 1, change, 0)) / count(DISTINCT tree_no) AS megabytes_effect,
    sum(if(credited = 2, change, 0)) / count(DISTINCT tree_no) AS complaints_effect,
    avg(share) FILTER (is_leaf) AS churn_probability
FROM {forest_decision_paths(SCORING_USERS)} GROUP BY user_id"""

PARTIAL_DEPENDENCE = f"""
WITH users AS (
    SELECT *, count(*) OVER (PARTITION BY feature ORDER BY value) AS reached,
        count(*) OVER (PARTITION BY feature) AS everyone
    FROM {unpivot_features(SCORING_USERS)} WHERE {HAS_FINITE_FEATURES}),
grid AS (
    SELECT feature, grid_percent::INT AS grid_percent, min(value) AS grid_value
    FROM users JOIN range(10, 100, 10) points(grid_percent) ON 100 * reached >= grid_percent * everyone
    GROUP BY 1, 2),
varied AS (
    SELECT struct_pack(feature, grid_percent, grid_value) AS user_id,
        if(feature = 'total_call_duration', grid_value, total_call_duration) AS total_call_duration,
        if(feature = 'avg_data_usage', grid_value, avg_data_usage) AS avg_data_usage,
        if(feature = 'total_complaints', grid_value, total_complaints) AS total_complaints
    FROM users JOIN grid USING (feature))
SELECT user_id.feature, user_id.grid_percent, user_id.grid_value, avg(share) AS mean_probability
FROM {forest_decision_paths("varied")} WHERE is_leaf GROUP BY 1, 2, 3"""

HIGH_VALUE_AT_RISK = f"""
WITH valued AS (SELECT * FROM {ARCHIVE_USERS} WHERE isfinite(total_call_duration)),
risks AS (
    SELECT user_id, max(score) AS risk FROM {VALID_SCORES}
    WHERE scored_on = (SELECT max(scored_on) FROM {VALID_SCORES}) GROUP BY user_id)
SELECT user_id, (row_number() OVER (ORDER BY risk DESC, user_id))::INT AS risk_rank, total_call_duration, risk
FROM valued JOIN risks USING (user_id)
WHERE total_call_duration >= (SELECT quantile_cont(total_call_duration, 0.75) FROM valued)
QUALIFY risk_rank <= 100"""

CURRENT_SCORE_UPSERT = f"""
SELECT *, lead(scored_on) OVER newest_first AS previous_on, lead(score) OVER newest_first AS previous_score,
    score > 0.5 AND coalesce(lead(score) OVER newest_first, 0) <= 0.5 AS newly_at_risk
FROM (SELECT user_id, scorer, scored_on, max(score) AS score FROM {VALID_SCORES} GROUP BY 1, 2, 3)
WINDOW newest_first AS (PARTITION BY user_id, scorer ORDER BY scored_on DESC)
QUALIFY row_number() OVER newest_first = 1"""

FORECAST_OUTCOME_JOB = f"""
WITH forecasts AS (SELECT user_id, scorer, scored_on, max(score) AS score FROM {VALID_SCORES} GROUP BY ALL),
evidence AS (FROM usage_log WHERE event_time < '2024-07-01' AND received_at < '2024-07-01'),
seen AS (
    SELECT user_id, scorer, scored_on, score,
        bool_or(churn_label = 1 AND event_time < scored_on) AS left_before,
        bool_or(churn_label = 0 AND event_time >= scored_on) AS retained,
        min(event_time) FILTER (
            churn_label = 1 AND event_time >= scored_on AND event_time < scored_on + 30) AS churn_time
    FROM forecasts LEFT JOIN evidence USING (user_id) GROUP BY 1, 2, 3, 4)
SELECT user_id, scorer, scored_on, score,
    CASE WHEN left_before THEN 'left_before' WHEN churn_time IS NOT NULL THEN 'left'
        WHEN scored_on + 30 > DATE '2024-07-01' THEN 'pending' WHEN retained THEN 'stayed'
        ELSE 'unknown' END AS outcome,
    churn_time
FROM seen"""

WARNING_LEAD_TIME = f"""
WITH events AS (
    SELECT *, event_time::DATE AS day FROM {DATED_EVENTS} WHERE day BETWEEN '2024-01-01' AND '2024-06-30'),
users AS (SELECT user_id, min(day) FILTER (churn_label = 1) AS churn_date FROM events GROUP BY 1),
scored AS (
    SELECT DISTINCT user_id AS account, day AS scored_on FROM events JOIN users USING (user_id)
    WHERE churn_date IS NULL OR day < churn_date),
views AS (
    SELECT struct_pack(account, scored_on) AS user_id, {FEATURES}
    FROM scored JOIN events ON events.user_id = account AND day <= scored_on GROUP BY 1),
flags AS (
    SELECT user_id.account AS account, user_id.scored_on AS day, avg(share) > 0.5 AS flagged
    FROM {forest_decision_paths("views")} WHERE is_leaf GROUP BY 1, 2)
SELECT user_id, churn_date, count(day) AS scored_days, count(*) FILTER (flagged) AS flagged_days,
    min(day) FILTER (flagged) AS first_flagged_on, (churn_date - first_flagged_on)::INT AS lead_days
FROM users LEFT JOIN flags ON user_id = account GROUP BY 1, 2"""
