"""DuckDB reference queries for the exact evaluation metrics over the score history."""

from holdfast.queries.shared_sql import FINITE_MINUTES, LABELLED_SCORES, VALID_SCORES

_BAND = "least(floor(score * 10), 9)::INT"


def _metrics_sql(rows: str, group_by: str) -> str:
    """Build a subquery for per-group counts, accuracy and AUC, using the Mann-Whitney rank sum."""
    return f"""(
    SELECT {group_by}, count(*) AS row_count, sum(label)::BIGINT AS churners,
        (sum(label * mean_rank) - churners * (churners + 1) / 2)
            / nullif(churners * (row_count - churners), 0) AS auc,
        avg(((score > 0.5)::INT = label)::INT) AS accuracy
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
        FROM {rows})
    GROUP BY {group_by})"""


METRICS_REPORT = f"SELECT * FROM {_metrics_sql(LABELLED_SCORES, 'scorer, scored_on')}"

ROC_AUC = f"SELECT * EXCLUDE (accuracy) FROM {_metrics_sql(LABELLED_SCORES, 'scorer')}"

ACCURACY = f"""
SELECT scorer, count(*) FILTER (score > 0.5 AND label = 1) AS true_pos,
    count(*) FILTER (score > 0.5 AND label = 0) AS false_pos,
    count(*) FILTER (score <= 0.5 AND label = 0) AS true_neg,
    count(*) FILTER (score <= 0.5 AND label = 1) AS false_neg, (true_pos + true_neg) / count(*) AS accuracy
FROM {LABELLED_SCORES} GROUP BY scorer"""

ROC_PRECISION_RECALL_CURVE = f"""
SELECT scorer, scored_on, threshold, true_pos, false_pos, true_pos / nullif(churners, 0) AS true_pos_rate,
    false_pos / nullif(stayers, 0) AS false_pos_rate, true_pos / (true_pos + false_pos) AS precision_rate
FROM (
    SELECT DISTINCT scorer, scored_on, score AS threshold,
        (sum(label) OVER flagged)::BIGINT AS true_pos, (sum(1 - label) OVER flagged)::BIGINT AS false_pos,
        sum(label) OVER run AS churners, sum(1 - label) OVER run AS stayers
    FROM {LABELLED_SCORES}
    WINDOW run AS (PARTITION BY scorer, scored_on),
        flagged AS (PARTITION BY scorer, scored_on ORDER BY score DESC))"""

BEST_DECISION_THRESHOLD = f"""
WITH choices AS (
    SELECT scorer, scored_on, threshold AS best_threshold,
        2 * true_pos / (true_pos + false_pos + max(true_pos) OVER (PARTITION BY scorer, scored_on))
            AS best_f1,
        true_pos + false_pos AS flagged_rows
    FROM ({ROC_PRECISION_RECALL_CURVE}) WHERE true_pos_rate IS NOT NULL AND false_pos_rate IS NOT NULL),
best AS (
    SELECT * FROM choices
    QUALIFY row_number() OVER (PARTITION BY scorer, scored_on ORDER BY best_f1 DESC, best_threshold DESC) = 1)
SELECT scorer, scored_on, best_threshold, best_f1, flagged_rows,
    2 * sum(label * (score >= carried)::INT) / (sum((score >= carried)::INT) + sum(label)) AS carried_f1
FROM (SELECT *, lag(best_threshold) OVER (PARTITION BY scorer ORDER BY scored_on) AS carried FROM best)
JOIN {LABELLED_SCORES} USING (scorer, scored_on) GROUP BY ALL"""

LIFT_BY_DECILE = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY scorer, scored_on ORDER BY score DESC, user_id, label) - 1 AS i,
        count(*) OVER run AS n, nullif(sum(label) OVER run, 0) AS leavers
    FROM {LABELLED_SCORES} WINDOW run AS (PARTITION BY scorer, scored_on))
SELECT scorer, scored_on, (1 + 10 * i // n)::INT AS decile, count(*) AS row_count,
    sum(label)::BIGINT AS churners, min(score) AS min_score, avg(label) / (max(leavers) / max(n)) AS lift,
    sum(sum(label)) OVER (PARTITION BY scorer, scored_on ORDER BY decile) / max(leavers) AS captured_share
FROM placed GROUP BY 1, 2, 3"""

RELIABILITY_REPORT = f"""
SELECT scorer, scored_on, {_BAND} AS band, count(*) AS row_count, avg(score) AS mean_score,
    avg(label) AS churn_rate, avg((score - label) ** 2) AS brier,
    avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss
FROM {LABELLED_SCORES} GROUP BY 1, 2, 3"""

_PAIR = "scored_on, scorer_a, scorer_b"

SCORER_PAIRED_COMPARISON = f"""
WITH opinions AS (SELECT scored_on, user_id, scorer, max(score) AS score FROM {LABELLED_SCORES} GROUP BY ALL),
labels AS (SELECT scored_on, user_id, max(label) AS label FROM {LABELLED_SCORES} GROUP BY ALL),
common AS (
    SELECT scored_on, a.scorer AS scorer_a, b.scorer AS scorer_b, a.score AS score_a, b.score AS score_b,
        label, (a.score > 0.5)::INT = label AS a_right, (b.score > 0.5)::INT = label AS b_right
    FROM opinions a JOIN opinions b USING (scored_on, user_id) JOIN labels USING (scored_on, user_id)
    WHERE a.scorer < b.scorer)
SELECT {_PAIR}, count(*) AS users, max(a.auc) AS auc_a, max(b.auc) AS auc_b,
    count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
    count(*) FILTER (b_right AND NOT a_right) AS only_b_right
FROM common
JOIN {_metrics_sql("(SELECT *, score_a AS score FROM common)", _PAIR)} a USING ({_PAIR})
JOIN {_metrics_sql("(SELECT *, score_b AS score FROM common)", _PAIR)} b USING ({_PAIR})
GROUP BY {_PAIR}"""

METRICS_BY_VALUE_TIER = f"""
WITH worth AS (
    SELECT s.user_id, scored_on, {FINITE_MINUTES} AS value
    FROM (SELECT DISTINCT user_id, scored_on FROM score_history) s
    LEFT JOIN usage_log e ON e.user_id = s.user_id AND event_time < scored_on GROUP BY 1, 2),
tiers AS (
    SELECT *, if(value >= quantile_cont(value, 0.75) OVER (PARTITION BY scorer, scored_on), 'high', 'other')
        AS tier
    FROM {LABELLED_SCORES} JOIN worth USING (user_id, scored_on))
SELECT * FROM {_metrics_sql("tiers", "scorer, scored_on, tier")}"""

SCORE_DRIFT = f"""
WITH runs AS (
    SELECT scorer, scored_on, lag(scored_on) OVER (PARTITION BY scorer ORDER BY scored_on) AS previous_on,
        count(*) AS row_count, avg(score) AS mean_score
    FROM {VALID_SCORES} GROUP BY 1, 2),
shares AS (
    SELECT *, (coalesce(n, 0) + 1) / (row_count + 10) AS share
    FROM (SELECT *, unnest(range(10)) AS band FROM runs)
    LEFT JOIN (SELECT scorer, scored_on, {_BAND} AS band, count(*) AS n FROM {VALID_SCORES} GROUP BY ALL)
    USING (scorer, scored_on, band))
SELECT s.scorer, s.scored_on, s.previous_on, s.row_count, s.mean_score, p.mean_score AS previous_mean_score,
    sum((s.share - p.share) * ln(s.share / p.share)) AS stability_index
FROM shares s JOIN shares p ON p.scorer = s.scorer AND p.scored_on = s.previous_on AND p.band = s.band
GROUP BY ALL"""
