"""DuckDB SQL fragments shared by several queries.

The queries favour readability over performance, and share no code with the
Spark jobs that they validate.
"""

LOG_FIELDS = "user_id, event_time, call_duration_mins, data_usage_mb, complaint_flag, churn_label"


def fill_zero(expr: str) -> str:
    """Return a SQL expression that replaces null and NaN in ``expr`` with 0."""
    return f"(CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0 ELSE {expr} END)"


MINUTES = fill_zero("call_duration_mins") + "::DOUBLE"
MEGABYTES = fill_zero("data_usage_mb") + "::DOUBLE"
COMPLAINT_FLAG = "coalesce(complaint_flag, 0)"
FINITE_MINUTES = (
    "coalesce(sum(call_duration_mins::DOUBLE) FILTER (isfinite(call_duration_mins)), 0)"
)

FILLED_FIELDS = f"""user_id, event_time,
    {fill_zero("call_duration_mins")}::FLOAT AS call_duration_mins,
    {fill_zero("data_usage_mb")}::FLOAT AS data_usage_mb,
    {COMPLAINT_FLAG} AS complaint_flag, churn_label"""

FEATURES = f"""{fill_zero(f"sum({MINUTES})")} AS total_call_duration,
    {fill_zero(f"avg({MEGABYTES})")} AS avg_data_usage,
    sum({COMPLAINT_FLAG})::BIGINT AS total_complaints"""

LABEL = "coalesce(max(churn_label), 0) AS label"

SUMS = f"sum({MINUTES}) AS call_minutes, sum({MEGABYTES}) AS data_mb, sum({COMPLAINT_FLAG})::BIGINT AS complaints"

HAS_FINITE_FEATURES = "isfinite(total_call_duration) AND isfinite(avg_data_usage)"

DATED_EVENTS = (
    "(SELECT * FROM usage_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"
)

ARCHIVE_USERS = f"""(
    SELECT user_id, {FEATURES}, {LABEL} FROM usage_log WHERE user_id IS NOT NULL GROUP BY user_id)"""

TRAINABLE_USERS = (
    f"(SELECT * FROM {ARCHIVE_USERS} WHERE {HAS_FINITE_FEATURES} AND label IN (0, 1))"
)

SCORING_USERS = f"""(
    SELECT user_id, count(*) AS event_count, {FEATURES}
    FROM scoring_log WHERE user_id IS NOT NULL GROUP BY user_id)"""

VALID_SCORES = (
    "(SELECT * FROM score_history WHERE NOT isnan(score) AND score BETWEEN 0 AND 1)"
)

LABELLED_SCORES = f"(SELECT * FROM {VALID_SCORES} WHERE label IN (0, 1))"

# Each data row of log_lines with its unquoted cells, and the six typed fields parsed from them.
CSV_ROWS = r"""(
    SELECT *,
        nullif(cells[1], '') AS user_id,
        CASE WHEN regexp_full_match(cells[2], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(cells[2] AS TIMESTAMP) END AS event_time,
        CASE WHEN regexp_full_match(cells[3], '-?(\d+(\.\d+)?|Inf)|NaN')
            THEN try_cast(cells[3] AS FLOAT) END AS call_duration_mins,
        CASE WHEN regexp_full_match(cells[4], '-?(\d+(\.\d+)?|Inf)|NaN')
            THEN try_cast(cells[4] AS FLOAT) END AS data_usage_mb,
        CASE WHEN regexp_full_match(cells[5], '-?\d+') THEN try_cast(cells[5] AS INT) END AS complaint_flag,
        CASE WHEN regexp_full_match(cells[6], '-?\d+') THEN try_cast(cells[6] AS INT) END AS churn_label
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
        FROM log_lines WHERE line_no > 1 AND regexp_matches(line_text, '\S')))"""


def unpivot_features(users: str) -> str:
    """One row per user and feature, with its ``feature`` name and ``value``."""
    return f"""(
    SELECT *, unnest(['total_call_duration', 'avg_data_usage', 'total_complaints']) AS feature,
        unnest([total_call_duration, avg_data_usage, total_complaints::DOUBLE]) AS value
    FROM {users})"""


def forest_decision_paths(users: str) -> str:
    """Return a subquery of each user's deployed_forest decision paths, with the churn share change per node."""
    return f"""(
    WITH RECURSIVE nodes AS (SELECT *, churned / (retained + churned) AS share FROM deployed_forest),
    steps AS (
        SELECT user_id, [total_call_duration, avg_data_usage, total_complaints::DOUBLE] AS x,
            n.tree_no, n.node_no, n.is_leaf, n.feature_no, n.threshold, n.share,
            -1 AS credited, 0::DOUBLE AS change
        FROM {users}, nodes n WHERE n.node_no = 1
        UNION ALL
        SELECT s.user_id, s.x, n.tree_no, n.node_no, n.is_leaf, n.feature_no, n.threshold, n.share,
            s.feature_no, n.share - s.share
        FROM steps s JOIN nodes n ON n.tree_no = s.tree_no
            AND n.node_no = 2 * s.node_no + CASE WHEN s.x[s.feature_no + 1] <= s.threshold THEN 0 ELSE 1 END
        WHERE NOT s.is_leaf)
    SELECT * FROM steps)"""
