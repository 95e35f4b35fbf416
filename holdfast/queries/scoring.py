"""Churn scoring, score explanations and retention call lists."""

from __future__ import annotations

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models import explain
from holdfast.models.early_warning import compute_lead_times
from holdfast.models.node_table import NodeForest
from holdfast.operators import targeting
from holdfast.operators.features import get_scorable_users, build_user_features
from holdfast.plans import scoring
from holdfast.plans.scheduled import RunStopped, ScheduledRun
from holdfast.plans.training import train_artifact
from holdfast.queries.calendar import (
    ARCHIVE_END,
    ARCHIVE_START,
    LAST_OBSERVED_CUTOFF,
    LAST_QUARTER_START,
)
from holdfast.runtime import new_workspace
from holdfast.sources.arrivals import staged_by_date
from holdfast.sources.published import read_table
from holdfast.sources.warehouse import (
    deployed_forest,
    score_history,
    scoring_log,
    table_path,
    usage_log,
)

logger = logging.getLogger(__name__)

CALL_LIST_SIZE = 100


def batch_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the archive, then reload it to score every user in the unlabelled log.

    Returns one row per user, read back from the stored predictions. Users with an infinite feature value
    have a null score.
    """
    output_dir = new_workspace(spark, "batch-scoring")
    train_artifact(usage_log(spark, data_dir), f"{output_dir}/model")
    return scoring.score_batch(
        spark,
        f"{output_dir}/model",
        table_path(data_dir, "scoring_log"),
        f"{output_dir}/scores",
    )


def churn_next_30_days_job(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_END
) -> DataFrame:
    """Forecast which current users will churn in the 30 days after the cutoff.

    The forest is trained on churn in the preceding 30 days. Returns one row per user who has finite features
    and has not yet churned. Saves the model and stores the forecast by cutoff date.
    """
    output_dir = new_workspace(spark, "forecast")
    return scoring.publish_forecast(
        usage_log(spark, data_dir),
        cutoff,
        f"{output_dir}/model",
        f"{output_dir}/scores",
    )


def high_value_churn_list_job(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_END
) -> DataFrame:
    """Publish the retention list of current high-value users, ranked by 30-day churn risk.

    High-value users are the top quartile by call minutes. All are included, with ``risk_rank`` starting
    at 1.
    """
    return scoring.publish_retention_list(
        usage_log(spark, data_dir), cutoff, new_workspace(spark, "retention")
    )


def retention_list_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_OBSERVED_CUTOFF
) -> DataFrame:
    """Measure how many high-value churners the retention list for a past cutoff would have captured.

    Returns one row per cumulative decile of the list (top 10%, 20% and so on), with the captured share of
    its churners and of their call minutes. Use it to decide how much of the list to contact.
    """
    return scoring.backtest_retention_list(usage_log(spark, data_dir), cutoff)


def scheduled_run_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery by stopping the scheduled run at its model stage and restarting it.

    Returns one row per stage, with its output row count and the attempt that completed it. The second
    attempt reuses the cleaned log and the features.
    """
    logs = usage_log(spark, data_dir), scoring_log(spark, data_dir)
    output_dir = new_workspace(spark, "scheduled-run")
    try:
        ScheduledRun(*logs, output_dir).attempt(
            gate=lambda stage, rows: stage != "model"
        )
    except RunStopped as exc:
        logger.error("The run failed: %s", exc)
    return ScheduledRun(*logs, output_dir).attempt()


def deployed_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed forest's votes, probability and prediction for each user in the unlabelled log.

    Each tree's vote is the churn rate of the user's leaf. The probability is the mean vote, and a value
    above 0.5 predicts churn.
    """
    return NodeForest(deployed_forest(spark, data_dir)).score(
        build_user_features(scoring_log(spark, data_dir))
    )


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each user's score into feature contributions for retention agents.

    Returns one row per user in the unlabelled log. ``base_probability`` and the three contributions sum to
    the deployed forest's probability.
    """
    forest = NodeForest(deployed_forest(spark, data_dir))
    return explain.compute_feature_contributions(
        forest, build_user_features(scoring_log(spark, data_dir))
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed forest's partial dependence on each feature.

    Returns one row per feature and percentile (10 to 90 in steps of 10), with the mean churn probability
    when that feature is fixed at the percentile value for all users and the other features are unchanged.
    """
    forest = NodeForest(deployed_forest(spark, data_dir))
    return explain.compute_partial_dependence(
        forest, get_scorable_users(scoring_log(spark, data_dir))
    )


def high_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 high-value users with the highest current scores.

    High-value users are the archive's top quartile by call minutes. ``risk`` is a user's maximum score
    across all scorers on the latest date in the score history.
    """
    users = build_user_features(usage_log(spark, data_dir)).select(
        "user_id", "total_call_duration"
    )
    risks = targeting.get_latest_risk(score_history(spark, data_dir))
    call_list = targeting.top_k_by_risk(
        targeting.filter_high_value_users(users).join(risks, "user_id"), CALL_LIST_SIZE
    )
    return call_list.select("user_id", "risk_rank", "total_call_duration", "risk")


def current_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches into the table of current and previous scores, then replay the oldest batch.

    Returns one row per user and scorer; users absent from a batch keep their last score. ``newly_at_risk``
    flags a score above 0.5 whose previous score was missing or at most 0.5.
    """
    history = score_history(spark, data_dir)
    table_dir = new_workspace(spark, "current-scores")
    with staged_by_date(history, F.col("scored_on")) as scores_by_date:
        batches = list(scores_by_date.items()) or [(ARCHIVE_END, history)]
        for score_date, batch_df in batches + batches[:1]:
            scoring.upsert_scores(batch_df, score_date, table_dir)
    return read_table(spark, table_dir)


def forecast_outcome_job(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_END
) -> DataFrame:
    """Label each historical 30-day forecast with its observed outcome as of the cutoff.

    Returns one row per user, scorer and date. ``outcome`` is ``left``, ``stayed``, ``left_before`` (churned
    before scoring), ``pending`` (window still open) or ``unknown``. Only the first two can be used to
    evaluate a scorer.
    """
    history = score_history(spark, data_dir)
    log = usage_log(spark, data_dir)
    as_of = datetime.combine(cutoff, time())
    return scoring.publish_outcomes(
        history, log, as_of, new_workspace(spark, "outcomes")
    )


def time_to_churn_job(
    spark: SparkSession,
    data_dir: str,
    start: date = LAST_QUARTER_START,
    cutoff: date = ARCHIVE_END,
) -> DataFrame:
    """Predict each current user's median remaining lifetime in days and 90-day churn probability.

    Fits a Weibull survival model on users who were current at ``start``, treating those who had not churned
    by ``cutoff`` as right-censored. The result is empty if none of the training users churned.
    """
    log = usage_log(spark, data_dir)
    output_dir = new_workspace(spark, "lifetimes")
    return scoring.publish_lifetimes(
        log, start, cutoff, f"{output_dir}/model", f"{output_dir}/predictions"
    )


def warning_lead_time(
    spark: SparkSession,
    data_dir: str,
    start: date = ARCHIVE_START,
    cutoff: date = ARCHIVE_END,
) -> DataFrame:
    """Compute how many days before churn the deployed forest would first have flagged each user.

    Returns one row per user. Users are scored on each active day before churn, using their events up to and
    including that day. A flagged user with no ``churn_date`` is a false positive, and a churner who was
    never flagged is a false negative.
    """
    forest = NodeForest(deployed_forest(spark, data_dir))
    return compute_lead_times(forest, usage_log(spark, data_dir), start, cutoff)
