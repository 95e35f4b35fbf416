"""Test that empty inputs yield empty or zeroed reports, or a ``TrainingError`` for jobs that train a model."""

import pytest

from holdfast.models.forest import TrainingError
from holdfast.queries.catalog import all_queries
from tests.awkward import generate_edge_case_tables, write_warehouse
from tests.helpers import running_ahead

NEED_TRAINING_USERS = {
    "batch_score_job",
    "churn_next_30_days_job",
    "class_weighted_forecast",
    "forecast_signal_gain",
    "forest_feature_importance",
    "forest_fit",
    "forest_leaf_rules",
    "forest_predict",
    "forest_tuning",
    "high_value_churn_list_job",
    "model_handover_job",
    "model_save_reload_job",
    "retention_list_backtest",
    "retrain_and_promote_job",
    "scheduled_run_restart_job",
    "train_evaluate_job",
}
FIXED_ROW_COUNTS = {
    "delivery_intake_job": 2,
    "feature_correlations": 6,
    "feature_drift": 3,
    "load_row_count": 1,
    "model_family_comparison": 4,
    "rolling_backtest": 4,
    "schema_validation_report": 12,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    forest = generate_edge_case_tables()["deployed_forest"]
    empty_dir = write_warehouse(
        tmp_path_factory.mktemp("empty"), deployed_forest=forest
    )
    with running_ahead(
        request, lambda name: all_queries()[name](spark, empty_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", all_queries())
def test_query_on_empty_tables(results, name):
    if name in NEED_TRAINING_USERS:
        with pytest.raises(TrainingError):
            results[name].result()
    else:
        assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
