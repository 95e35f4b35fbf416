"""Tests for model invariants and held-out performance, since fitted models have no exact expected output."""

import logging
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import functions as F

from holdfast.models import artifact, explain, forest, linear, selection
from holdfast.models.forest import ForestSettings, TrainingError
from holdfast.models.node_table import NodeForest, to_node_table
from holdfast.operators.features import (
    FEATURES,
    get_scorable_users,
    build_user_features,
    with_feature_vector,
)
from holdfast.operators.metrics import evaluate
from holdfast.operators.sampling import is_held_out
from holdfast.plans import training
from holdfast.queries import features_sql, modelling, scoring, scoring_sql, shared_sql
from holdfast.sources import warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    event,
    make_log,
    pairwise_auc,
    sample_dir,
    sql_frame,
)

COLUMNS = list(FEATURES)


def make_synthetic_users(spark, rule, count=4000):
    """Generate users with uniform features, labelled by a SQL ``rule`` that may also use uniform ``noise``."""
    uniform_exprs = [
        f"pmod(xxhash64(id, '{name}'), 10000) / 10000 AS {name}"
        for name in (*FEATURES[:2], "noise")
    ]
    users = spark.range(count).selectExpr(
        "string(id) AS user_id", *uniform_exprs, "id % 5 AS total_complaints"
    )
    return users.withColumn("label", F.expr(rule).cast("int")).drop("noise")


def users_to_log(users):
    return users.selectExpr(
        "user_id",
        "timestamp_ntz '2024-01-01' AS event_time",
        "float(total_call_duration) AS call_duration_mins",
        "float(avg_data_usage) AS data_usage_mb",
        "int(total_complaints) AS complaint_flag",
        "label AS churn_label",
    )


def load_trainable_users(data_dir):
    return sql_frame(data_dir, f"SELECT * FROM {shared_sql.TRAINABLE_USERS}")


def best_single_auc(users):
    return max(
        0.5 + abs(pairwise_auc(users[name], users.label) - 0.5) for name in FEATURES
    )


def candidates_at(data_dir, cutoff):
    """Return users not yet churned at the cutoff, labelled by whether they churn in the next 30 days."""
    return sql_frame(
        data_dir,
        f"""SELECT *, (user_id IN (
                SELECT user_id FROM {shared_sql.DATED_EVENTS} WHERE churn_label = 1
                AND event_time >= DATE '{cutoff}' AND event_time < DATE '{cutoff}' + 30))::INT AS label,
            ('0x' || left(md5('42:' || user_id), 8))::BIGINT % 100 >= 80 AS is_test
        FROM (
            SELECT user_id, {shared_sql.FEATURES} FROM {shared_sql.DATED_EVENTS} WHERE event_time < DATE '{cutoff}'
            GROUP BY user_id HAVING count(*) FILTER (churn_label = 1) = 0 AND {shared_sql.HAS_FINITE_FEATURES})""",
    )


def correlation_with_reference(scored, train_users, scoring_users):
    """Correlate a job's probabilities with those of a reference MLlib forest using a different seed."""
    train_users, scoring_users = (
        scored.sparkSession.createDataFrame(users)
        for users in (train_users, scoring_users)
    )
    reference_model = RandomForestClassifier(numTrees=50, maxDepth=5, seed=7).fit(
        with_feature_vector(train_users)
    )
    joined = scored.toPandas().merge(
        forest.predict(reference_model, scoring_users).toPandas(), on="user_id"
    )
    return joined.churn_probability_x.corr(joined.churn_probability_y)


def held_out(data_dir, users_sql):
    return sql_frame(
        data_dir,
        f"FROM {users_sql} WHERE ('0x' || left(md5('42:' || user_id), 8))::BIGINT % 100 >= 80",
    )


@pytest.fixture(scope="module")
def large_dir():
    """Return a sample data directory large enough for a thousand test users."""
    return sample_dir("sf0.1")


@pytest.mark.parametrize(
    "rule, expected",
    [("total_call_duration > avg_data_usage", 1), ("noise < 0.5", 0.5)],
)
def test_training_learns_synthetic_rule_but_not_noise(spark, caplog, rule, expected):
    with caplog.at_level(logging.INFO, "holdfast"):
        run = training.train_and_evaluate(make_synthetic_users(spark, rule))
    report = run.report.first()
    assert report.users == report.train_users + report.test_users == 4000
    assert (report.auc, report.accuracy) == pytest.approx(
        (expected, expected), abs=0.07
    )
    assert f"AUC {report.auc:.4f}, accuracy {report.accuracy:.4f}" in caplog.text
    assert (
        run.model.getNumTrees == 50 and max(tree.depth for tree in run.model.trees) == 5
    )


def test_training_supports_seeded_random_split(spark):
    users = make_synthetic_users(spark, "avg_data_usage > 0.5", 1000)
    report = training.train_and_evaluate(
        users, ForestSettings(trees=5), split="random"
    ).report.first()
    assert (report.users, report.test_users) == (
        1000,
        users.randomSplit([0.8, 0.2], 42)[1].count(),
    )
    assert report.auc > 0.95


def test_training_raises_on_single_class(spark):
    with pytest.raises(TrainingError, match="needs both labels"):
        training.train_and_evaluate(make_synthetic_users(spark, "false", 50))


def test_fit_is_independent_of_partitioning_and_test_labels(spark):
    users = make_synthetic_users(spark, "noise < avg_data_usage", 1000)
    altered = users.repartition(5).withColumn(
        "label", F.when(is_held_out(), 1).otherwise(users.label)
    )
    assert_rows(
        *[
            to_node_table(spark, training.train_and_evaluate(df).model)
            for df in (users, altered)
        ]
    )


@pytest.mark.parametrize("merge_leaves", [True, False])
@pytest.mark.parametrize("rule", ["noise < avg_data_usage", "false", "true"])
def test_node_table_scores_match_source_forest(spark, merge_leaves, rule):
    users = make_synthetic_users(spark, rule, 500)
    model = forest.fit_forest(
        forest.build_training_set(users),
        ForestSettings(9, 4, merge_leaves=merge_leaves),
    )
    node_scores = NodeForest(to_node_table(spark, model)).score(users)
    assert_rows(
        *[
            df.select("user_id", "churn_probability")
            for df in (node_scores, forest.predict(model, users))
        ]
    )


def test_bootstrap_is_enabled_for_tiny_training_set(spark):
    users = make_synthetic_users(spark, "total_complaints > 0", 2)
    model = forest.fit_forest(forest.build_training_set(users))
    scores = NodeForest(to_node_table(spark, model)).score(users), forest.predict(
        model, users
    )
    assert model.getBootstrap()
    assert_rows(*[df.select("user_id", "churn_probability") for df in scores])


def test_unmerged_leaves_preserve_ranking_under_class_imbalance(spark):
    users = make_synthetic_users(spark, "noise < 0.1 * avg_data_usage", 60_000)
    model = forest.fit_forest(
        forest.build_training_set(users.where(~is_held_out())),
        forest.FORECAST_FOREST_SETTINGS,
    )
    assert (
        evaluate(forest.score_labelled_users(model, users.where(is_held_out())))
        .first()
        .auc
        > 0.64
    )


def test_end_to_end_job_beats_single_feature_baseline(spark, large_dir):
    users_sql = f"(FROM ({features_sql.USER_FEATURES_JOB}) WHERE {shared_sql.HAS_FINITE_FEATURES} AND label IN (0, 1))"
    test_users = held_out(large_dir, users_sql)
    report = modelling.train_evaluate_job(spark, large_dir).first()
    assert (report.users, report.test_users) == (
        len(sql_frame(large_dir, users_sql)),
        len(test_users),
    )
    assert report.auc > best_single_auc(test_users)


def test_artifact_builds_same_features_with_or_without_labels(
    spark, awkward_dir, tmp_path
):
    log = warehouse.usage_log(spark, awkward_dir)
    training.train_artifact(log, str(tmp_path / "model"), ForestSettings(5, 3))
    loaded = artifact.load_artifact(
        spark, str((tmp_path / "model").rename(tmp_path / "shipped"))
    )
    scored = artifact.score_log(loaded, log.drop("churn_label")).collect()
    assert_rows(artifact.score_log(loaded, log), scored)
    assert_rows([row[:4] for row in scored], build_user_features(log).drop("label"))
    for row in scored:
        assert (
            (row.churn_probability is None)
            == (row.prediction is None)
            == any(map(math.isinf, row[1:4]))
        )


def test_reloaded_artifact_scores_match_fitted_forest(spark, data_dir):
    scores = modelling.model_save_reload_job(spark, data_dir).toPandas()
    assert (
        len(scores) == get_scorable_users(warehouse.usage_log(spark, data_dir)).count()
    )
    assert (scores.fitted_probability == scores.reloaded_probability).all()
    assert (scores.prediction == (scores.reloaded_probability > 0.5)).all()


def test_votes_sum_to_fifty_and_beat_single_feature_baseline(spark, large_dir):
    votes = (
        modelling.forest_predict(spark, large_dir)
        .toPandas()
        .merge(load_trainable_users(large_dir), how="outer")
    )
    assert np.allclose(votes.stay_votes + votes.churn_votes, 50)
    assert (votes.prediction == (votes.churn_votes > 25)).all()
    test_users = votes[votes.is_test]
    assert pairwise_auc(
        test_users.churn_probability, test_users.label
    ) > best_single_auc(test_users)


def test_tree_summary_describes_fifty_full_binary_trees(spark, awkward_dir):
    trees = modelling.forest_fit(spark, awkward_dir).toPandas()
    assert sorted(trees.tree_no) == list(range(50)) and trees.depth.max() == 5
    assert (trees.nodes == 2 * trees.leaves - 1).all()
    assert set(trees.root_feature.dropna()) <= set(FEATURES)


def test_single_leaf_tree_has_one_unbounded_rule_and_no_root_feature(spark):
    users = make_synthetic_users(spark, "true", 30)
    nodes = to_node_table(
        spark,
        forest.fit_forest(forest.build_training_set(users), ForestSettings(trees=1)),
    )
    assert_rows(explain.summarize_trees(nodes), [(0, 0, 1, 1, None)])
    assert_rows(
        explain.extract_leaf_rules(NodeForest(nodes), users),
        [(0, 0, *[None] * 6, 1.0, 30, 30)],
    )


def test_leaf_rule_counts_match_users_within_bounds(spark, data_dir):
    users = load_trainable_users(data_dir)
    rules = modelling.forest_leaf_rules(spark, data_dir).toPandas()
    points = users[COLUMNS].to_numpy(float)[None]
    lower_bounds = (
        rules.filter(like="_above").astype(float).fillna(-np.inf).to_numpy()[:, None]
    )
    upper_bounds = (
        rules.filter(like="_upto").astype(float).fillna(np.inf).to_numpy()[:, None]
    )
    in_bounds = ((points > lower_bounds) & (points <= upper_bounds)).all(axis=2)
    assert (in_bounds.sum(axis=1) == rules.users).all()
    assert (in_bounds @ users.label.to_numpy() == rules.churners).all()
    assert rules.tree_no.nunique() == 50 and rules.leaf_probability.between(0, 1).all()
    for _, leaves in rules.groupby("tree_no"):
        assert (in_bounds[leaves.index].sum(axis=0) == 1).all()
        assert sorted(leaves.leaf_no) == list(range(len(leaves)))


def test_feature_importance_identifies_predictive_feature(spark):
    users = make_synthetic_users(spark, "avg_data_usage > 0.6")
    model = forest.fit_forest(forest.build_training_set(users.where(~is_held_out())))
    importance = (
        explain.compute_feature_importance(model, users.where(is_held_out()))
        .toPandas()
        .set_index("feature")
    )
    assert (
        importance.gain_share.sum() == pytest.approx(1)
        and importance.gain_share["avg_data_usage"] > 0.9
    )
    assert importance.auc_drop[COLUMNS].tolist() == pytest.approx([0, 0.5, 0], abs=0.06)


def test_feature_importance_on_archive_reports_all_users(spark, large_dir):
    importance = modelling.forest_feature_importance(spark, large_dir).toPandas()
    assert (
        importance.users.tolist() == [len(load_trainable_users(large_dir))] * 3
        and (importance.auc_drop > 0).all()
    )


def test_partial_dependence_matches_sql_when_max_thresholds_is_exceeded(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(explain, "MAX_THRESHOLDS", 2)
    assert_matches_sql(
        scoring.partial_dependence(spark, awkward_dir),
        awkward_dir,
        scoring_sql.PARTIAL_DEPENDENCE,
    )


def test_tuning_selects_deeper_trees_for_complex_rule_and_saves_best_model(
    spark, tmp_path
):
    log = users_to_log(
        make_synthetic_users(spark, "floor(avg_data_usage * 16) % 2 = 0")
    )
    report = training.tune_hyperparameters(log, str(tmp_path)).toPandas()
    assert (
        len(report) == 6
        and report.mean_auc.nunique() == 6
        and (report.users == 4000).all()
    )
    assert report.mean_auc.between(report.min_auc, report.max_auc).all()
    assert report.groupby("max_depth").mean_auc.mean().is_monotonic_increasing
    (best,) = report[report.is_best].itertuples()
    saved_model = artifact.load_artifact(spark, str(tmp_path)).stages[-1]
    assert best.mean_auc == report.mean_auc.max()
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == (best.num_trees, 8)
    assert isinstance(saved_model, RandomForestClassificationModel)


def test_cross_validation_matches_independently_fitted_models(spark):
    users = make_synthetic_users(
        spark, "noise < avg_data_usage * total_call_duration", 1000
    )
    settings = ForestSettings(4, 2)
    fold = selection.assign_user_fold(3)
    expected_aucs = []
    for fold_index in range(3):
        model = forest.fit_forest(
            forest.build_training_set(users.where(fold != fold_index)), settings
        )
        expected_aucs.append(
            pairwise_auc(
                *zip(
                    *forest.score_labelled_users(
                        model, users.where(fold == fold_index)
                    ).collect()
                )
            )
        )
    assert selection.cross_validate(users, [4, 6], [2, 3])[settings] == pytest.approx(
        expected_aucs, abs=1e-12
    )


def test_tuned_forest_beats_single_feature_baseline(spark, large_dir):
    best = modelling.forest_tuning(spark, large_dir).where("is_best").first()
    assert best.users == len(
        load_trainable_users(large_dir)
    ) and best.mean_auc > best_single_auc(load_trainable_users(large_dir))


@pytest.mark.parametrize(
    "query", [scoring.churn_next_30_days_job, scoring.high_value_churn_list_job]
)
def test_forecasts_correlate_with_reference_model(spark, large_dir, query):
    train_users = candidates_at(large_dir, "2024-06-01")
    scoring_users = candidates_at(large_dir, "2024-07-01")
    assert (
        correlation_with_reference(query(spark, large_dir), train_users, scoring_users)
        > 0.8
    )


def test_batch_scores_correlate_with_reference_model(spark, large_dir):
    scoring_users = sql_frame(
        large_dir,
        f"FROM {shared_sql.SCORING_USERS} WHERE {shared_sql.HAS_FINITE_FEATURES}",
    )
    assert (
        correlation_with_reference(
            scoring.batch_score_job(spark, large_dir),
            load_trainable_users(large_dir),
            scoring_users,
        )
        > 0.8
    )


def test_tuning_falls_back_to_smallest_forest_when_auc_is_undefined(spark, tmp_path):
    best = training.tune_hyperparameters(make_log(spark, event()), str(tmp_path)).where(
        "is_best"
    )
    assert_rows(best, [(20, 3, 1, None, None, None, True)])


def test_every_model_family_beats_single_feature_baseline(spark, large_dir):
    test_users = held_out(large_dir, shared_sql.TRAINABLE_USERS)
    report = (
        modelling.model_family_comparison(spark, large_dir)
        .toPandas()
        .set_index("model")
    )
    assert (report.users == len(load_trainable_users(large_dir))).all() and (
        report.test_users == len(test_users)
    ).all()
    assert report.loc["constant", ["auc", "accuracy"]].tolist() == pytest.approx(
        [0.5, 1 - test_users.label.mean()]
    )
    assert report.auc[["forest", "boosted_trees", "logistic"]].min() > best_single_auc(
        test_users
    )


def test_class_weights_improve_churn_recall(spark, large_dir):
    balanced, unweighted = sorted(
        modelling.class_weighted_forecast(spark, large_dir).collect()
    )
    assert balanced[1:3] == unweighted[1:3] and sum(balanced[3:]) == sum(unweighted[3:])
    assert balanced.true_pos > 2 * unweighted.true_pos
    users = candidates_at(large_dir, "2024-06-01")
    assert unweighted[1:3] == (len(users), users.label.sum())
    test_users = users[users.is_test]
    assert (sum(unweighted[3:]), unweighted.true_pos + unweighted.false_neg) == (
        len(test_users),
        test_users.label.sum(),
    )


def test_backtest_uses_rolling_cutoffs_and_beats_chance(spark, large_dir):
    months = sorted(modelling.rolling_backtest(spark, large_dir).collect())
    cutoffs = [str(month.test_cutoff) for month in months]
    assert cutoffs == ["2024-03-03", "2024-04-02", "2024-05-02", "2024-06-01"]
    assert [month[3:5] for month in months[:-1]] == [month[1:3] for month in months[1:]]
    assert all(month.auc > 0.7 for month in months)
    for month in months:
        users = candidates_at(large_dir, month.test_cutoff)
        assert (
            month[3:5] == (len(users), users.label.sum())
            and month.auc >= best_single_auc(users) - 0.03
        )


def test_backtest_reports_null_auc_for_cutoff_without_training_data(spark):
    log = make_log(
        spark,
        event("A", "2024-05-20"),
        event("B", "2024-05-20"),
        event("B", "2024-06-02", label=1),
    )
    assert_rows(
        selection.backtest(log, [date(2024, 6, 1)]),
        [(date(2024, 6, 1), 0, 0, 2, 1, None)],
    )


def test_logistic_fit_converges_to_zero_gradient(spark, data_dir):
    users = load_trainable_users(data_dir)
    terms = modelling.logistic_baseline(spark, data_dir).toPandas().set_index("term")
    weights = terms.coefficient[["intercept", *FEATURES]].to_numpy()
    design_matrix = np.column_stack(
        [np.ones(len(users)), np.arcsinh(users[COLUMNS].to_numpy(float))]
    )
    errors = 1 / (1 + np.exp(-design_matrix @ weights)) - users.label.to_numpy()
    gradient = design_matrix.T @ errors / len(users) + 0.001 * weights * [0, 1, 1, 1]
    assert np.abs(gradient).max() < 1e-9 and (terms.users == len(users)).all()


def test_logistic_fit_requires_both_classes(spark):
    assert linear.fit_logistic_coefficients(
        make_synthetic_users(spark, "true", 20)
    ).isEmpty()


def test_segments_are_converged_ordered_by_size_and_deterministic(spark, data_dir):
    result = modelling.usage_segments(spark, data_dir).collect()
    users = sql_frame(
        data_dir,
        f"FROM {shared_sql.ARCHIVE_USERS} WHERE {shared_sql.HAS_FINITE_FEATURES}",
    )
    users = users.merge(
        pd.DataFrame(result, columns=["user_id", "segment", "distance"]), how="outer"
    )
    points = np.arcsinh(users[COLUMNS].astype(float))
    points = (points - points.mean()) / points.std(ddof=0)
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(users.segment).mean().to_numpy(),
        axis=2,
    )
    sizes = users.segment.value_counts().sort_index()
    assert sizes.index.tolist() == [0, 1, 2, 3] and sizes.is_monotonic_decreasing
    assert np.allclose(distances[users.index, users.segment], users.distance)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.995
    assert_rows(modelling.usage_segments(spark, data_dir), result)
