"""Tests for data ingestion, account key normalization and model export."""

import unicodedata
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from holdfast.models.forest import ForestSettings, TrainingError, churn_probability
from holdfast.models.node_table import NodeForest
from holdfast.operators.accounts import find_split_accounts
from holdfast.operators.features import FEATURES, build_user_features
from holdfast.plans import intake, training
from holdfast.queries import loading, shared_sql
from holdfast.sources import warehouse
from holdfast.sources.csv_logs import CSV_HEADER
from holdfast.sources.published import Output
from tests.helpers import (
    assert_rows,
    event,
    make_log,
    pairwise_auc,
    sample_dir,
    sql_frame,
)


def test_ingest_rejects_schema_mismatches_and_overwrites_on_rerun(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    files = {
        "full.csv": f"{CSV_HEADER}\nA,2024-01-02 00:00:00,1,2,0,1\n\n,,1,2,0,1",
        "unlabelled.csv": f"{intake.UNLABELLED_HEADER}\nB,,x,,0,1",
        "empty.csv": CSV_HEADER,
        "swapped.csv": f"timestamp,user_id\n{CSV_HEADER}\nC,,1,2,0,1",
    }
    for name, text in files.items():
        (tmp_path / "csv" / name).write_text(text)
    typed_df = make_log(spark, event("D", minutes=None), event(None))
    typed_df.withColumnRenamed("event_time", "timestamp").write.parquet(
        str(tmp_path / "sound.parquet")
    )
    typed_df.withColumn("complaint_flag", typed_df.complaint_flag > 0).write.parquet(
        str(tmp_path / "misfit")
    )

    paths = [str(tmp_path / name) for name in ("csv", "sound.parquet", "misfit")]
    output_path = str(tmp_path / "log")
    for _ in range(2):
        report = intake.ingest_paths(spark, paths, output_path)
    day = datetime(2024, 1, 2)
    empty_stats = (0, 0, 0, None, None)
    assert_rows(
        report,
        [
            ("csv", "full.csv", True, 1, 1, 1, day, day, None),
            ("csv", "unlabelled.csv", True, 1, 1, 0, None, None, None),
            ("csv", "empty.csv", True, *empty_stats, None),
            (
                "csv",
                "swapped.csv",
                False,
                *empty_stats,
                "line 1 is not the declared header",
            ),
            ("typed", "sound", True, 1, 1, 1, None, None, None),
            ("typed", "misfit", False, *empty_stats, "complaint_flag:int (wrong_type)"),
        ],
    )
    assert_rows(
        spark.read.parquet(Output(spark, output_path).folder()),
        [
            ("A", day, 1.0, 2.0, 0, 1, "csv", "full.csv"),
            ("B", None, None, None, 0, None, "csv", "unlabelled.csv"),
            ("D", None, None, 1.0, 0, 0, "typed", "sound"),
        ],
    )
    with pytest.raises(ValueError, match="several typed deliveries are named sound"):
        intake.ingest_paths(spark, paths[1:2] * 2, output_path)


def test_account_key_variants_map_to_most_frequent_key(spark):
    keys = [
        ("u1", 1),
        ("\tU1\r\n", None),
        ("\tU1\r\n", None),
        ("\uff35\uff11\u3000", 0),
        ("U1x", 0),
        ("", 0),
    ]
    keys += [(" ", 0), ("\u00fc", -1), ("u\u0308", None), ("\u00dc", 0), (None, 1)]
    assert_rows(
        find_split_accounts(
            make_log(spark, *[event(key, label=label) for key, label in keys])
        ),
        [
            ("u1", "U1", "\tU1\r\n", 1, 1, 4, 1),
            ("\tU1\r\n", "U1", "\tU1\r\n", 2, 0, 4, 1),
            ("\uff35\uff11\u3000", "U1", "\tU1\r\n", 1, 0, 4, 1),
            ("\u00fc", "\u00fc", "u\u0308", 1, -1, 2, -1),
            ("u\u0308", "\u00fc", "u\u0308", 1, 0, 2, -1),
        ],
    )


def test_finds_all_split_accounts_in_archive(spark, data_dir):
    keys = sql_frame(
        data_dir,
        "SELECT user_id, count(*) AS n FROM usage_log WHERE user_id NOT NULL GROUP BY 1",
    )
    trimmed = [
        unicodedata.normalize("NFKC", key).strip(" \t\r\n") for key in keys.user_id
    ]
    keys["account"] = [key.encode().upper().decode() for key in trimmed]
    split_keys = keys[(keys.account != "") & keys.duplicated("account", keep=False)]
    expected = split_keys.assign(
        total=split_keys.groupby("account").n.transform("sum")
    ).values.tolist()
    actual = loading.split_account_keys(spark, data_dir)
    assert expected
    assert_rows(
        actual.select("user_id", "row_count", "account", "account_rows"), expected
    )


def test_exported_node_table_scores_match_saved_pipeline(spark, tmp_path):
    data_dir = sample_dir("sf0.1")
    output = Output(spark, str(tmp_path))
    log = warehouse.usage_log(spark, data_dir)
    users = sql_frame(data_dir, f"FROM {shared_sql.TRAINABLE_USERS}")
    training.train_and_export(
        log.withColumnRenamed("event_time", "timestamp"),
        str(tmp_path),
        ForestSettings(60, 1),
    )
    returned_nodes = training.train_and_export(log, str(tmp_path))
    nodes = spark.read.parquet(output.folder("nodes"))
    pipeline = PipelineModel.load(output.folder())
    assert_rows(nodes, returned_nodes)

    scores = (
        NodeForest(nodes)
        .score(build_user_features(log))
        .select("user_id", "churn_probability")
    )
    assert_rows(
        scores,
        pipeline.transform(log).select(
            "user_id", churn_probability(pipeline.stages[-1])
        ),
    )
    users = users.merge(scores.toPandas())
    baseline_auc = max(
        0.5 + abs(pairwise_auc(users[name], users.label) - 0.5) for name in FEATURES
    )
    assert pairwise_auc(users.churn_probability, users.label) > baseline_auc

    rows = nodes.collect()
    counts = {
        (row.tree_no, row.node_no): np.array([row.retained, row.churned])
        for row in rows
    }
    label_counts = np.bincount(users.label)
    assert {tree for tree, _ in counts} == set(range(50))
    assert all(
        (abs(counts[tree, 1] - label_counts) <= 5 * np.sqrt(label_counts) + 5).all()
        for tree in range(50)
    )
    for tree, node, *_ in (row for row in rows if not row.is_leaf):
        assert (
            counts[tree, node] == counts[tree, 2 * node] + counts[tree, 2 * node + 1]
        ).all()


def test_export_fails_and_writes_nothing_without_churners(spark, tmp_path):
    with pytest.raises(TrainingError, match="needs both labels"):
        training.train_and_export(make_log(spark, *map(event, "ABC")), str(tmp_path))
    assert not Output(spark, str(tmp_path)).exists()
