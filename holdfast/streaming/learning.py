"""Continuous retraining of the churn random forest from streaming usage events and delayed billing labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.scores import predicted_class
from holdfast.models.forest import TrainingError, fit_forest, build_training_set
from holdfast.models.node_table import to_node_table
from holdfast.models.registry import Registry
from holdfast.operators.cleaning import clean_log
from holdfast.operators.features import event_totals, features_from_totals, is_trainable
from holdfast.operators.merging import filter_valid_notices, notice_outcome
from holdfast.operators.metrics import evaluate
from holdfast.operators.ordering import with_row_numbers
from holdfast.runtime import materialize
from holdfast.sources.published import KeyedTable
from holdfast.streaming.common import StreamJob
from holdfast.streaming.history import EventHistory

logger = logging.getLogger(__name__)

MAX_TRAINING_USERS = 10_000_000


def union_usage_and_notices(usage: DataFrame, notices: DataFrame) -> DataFrame:
    """Union usage events with valid label notices. The inputs must be both streaming or both batch."""
    outcomes = filter_valid_notices(notices).select(
        "user_id", "received_at", notice_outcome().alias("verdict")
    )
    return usage.unionByName(outcomes, allowMissingColumns=True)


class OnlineLearner(StreamJob):
    """Scores the users in each batch of a ``union_usage_and_notices`` stream with the latest model.

    A model version is trained only on data received up to its batch. A new version is fitted whenever a
    batch changes a user's effective label notice; duplicate and superseded notices have no effect. Training
    uses the ``max_training_users`` users with the most recently decided outcomes. Users seen before the
    first version get a null score and are rescored as soon as it exists.

    Each version's metrics include ``previous_auc``: the AUC of the version it replaces on the users
    whose outcomes changed in that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        every: str | None = None,
        max_training_users: int = MAX_TRAINING_USERS,
    ):
        super().__init__(spark, folder, every)
        self.registry = Registry(spark, f"{folder}/models")
        self._users = KeyedTable(spark, f"{folder}/users", ["user_id"])
        self._scores = EventHistory(spark, f"{folder}/scores", time="as_of")
        self._max_training_users = max_training_users

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        user_features = (
            clean_log(events)
            .groupBy("user_id")
            .agg(
                *event_totals(where=F.col("verdict").isNull()),
                F.max("verdict").alias("verdict"),
                F.max("received_at").alias("as_of"),
            )
            .select(
                "user_id",
                "as_of",
                "event_count",
                *features_from_totals(),
                "verdict",
                "verdict.label",
            )
        )
        return [self._each_batch("scores", user_features, self._advance)]

    def _advance(self, updates: DataFrame, batch_no: int) -> None:
        updates = self._with_verdict_batch(materialize(updates), batch_no)
        if self._users.notes().get("batch_no") != batch_no:
            self._users.upsert(updates, batch_no=batch_no)
        label_updates = updates.filter(F.col("verdict_batch") == batch_no)
        version = self.registry.in_service()
        if not version or (
            self.registry.metrics(version)["batch_no"] < batch_no
            and not label_updates.isEmpty()
        ):
            self._refit(label_updates, batch_no)
        self._scores.add(batch_no, self._score(updates, batch_no))

    def _with_verdict_batch(self, updates: DataFrame, batch_no: int) -> DataFrame:
        """Add ``verdict_batch``, the batch in which each user's verdict last changed. Stable across replays."""
        current_batch = F.when(
            F.col("verdict").isNotNull(), F.lit(batch_no).cast("bigint")
        )
        if not self._users.exists():
            return updates.withColumn("verdict_batch", current_batch)
        stored = self._users.read(
            among=updates.filter("verdict IS NOT NULL").select("user_id")
        )
        stored = stored.select(
            "user_id", F.col("verdict").alias("known"), "verdict_batch"
        )
        verdict_batch = F.when(
            F.col("verdict") == F.col("known"), F.col("verdict_batch")
        ).otherwise(current_batch)
        return materialize(
            updates.join(stored, "user_id", "left")
            .withColumn("verdict_batch", verdict_batch)
            .drop("known")
        )

    def _training_users(self) -> DataFrame:
        labelled_users = self._users.read().filter(
            (F.col("event_count") > 0) & is_trainable()
        )
        ranked_users = with_row_numbers(
            labelled_users, [], [F.desc("verdict"), "user_id"]
        )
        return materialize(
            ranked_users.filter(F.col("row_no") < self._max_training_users)
        )

    def _refit(self, label_updates: DataFrame, batch_no: int) -> None:
        """Retrain and promote the model. Keep the current version if labels are too few or too imbalanced."""
        training_set = build_training_set(self._training_users())
        try:
            forest = fit_forest(training_set.with_both_labels())
        except TrainingError as error:
            logger.info("No new version in batch %d: %s", batch_no, error)
            return
        metrics = {
            "batch_no": batch_no,
            "users": training_set.users,
            "previous_auc": (
                self._auc_on(label_updates) if self.registry.in_service() else None
            ),
        }
        version = self.registry.add(
            to_node_table(self.spark, forest), metrics, promote=True
        )
        logger.info("Version %d is in service: %s", version, metrics)

    def _auc_on(self, users: DataFrame) -> float | None:
        users = users.filter(F.col("event_count") > 0)
        scored = (
            self.registry.load()
            .score(users, "label")
            .withColumnRenamed("churn_probability", "score")
        )
        return evaluate(scored).first().auc

    def _score(self, updates: DataFrame, batch_no: int) -> DataFrame:
        version = self.registry.in_service()
        is_first_model = (
            version == 1 and self.registry.metrics(version)["batch_no"] == batch_no
        )
        users = (self._users.read() if is_first_model else updates).filter(
            F.col("event_count") > 0
        )
        if version is None:
            scored = users.withColumn("churn_probability", F.lit(None).cast("double"))
        else:
            scored = self.registry.load(version).score(users, "as_of", "event_count")
        return scored.select(
            "user_id",
            F.lit(batch_no).cast("bigint").alias("batch_no"),
            "as_of",
            "event_count",
            F.lit(version).cast("int").alias("model_version"),
            "churn_probability",
            predicted_class(F.col("churn_probability")).alias("prediction"),
        )

    def result(self) -> DataFrame:
        """Return the score history, one row per user and batch, with the model version used."""
        return self._scores.read()
