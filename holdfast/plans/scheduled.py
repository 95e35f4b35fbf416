"""Scheduled pipeline from logs to scores that resumes where an earlier attempt stopped."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.artifact import build_scoring_pipeline, load_artifact, score_log
from holdfast.models.forest import fit_forest, build_training_set
from holdfast.operators.cleaning import clean_log
from holdfast.operators.features import aggregate_users, fill_aggregates, is_trainable
from holdfast.runtime import local_frame
from holdfast.sources.published import Output, Table

logger = logging.getLogger(__name__)


class RunStopped(RuntimeError):
    """Raised when an attempt is stopped. Completed stages stay committed, and the next attempt runs the rest."""


class ScheduledRun:
    """A four-stage pipeline that publishes each stage's output and metadata to a subfolder of ``folder``.

    Each folder is tied to one run over one input. Use a new folder for the next period's logs.
    """

    def __init__(self, training_log: DataFrame, scoring_log: DataFrame, folder: str):
        self._spark = training_log.sparkSession
        self._training_log = training_log
        self._scoring_log = scoring_log
        self._folder = folder
        self._stages = {
            "clean": self._clean,
            "features": self._features,
            "model": self._model,
            "scores": self._scores,
        }

    def path(self, stage: str) -> str:
        return f"{self._folder}/{stage}"

    def _table(self, stage: str) -> DataFrame:
        return Table(self._spark, self.path(stage)).read()

    def _write(self, df: DataFrame, staging_path: str) -> dict:
        df.write.parquet(staging_path)
        written_df = self._spark.read.schema(df.schema).parquet(staging_path)
        return {"row_count": written_df.count(), "schema": df.schema.jsonValue()}

    def _clean(self, staging_path: str) -> dict:
        return self._write(clean_log(self._training_log), staging_path)

    def _features(self, staging_path: str) -> dict:
        return self._write(
            fill_aggregates(aggregate_users(self._table("clean"))), staging_path
        )

    def _model(self, staging_path: str) -> dict:
        training_set = build_training_set(
            self._table("features").filter(is_trainable())
        )
        build_scoring_pipeline(fit_forest(training_set)).save(staging_path)
        return {"row_count": training_set.users}

    def _scores(self, staging_path: str) -> dict:
        scored_df = score_log(
            load_artifact(self._spark, self.path("model")), self._scoring_log
        )
        return self._write(
            scored_df.filter(F.col("churn_probability").isNotNull()), staging_path
        )

    def attempt(self, gate: Callable[[str, int], bool] | None = None) -> DataFrame:
        """Run the pending stages, and return each stage's row count and the attempt that completed it.

        ``gate`` is called with each stage's name and row count before the stage is published. If it
        returns False, the attempt raises ``RunStopped``.
        """
        attempts = Output(self._spark, self.path("attempts"))
        attempts.commit({})
        attempt_number = attempts.current().version
        records = []
        for stage, run_stage in self._stages.items():
            output = Output(self._spark, self.path(stage))
            if not output.exists():
                logger.info("Attempt %d is running the %s stage", attempt_number, stage)
                staging_path = output.stage()
                metadata = run_stage(staging_path)
                if gate and not gate(stage, metadata["row_count"]):
                    raise RunStopped(
                        f"attempt {attempt_number} was stopped during the {stage} stage"
                    )
                output.commit(
                    {"all": staging_path}, finished_in=attempt_number, **metadata
                )
            published_metadata = output.published().notes
            records.append(
                (
                    stage,
                    published_metadata["row_count"],
                    published_metadata["finished_in"],
                )
            )
        return local_frame(
            self._spark, records, "stage string, row_count bigint, finished_in int"
        )
