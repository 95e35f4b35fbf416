"""Model registry that tracks forest versions, their metrics and the current production version."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.node_table import NodeForest
from holdfast.sources.published import Output
from holdfast.sources.warehouse import NODES_SCHEMA


class Registry:
    """Stores model versions as node tables, numbered from 1. None is ever deleted, so any can be restored."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._output = Output(spark, path)

    def versions(self) -> list[int]:
        """Return all registered versions, oldest first."""
        return sorted(map(int, self._output.current().parts))

    def in_service(self) -> int | None:
        """Return the production version (the most recently promoted one), if any."""
        return self._output.current().notes.get("in_service")

    def metrics(self, version: int) -> dict:
        """Return the metrics recorded when a version was registered."""
        return self._output.published().notes[f"metrics_{version}"]

    def load(self, version: int | None = None) -> NodeForest:
        """Load a registered version, defaulting to the production version."""
        version = version or self.in_service()
        if version is None:
            raise LookupError("no model is in service")
        return NodeForest(
            self._spark.read.schema(NODES_SCHEMA).parquet(
                self._output.folder(str(version))
            )
        )

    def add(
        self, nodes: DataFrame, metrics: Mapping | None = None, promote: bool = False
    ) -> int:
        """Register a new version and return its number. If ``promote`` is set, promote it in the same commit."""
        version = len(self.versions()) + 1
        staging_path = self._output.stage()
        nodes.coalesce(1).write.parquet(staging_path)
        metadata = {f"metrics_{version}": dict(metrics or {})}
        if promote:
            metadata["in_service"] = version
        self._output.commit({str(version): staging_path}, keep_others=True, **metadata)
        return version

    def promote(self, version: int) -> None:
        """Promote a registered version to production. To roll back, promote an earlier version."""
        if version not in self.versions():
            raise KeyError(f"there is no model version {version}")
        self._output.commit({}, keep_others=True, in_service=version)
