"""Versioned job outputs with atomic commits.

Spark's overwrite mode deletes the old output before the new one exists, so a job that fails midway
leaves nothing to read. Here each write goes to a new directory under ``data/``, and becomes current only
when a small versioned manifest under ``commits/`` references it. Readers use the latest manifest and
therefore never see partial writes. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.runtime import local_frame
from holdfast.sources.files import Folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """A snapshot of an output: the directory of each named part, and the metadata recorded by its job."""

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Output:
    """A published set of directories: a table, a CSV export or a saved model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def _is_unused(self, version: int) -> bool:
        return not self.root.exists(f"commits/{version}.json")

    def exists(self) -> bool:
        """Return whether the output has at least one commit."""
        # HDFS rejects lookups of paths nested under a file.
        return not self.root.is_file() and not self._is_unused(1)

    def current(self) -> Manifest:
        """Return the latest manifest, using binary search because streaming jobs create many commits."""
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Manifest()
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2, key=self._is_unused
            )
            - 1
        )
        return Manifest(
            **json.loads(self.root.read_text(f"commits/{latest_version}.json"))
        )

    def published(self) -> Manifest:
        """Return the latest manifest, or raise ``FileNotFoundError`` if there are no commits."""
        manifest = self.current()
        if not manifest.version:
            raise FileNotFoundError(f"nothing has been published at {self.root.path}")
        return manifest

    def folder(self, part: str = "all") -> str:
        """Return the directory of a part in the current manifest."""
        return self.root / self.published().parts[part]

    def folders(self) -> list[str]:
        """Return the directories of all parts in the current manifest."""
        return [self.root / name for name in self.published().parts.values()]

    def superseded(self) -> list[str]:
        """Return directories that the current manifest does not reference, for a retention policy to expire."""
        referenced = {name.split("/")[1] for name in self.current().parts.values()}
        return [
            self.root / f"data/{name}"
            for name in self.root.children("data")
            if name not in referenced
        ]

    def stage(self) -> str:
        """Return a new staging path, which is not visible to readers until it is committed."""
        return self.root / f"data/write=w{uuid.uuid4().hex}"

    def commit(
        self,
        staged_parts: Mapping[str, str | None],
        keep_others: bool = False,
        **metadata,
    ) -> None:
        """Publish staged directories under their part names. A part mapped to None is removed.

        Existing parts and metadata are retained only with ``keep_others``.
        """
        previous_manifest = self.current()
        base_manifest = previous_manifest if keep_others else Manifest()
        parts = {**base_manifest.parts, **staged_parts}
        new_manifest = Manifest(
            previous_manifest.version + 1,
            {
                part: path.removeprefix(self.root / "")
                for part, path in parts.items()
                if path
            },
            {**base_manifest.notes, **metadata},
        )
        self.root.create_text(
            f"commits/{new_manifest.version}.json", json.dumps(asdict(new_manifest))
        )
        logger.info("Published version %d of %s", new_manifest.version, self.root.path)


class Table(Output):
    """A published Parquet table."""

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return local_frame(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.root / "data")
        return reader.parquet(*paths).select(schema.names)

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        staging_path = self.stage()
        rows.write.partitionBy(*partition_by).parquet(staging_path)
        return staging_path

    def read(
        self, parts: Iterable[str] | None = None, manifest: Manifest | None = None
    ) -> DataFrame:
        """Read the whole table or the given ``parts`` as of ``manifest``, which defaults to the latest."""
        manifest = manifest or self.published()
        paths = [
            self.root / manifest.parts[part]
            for part in (manifest.parts if parts is None else parts)
        ]
        return self._scan(paths, StructType.fromJson(manifest.notes["schema"]))

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        **metadata,
    ) -> None:
        """Overwrite the table with ``rows``. Nothing is committed if ``check`` raises on the staged data."""
        staging_path = self._write(rows, partition_by)
        if check:
            check(self._scan([staging_path], rows.schema))
        self.commit(
            {"all": staging_path}, **{**metadata, "schema": rows.schema.jsonValue()}
        )

    def amend(
        self, staged_parts: Mapping[str, str | None], schema: StructType, **metadata
    ) -> None:
        """Atomically add, replace or remove the given parts, leaving the others unchanged."""
        self.commit(
            staged_parts, keep_others=True, schema=schema.jsonValue(), **metadata
        )

    def put(
        self,
        part: str,
        rows: DataFrame,
        instead_of: Iterable[str] = (),
        partition_by: Sequence[str] = (),
        **metadata,
    ) -> None:
        """Write ``rows`` as a named part, removing the parts in ``instead_of`` in the same commit.

        An existing part with the same name is replaced, so repeated loads are idempotent.
        """
        self.amend(
            {**dict.fromkeys(instead_of), part: self._write(rows, partition_by)},
            rows.schema,
            **metadata,
        )

    def stage_divided(self, rows: DataFrame, column: str) -> tuple[str, dict[str, str]]:
        """Stage ``rows`` partitioned by ``column``. Return the staging path and each partition value's path."""
        staging_dir = Folder(self.spark, self._write(rows, [column]))
        partition_dirs = [
            name for name in staging_dir.children(".") if name.startswith(f"{column}=")
        ]
        return staging_dir.path, {
            name.removeprefix(f"{column}="): staging_dir / name
            for name in partition_dirs
        }

    def put_each(self, rows: DataFrame, column: str, values: Iterable) -> None:
        """Overwrite the partitions for the given ``values`` of ``column``. Each is a part named ``str(value)``."""
        _, partition_paths = self.stage_divided(rows, column)
        self.amend(
            {str(value): partition_paths.get(str(value)) for value in values},
            rows.schema,
        )


class KeyedTable:
    """A published merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row for each key. Once ``max_parts`` parts have accumulated, the newest are
    compacted into one, along with each preceding part that is no larger than their combined size. A large
    table is therefore rewritten only after an equal volume of changes.

    ``period`` is an integer expression that must not decrease between versions of a key, including deletes.
    It partitions the files, so that readers can skip keys with no recent changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_parts: int = 16,
        period: Column | None = None,
    ):
        self._changes = Table(spark, path)
        self._key = list(key)
        self._max_parts = max_parts
        self._division = {} if period is None else {"stored_period": period}

    def exists(self) -> bool:
        """Return whether at least one upsert has been committed."""
        return self._changes.exists()

    def notes(self) -> dict:
        """Return the metadata recorded by all upserts, with the latest value for each entry."""
        return self._changes.current().notes

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("_version"))
        )
        return (
            rows.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def read(
        self, among: DataFrame | None = None, since: int | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to keys in ``among`` and periods from ``since`` onward."""
        manifest = self._changes.published()
        rows = self._changes.read(manifest=manifest)
        if since is not None:
            rows = rows.filter(F.col("stored_period") >= since)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        if len(manifest.parts) > 1:
            rows = self._newest(rows)
        return rows.filter(~F.col("_deleted")).drop(
            "_version", "_deleted", "stored_period"
        )

    def upsert(
        self, rows: DataFrame, delete_where: Column | None = None, **metadata
    ) -> None:
        """Insert or update ``rows``, which must be unique by key. Rows matching ``delete_where`` are deletes."""
        manifest = self._changes.current()
        version = manifest.version + 1
        if len(manifest.parts) >= self._max_parts:
            self._fold(manifest)
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        system_cols = {
            "_version": F.lit(version).cast("bigint"),
            "_deleted": is_deleted,
            **self._division,
        }
        changes_df = rows.withColumns(system_cols)
        self._changes.put(
            f"changes-{version}",
            changes_df,
            (),
            list(self._division),
            key=self._key,
            **metadata,
        )

    def _fold(self, manifest: Manifest) -> None:
        sizes = {
            part: self._changes.root.size(path) for part, path in manifest.parts.items()
        }
        older_parts = list(sizes)[:-2]
        parts_to_compact = list(sizes)[-2:]
        while older_parts and sizes[older_parts[-1]] <= sum(
            map(sizes.get, parts_to_compact)
        ):
            parts_to_compact.append(older_parts.pop())
        rows = self._newest(self._changes.read(parts_to_compact, manifest))
        # A tombstone is needed only while an older part may still contain its key.
        rows = rows if older_parts else rows.filter(~F.col("_deleted"))
        self._changes.put(
            f"folded-{manifest.version}", rows, parts_to_compact, list(self._division)
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table, or plain Parquet files if ``path`` has no manifest."""
    table = Table(spark, path)
    if not table.exists():
        return spark.read.parquet(path)
    key = table.current().notes.get("key")
    return KeyedTable(spark, path, key).read() if key else table.read()
