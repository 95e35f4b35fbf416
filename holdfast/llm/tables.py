"""DataFrame helpers for Parquet materialization, Arrow batch sizing, shuffle cleanup and training samples."""

from __future__ import annotations

import gc
import math

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.draws import seeded_hash
from holdfast.runtime import new_workspace

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike a checkpoint, this is compact and supports pruning."""
    spark = df.sparkSession
    path = new_workspace(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Each task holds several copies of a batch, all outside the JVM heap, and Spark's default is 64 MB.
    The limit is read each time a plan executes, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark frees finished jobs' shuffle files before its next periodic GC.

    Spark retains a shuffle until the plan that produced it is garbage-collected. It keeps a reference to
    the latest job's plan, so only shuffles from earlier jobs are released.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def sample_by_hash(
    df: DataFrame, key_col: str, sample_size: int, purpose: str
) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest key hashes. Expects unique keys and scans ``df`` twice.

    Prefiltering on a hash threshold, with a wide safety margin, stops each task from sending a full sample.
    """
    key_hash = seeded_hash(purpose, 0, key_col)
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 20) / max(1, df.count())
    return (
        df.filter(key_hash / 2.0**63 <= fraction)
        .orderBy(key_hash, key_col)
        .limit(sample_size)
    )
