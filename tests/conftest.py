"""Shared fixtures for the Spark session and the test warehouses."""

import pytest

from holdfast import runtime
from tests.awkward import generate_edge_case_tables, write_warehouse
from tests.helpers import as_if_huge, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared Spark session in a time zone with DST, to expose any time zone dependence."""
    session = runtime.get_or_create_session(
        "holdfast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the optimizing JIT compiler and checksum files.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # The default checkpoint file manager spawns a process for every rename on a local disk.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config options for the duration of one test."""
    changed_keys = []

    def set_option(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def small_blocks(spark):
    with as_if_huge(spark):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run a test on the sample warehouse, and again on the edge-case warehouse with small blocks."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    request.getfixturevalue("small_blocks")
    return request.getfixturevalue("awkward_dir")
