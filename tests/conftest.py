"""Shared fixtures for the Spark session and test data directories."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from contentrec.session import start_session
from tests.awkward import write_edge_case_tables
from tests.support import get_data_dir

TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = start_session("tests", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the smallest shared dataset and the generated edge-case dataset."""
    return {
        "shared": get_data_dir("sf0.001"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
    }


@pytest.fixture(scope="session")
def unmarked(folders: dict[str, str], tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the shared tables into directories of part files without ``_SUCCESS`` markers."""
    root = tmp_path_factory.mktemp("unmarked")
    for table_path in Path(folders["shared"]).glob("*.parquet"):
        (root / table_path.name).mkdir()
        (root / table_path.name / "part-0.parquet").write_bytes(table_path.read_bytes())
    return str(root)


@pytest.fixture
def as_if_large(spark: SparkSession):
    """Simulate large inputs: disable auto-broadcast and partition coalescing, and use many Arrow batches per task."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
