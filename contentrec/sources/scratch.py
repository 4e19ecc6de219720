"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from contentrec.session import prompt_shuffle_cleanup
from contentrec.sources import files
from contentrec.sources.tables import broadcast_if_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_batch_workspace: ContextVar["Workspace | None"] = ContextVar(
    "batch_workspace", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="contentrec-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory that exists for the lifetime of the application."""
    path = new_scratch_path(spark, purpose)
    files.create_temp_dir(spark, path)
    return path


@contextmanager
def catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Spark only supports bucketing via its catalog."""
    name = f"contentrec_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _written(rows: DataFrame, folder: str, **options) -> DataFrame:
    writer = rows.write.mode("append").options(**options)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows as a scratch table, kept until the application or enclosing :func:`one_batch` block exits.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports column
    pruning and gives the planner accurate size statistics.
    """
    if workspace := _batch_workspace.get():
        return workspace.table(rows)
    return _written(rows, create_scratch_dir(rows.sparkSession, "step"))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if the result is small enough."""
    return broadcast_if_small(materialize(rows))


class PartitionedScratchTable:
    """An appendable scratch table with numbered partitions that can be deleted independently."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, count: int):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._remove = [
            files.create_temp_dir(spark, f"{folder}/part={part}")
            for part in range(count)
        ]

    def append(self, rows: DataFrame, part: Column) -> None:
        """Append each row to the partition given by ``part``."""
        rows.withColumn("part", part).write.mode("append").partitionBy("part").parquet(
            self._folder
        )

    def read(self, *partition_ids: int) -> DataFrame:
        """Read the given partitions."""
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/part={part}" for part in partition_ids)
        )

    def release(self, part: int) -> None:
        """Delete a partition to free its storage."""
        self._remove[part]()


class Workspace:
    """A context manager for temporary tables that are deleted on exit.

    Any result needed after the ``with`` block must be materialized or published inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")
        self._remove = files.create_temp_dir(spark, self._folder)
        self._remove_last: dict[str, Callable[[], None]] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove()

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize rows in this workspace. See :func:`materialize`."""
        return _written(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def replacing(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Materialize rows like :meth:`table`, then delete the previous table with this name. Intended for loops."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        remove_previous = self._remove_last.get(name)
        self._remove_last[name] = files.create_temp_dir(rows.sparkSession, path)
        written_df = _written(rows, path, **options)
        if remove_previous:
            remove_previous()
        return written_df

    def bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Materialize rows like :meth:`table`, bucketed by ``key`` so that grouping by it avoids a shuffle."""
        writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        with catalog_name(self._spark) as name:
            writer.saveAsTable(
                name,
                "parquet",
                path=files.qualify_path(self._spark, f"{self._folder}/{name}"),
            )
            return self._spark.table(name)

    def parts(self, schema: str, count: int) -> PartitionedScratchTable:
        """Create a scratch table with ``count`` empty partitions."""
        return PartitionedScratchTable(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}", schema, count
        )

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Materialize a lookup table in this workspace. See :func:`materialize_lookup`."""
        return broadcast_if_small(self.table(rows))


@contextmanager
def one_batch(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so that streaming jobs do not accumulate scratch data."""
    with Workspace(spark) as workspace:
        token = _batch_workspace.set(workspace)
        try:
            yield
        finally:
            _batch_workspace.reset(token)


@contextmanager
def leaving_no_scratch(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step and scratch tables on exit. For jobs that publish all their results."""
    with one_batch(spark), prompt_shuffle_cleanup(spark):
        yield
