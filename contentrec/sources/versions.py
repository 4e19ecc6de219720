"""Versioned outputs with atomic commits: a rerun replaces them, and a failed or interrupted run leaves them intact.

Each run writes its tables to a new numbered directory under the output location, then writes a commit
marker. Readers use the latest directory that has a marker::

    output/v00000001/index/...   output/v00000001/_DONE
    output/v00000002/index/...   (no marker: in progress or interrupted)

Nothing is overwritten or deleted, so a job can read the output it is replacing. Expiring old versions
is left to the storage retention policy. Only one job may write to a location at a time.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contentrec.sources import files
from contentrec.sources.tables import create_empty_df, read_table

DONE_MARKER = "_DONE"
_VERSION_GLOB = "v" + "[0-9]" * 8


@dataclass
class Version:
    """The tables written by one run, with metadata (``notes``) for the next run."""

    spark: SparkSession
    folder: str
    notes: dict = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The name of this version's directory under the output location."""
        return self.folder.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of a table or file in this version."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        schema = StructType.fromJson(self.schemas[name])
        df = read_table(self.spark, self.path(name), schema)
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        output_df = rows.orderBy(*sort_by) if sort_by else rows
        output_df.write.partitionBy(*partition_by).parquet(self.path(name))
        self.schemas[name] = rows.schema.jsonValue()
        return self.read(name)

    def write_lines(
        self, name: str, lines: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a single string column as text files, for consumers that do not read Parquet."""
        lines.write.partitionBy(*partition_by).text(self.path(name))

    def claim_days(self, days: Iterable[date]) -> None:
        """Record which days this version replaces, including empty ones, for :func:`read_daily_partitions`."""
        self.notes["days"] = sorted(day.isoformat() for day in days)

    def days_written(self, name: str) -> list[date]:
        """Return the days that have a partition directory in a date-partitioned table."""
        partition_dirs = files.list_names_descending(self.spark, self.path(name), "*=*")
        return [
            date.fromisoformat(dir_name.partition("=")[2])
            for dir_name in partition_dirs
        ]


def list_version_names(spark: SparkSession, location: str) -> Iterator[str]:
    """List version directory names, including unpublished ones, newest first."""
    return files.list_names_descending(spark, location, _VERSION_GLOB)


def iter_published_versions(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield the published versions, newest first."""
    for name in list_version_names(spark, location):
        marker_path = f"{location}/{name}/{DONE_MARKER}"
        if files.exists(spark, marker_path):
            yield Version(
                spark,
                f"{location}/{name}",
                **json.loads(files.read_text(spark, marker_path)),
            )


def get_latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest published version, or ``None`` if there is none."""
    return next(iter_published_versions(spark, location), None)


def require_latest_version(spark: SparkSession, location: str) -> Version:
    """Return the latest published version, or raise ``IncompleteInput`` if there is none."""
    version = get_latest_version(spark, location)
    if version is None:
        raise files.IncompleteInput(f"nothing has been published at {location}")
    return version


@contextmanager
def publishing(spark: SparkSession, location: str, **notes) -> Iterator[Version]:
    """Yield a new version and publish its tables atomically if the block exits without an error."""
    version_number = (
        int(next(list_version_names(spark, location), "v0").removeprefix("v")) + 1
    )
    version = Version(spark, f"{location}/v{version_number:08d}", notes)
    yield version
    content = json.dumps({"notes": version.notes, "schemas": version.schemas})
    files.write_text_atomic(spark, version.path(DONE_MARKER), content)


def publish_table(
    location: str, name: str, rows: DataFrame, *, sort_by: Sequence[str] = ()
) -> Version:
    """Publish a version containing a single table."""
    with publishing(rows.sparkSession, location) as version:
        version.write(name, rows, sort_by=sort_by)
    return version


def read_versions(versions: Sequence[Version], name: str) -> DataFrame:
    """Read the union of a table across the given versions, for append-only outputs."""
    schema = StructType.fromJson(versions[0].schemas[name])
    return (
        versions[0]
        .spark.read.schema(schema)
        .parquet(*(version.path(name) for version in versions))
    )


def read_appended(
    spark: SparkSession, location: str, name: str, schema: str
) -> DataFrame:
    """Read the union of a table across all published versions without opening their commit markers."""
    version_dirs = files.list_dirs_containing(
        spark, location, _VERSION_GLOB, DONE_MARKER
    )
    table_paths = [f"{version_dir}/{name}" for version_dir in version_dirs]
    return (
        spark.read.schema(schema).parquet(*table_paths)
        if table_paths
        else create_empty_df(spark, schema)
    )


def read_daily_partitions(
    spark: SparkSession,
    location: str,
    name: str,
    days: Iterable[date] | None = None,
    *,
    day_column: str = "dt",
) -> DataFrame:
    """Read a table's daily partitions, taking each day from the latest version that covers it.

    Raise ``IncompleteInput`` if no version covers a requested day. If ``days`` is omitted, read all days.
    """
    requested_days = None if days is None else set(days)
    found_days, dfs = set(), []
    for version in iter_published_versions(spark, location):
        days_to_read = {
            date.fromisoformat(day) for day in version.notes["days"]
        } - found_days
        days_to_read = (
            days_to_read if requested_days is None else days_to_read & requested_days
        )
        if days_to_read or not dfs:
            dfs.append(
                version.read(name).filter(F.col(day_column).isin(*sorted(days_to_read)))
            )
        found_days |= days_to_read
        if found_days == requested_days:
            break
    missing_days = ", ".join(
        sorted(day.isoformat() for day in (requested_days or set()) - found_days)
    )
    if missing_days or not dfs:
        raise files.IncompleteInput(
            f"{location} has nothing for {missing_days or 'any day'}"
        )
    return reduce(DataFrame.unionByName, dfs)
