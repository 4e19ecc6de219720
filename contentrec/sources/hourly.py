"""Hourly partitioned tables: one ``hour=yyyyMMddHH`` directory per UTC hour, each with its own success marker."""

from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.times import HOUR, as_utc, hour_of_day, utc_day
from contentrec.sources import files
from contentrec.sources.tables import create_empty_df

_HOUR_FORMAT = "%Y%m%d%H"


def write_hourly_partitions(rows: DataFrame, root: str, timestamp_col: str) -> None:
    """Append rows, partitioned by the hour of ``timestamp_col``. Readers skip a partition until it is marked complete."""
    hour = F.format_string(
        "%s%02d",
        F.date_format(utc_day(timestamp_col), "yyyyMMdd"),
        hour_of_day(timestamp_col),
    )
    rows.withColumn("hour", hour).hint("rebalance", "hour").write.mode(
        "append"
    ).partitionBy("hour").parquet(root)


def list_hourly_partitions(spark: SparkSession, root: str) -> list[str]:
    """Return the hours that have a partition directory, in ascending order."""
    return sorted(
        dir_name.removeprefix("hour=")
        for dir_name in files.list_names_descending(spark, root, "hour=*")
    )


def mark_hour_complete(spark: SparkSession, root: str, hour: str) -> None:
    """Write the success marker that flags an hourly partition as complete."""
    files.write_text_atomic(spark, f"{root}/hour={hour}/{files.SUCCESS_MARKER}")


@dataclass(frozen=True)
class HourRange:
    """Partition status by hour: ``missing`` (no directory), ``incomplete`` (no success marker) or ``read``."""

    root: str
    statuses: dict[str, str]

    @classmethod
    def between(
        cls, spark: SparkSession, root: str, start: datetime, end: datetime
    ) -> "HourRange":
        """Check the status of the partitions in ``[start, end)`` without accessing any others."""

        def get_status(hour: str) -> str:
            if files.exists(spark, f"{root}/hour={hour}/{files.SUCCESS_MARKER}"):
                return "read"
            return (
                "incomplete"
                if files.exists(spark, f"{root}/hour={hour}")
                else "missing"
            )

        start_utc = as_utc(start)
        hours = [
            (start_utc + offset * HOUR).strftime(_HOUR_FORMAT)
            for offset in range((as_utc(end) - start_utc) // HOUR)
        ]
        return cls(root, {hour: get_status(hour) for hour in hours})

    def finished_folders(self) -> list[str]:
        """Return the paths of the complete partitions."""
        return [
            f"{self.root}/hour={hour}"
            for hour, status in self.statuses.items()
            if status == "read"
        ]

    def gaps(self) -> list[str]:
        """Return a message for each missing or incomplete partition."""
        return [
            f"{hour} is {status}"
            for hour, status in self.statuses.items()
            if status != "read"
        ]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one ``(hour, hour_start, status)`` row per hour."""
        hour_starts = [
            datetime.strptime(hour, _HOUR_FORMAT).replace(tzinfo=UTC)
            for hour in self.statuses
        ]
        table = pa.table(
            {
                "hour": list(self.statuses),
                "hour_start": hour_starts,
                "status": list(self.statuses.values()),
            }
        )
        return spark.createDataFrame(
            table, "hour string, hour_start timestamp, status string"
        )


@dataclass(frozen=True)
class HourlyScan:
    """The rows from the complete partitions in a time range, plus the status of every hour in that range."""

    rows: DataFrame
    hours: HourRange

    def summary(self, **aggregates: Column) -> DataFrame:
        """Return one row per hour with its ``status`` and the named aggregates, which are 0 for skipped hours."""
        totals = self.rows.groupBy("hour").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return (
            self.hours.report(self.rows.sparkSession)
            .join(totals, "hour", "left")
            .fillna(0)
            .drop("hour")
        )


def scan_hourly_partitions(
    spark: SparkSession,
    root: str,
    schema: str,
    start: datetime,
    end: datetime,
    *,
    strict: bool = False,
) -> HourlyScan:
    """Read the complete Parquet partitions in a time range. With ``strict``, raise if any is missing or incomplete."""
    hours = HourRange.between(spark, root, start, end)
    if strict and hours.gaps():
        raise files.IncompleteInput(f"in {root}: {', '.join(hours.gaps())}")
    paths = hours.finished_folders()
    schema_with_hour = f"{schema}, hour string"
    if not paths:
        return HourlyScan(create_empty_df(spark, schema_with_hour), hours)
    return HourlyScan(
        spark.read.schema(schema_with_hour).option("basePath", root).parquet(*paths),
        hours,
    )
