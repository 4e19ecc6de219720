"""Helpers for comparing results and building small test inputs."""

import base64
import json
import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    """Return sorted rows, using float columns as the last sort keys so rounding errors do not affect the order."""
    sort_columns = sorted(
        arrow_table.column_names,
        key=lambda name: pa.types.is_floating(arrow_table[name].type),
    )
    sorted_table = arrow_table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of a DuckDB query on the tables in a directory."""
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples of Python values, optionally selecting columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=repr
    )


def table(spark: SparkSession, schema: str, *records: dict) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    field_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        [tuple(record.get(name) for name in field_names) for record in records], schema
    )


def make_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in January 2024."""
    return datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def payload(**fields) -> str:
    """Build a crawl payload as base64-encoded JSON."""
    return base64.b64encode(json.dumps(fields).encode()).decode()


def make_crawl_record(
    record_id: int, url: str, timestamp: datetime, title: str
) -> dict:
    """Build a crawl record with both `fetched_at` and `arrived_at` set to the given timestamp."""
    encoded_payload = payload(global_id=url, title=title, paragraphs=["text"])
    return {
        "record_id": record_id,
        "url": url,
        "fetched_at": timestamp,
        "arrived_at": timestamp,
        "payload": encoded_payload,
    }


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    executors = spark_context.statusStore().executorList(False)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))
