"""The ``(key,value)`` text line format used to export documents to non-Spark consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def format_tuple_lines(rows: DataFrame, *columns: str) -> DataFrame:
    """Format each row as a tuple line, replacing nulls with empty strings and line breaks with spaces."""
    content = F.array_join(F.array(*columns), ",", null_replacement="")
    return rows.select(
        F.concat(
            F.lit("("), F.regexp_replace(content, "[\r\n]", " "), F.lit(")")
        ).alias("line")
    )


def read_tuple_lines(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """Read tuple lines into the named columns, preserving commas and parentheses in the last column."""
    content = F.substr("value", F.lit(2), F.length("value") - 2)
    fields = spark.read.text(location).select(
        F.split(content, ",", len(columns)).alias("fields")
    )
    return fields.select(
        *(F.get("fields", i).alias(name) for i, name in enumerate(columns))
    )
