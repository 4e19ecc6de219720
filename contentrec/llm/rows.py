"""Telling rows apart when their ids may be null or repeated, and keeping their columns out of the way."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType

from contentrec.operators.components import clusters
from contentrec.operators.skew import join_lookup, rank_within
from contentrec.sources.scratch import materialize


def packed(rows: DataFrame) -> DataFrame:
    """Each row as one struct, ``row``, so that working columns cannot clash with the caller's."""
    return rows.select(F.struct("*").alias("row"))


def unpacked(rows: DataFrame, **columns: Column) -> DataFrame:
    """The fields of ``row`` as columns again, with the given ones added or replaced."""
    row = F.col("row")
    for name in columns:
        row = row.withField(name, F.col(name))
    return rows.withColumns(columns).select(row.alias("row")).select("row.*")


def require_integer_ids(rows: DataFrame, id_column: str) -> None:
    """Refuse ids of any other type before a job has started."""
    id_type = rows.select(id_column).schema[0].dataType
    if not isinstance(id_type, IntegralType | NullType):
        raise TypeError(
            f"{id_column} must be an integer, such as a key's xxhash64, not {id_type.simpleString()}"
        )


def assign_row_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """``(row, row_id)``: each row, packed, with a unique number that sorts like its id.

    Ids that are unique and not null serve as they are. Otherwise the rows are counted off by id, null
    last, and then by content, so the numbers do not depend on how the input is laid out.
    """
    require_integer_ids(rows, id_column)
    by_id = packed(rows).withColumn("row_id", F.col("row")[id_column].cast("bigint"))
    total, distinct = by_id.agg(F.count("*"), F.count_distinct("row_id")).first()
    if total == distinct:
        return by_id
    marked = by_id.withColumns(
        {
            "content": F.xxhash64(F.to_json("row")),
            "copy": F.monotonically_increasing_id(),
        }
    )
    ranked = rank_within(
        materialize(marked), [], [F.asc_nulls_last("row_id"), "content", "copy"]
    )
    return ranked.select("row", F.col("list_rank").alias("row_id"))


def with_components(rows: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id that links lead to, and ``kept``, true for the row that has it.

    ``links`` has two columns, both holding a ``row_id`` of ``rows``.
    """
    firsts = clusters(links, *links.columns).select(
        F.col("node").alias("row_id"), "cluster_id"
    )
    placed = rows.join(firsts, "row_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "row_id")
    )
    # Usually every row's number is its id, and nothing has to be looked up.
    renumbered = rows.filter(~F.col(id_column).eqNullSafe(F.col("row_id"))).select(
        "row_id", F.struct(id_column)
    )
    names = materialize(renumbered.toDF("cluster_id", "first"))
    component = F.when(F.isnull("first"), F.col("cluster_id")).otherwise(
        F.col("first")[id_column]
    )
    return join_lookup(
        placed, names, ["cluster_id"], "left", salt_by=["row_id"]
    ).select(
        *rows.columns,
        component.alias("component_id"),
        (F.col("cluster_id") == F.col("row_id")).alias("kept"),
    )
