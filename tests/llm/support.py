"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

# Names that the pipeline stages use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "size",
    "count",
    "bucket",
    "segment",
    "spans",
    "words",
    "node",
    "group",
    "verdict",
    "kept",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents() -> list[dict]:
    """Build documents covering nulls, empty and very long texts, unusual whitespace, and duplicate rows and IDs."""
    duplicate_doc = document(9005, generate_text(9005, 40))
    return [
        document(9000, None, None, None),
        document(9001, ""),
        document(9002, " \t\r\n\x0b\x0c "),
        document(9003, "  Ünï code 😀 Ünï\x00code\x1fİ\tK \n", source="é"),
        document(9004, generate_text(9004, 60_000), source=None),
        duplicate_doc,
        duplicate_doc,
        document(9005, generate_text(9006, 30)),
        document(None, generate_text(9005, 40)),
        document(None, generate_text(9007, 25), source="B"),
        document(-7, "One"),
        document(2**62, "one"),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
        | {"a map": F.create_map(F.lit(1), F.lit(2))}
    )


def frame(
    spark: SparkSession,
    records: list[dict],
    schema: pa.Schema = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from the records, adding columns whose names collide with internal ones."""
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return with_conflicting_columns(df).repartition(partitions)


def create_vector_df(
    spark: SparkSession, vectors: list[tuple], partitions: int = 3
) -> DataFrame:
    return frame(
        spark,
        [dict(zip(VECTOR_SCHEMA.names, vector)) for vector in vectors],
        VECTOR_SCHEMA,
        partitions,
    )


def make_invalid_vectors() -> list[tuple]:
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    return list(enumerate(invalid_vectors, 9000))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_shared_table(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
