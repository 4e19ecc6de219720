"""Tests for the fill-in-the-middle (FIM) transform against a reference implementation, and for its zstd frames."""

import hashlib
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from contentrec.llm.fill_in_middle import (
    Sentinels,
    fill_in_middle,
    frame_documents,
    restored,
)
from contentrec.llm.frames import FramedText, frames_sha256, decode_frames
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    document,
    frame,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    records,
)
from tests.support import rows

# Synthetic texts covering sentinels, partial sentinels, units longer than a frame, and multi-byte characters.
TEXTS = [
    "a <M> b",
    "<P",
    "x<S y> <",
    "a" * 500,
    "ab" * 40 + "é" + "Z" * 70,
    "😀é😀\n" * 30,
    "@[`{",
    ".",
]
CORPUS = [
    document(doc_id, TEXTS[doc_id % len(TEXTS)]) for doc_id in range(160)
] + make_edge_case_documents()


def reference_fill_in_middle(row, seed, fim_percent, spm_percent):
    text = row["text"] or ""
    doc_key = "" if row["doc_id"] is None else row["doc_id"]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{doc_key}".encode()).hexdigest()
    random_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or random_values[2] % 100 >= fim_percent:
        return row["doc_id"], len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_mode = "spm" if random_values[3] % 100 < spm_percent else "psm"
    output = (
        f"<S>{suffix}<P>{prefix}<M>{middle}"
        if fim_mode == "spm"
        else f"<P>{prefix}<S>{suffix}<M>{middle}"
    )
    return row["doc_id"], len(units), fim_mode, len(prefix), len(middle), output, text


@pytest.mark.parametrize(
    ("frame_bytes", "settings"),
    [(3, (1, 90, 20)), (64, (7, 100, 50)), (4096, (2, 50, 100))],
)
def test_output_matches_reference_and_round_trips(
    spark, as_if_large, frame_bytes, settings
):
    fim_df = fill_in_middle(
        frame_documents(frame(spark, CORPUS), frame_bytes=frame_bytes), *settings
    )
    decoded_columns = decode_frames("output"), decode_frames(restored("output", "form"))
    actual = rows(
        fim_df.select(
            "doc_id",
            "n_units",
            "form",
            "prefix_chars",
            "middle_chars",
            *decoded_columns,
        )
    )
    assert actual == sorted(
        (reference_fill_in_middle(row, *settings) for row in CORPUS), key=repr
    )


def test_digests_match_text_and_extra_columns_are_preserved(spark):
    sentinels = Sentinels("<|pre|>", "<|mid|>", "<|suf|>")
    docs_df = frame(spark, CORPUS).withColumns(
        {name: F.lit("mine") for name in ("units", "draws", "cut", "form")}
    )
    fim_df = fill_in_middle(
        frame_documents(docs_df.withColumn("original", F.col("text")), sentinels),
        3,
        100,
        0,
        sentinels,
    )
    digests = {
        "sent": frames_sha256("output"),
        "back": frames_sha256(restored("output", "form", sentinels)),
    }
    for row in records(
        fim_df.withColumns(digests | {"output": decode_frames("output")})
    ):
        assert row["form"] == ("psm" if row["original"] else "plain") and row["output"][
            :7
        ] in ("<|pre|>", "")
        assert row["sent"] == hashlib.sha256(row["output"].encode()).hexdigest()
        assert (
            row["back"] == hashlib.sha256((row["original"] or "").encode()).hexdigest()
        )
        assert {
            row[name] for name in (*CONFLICTING_COLUMNS, "units", "draws", "cut")
        } == {"mine"}


def test_slicing_decompresses_only_boundary_frames(spark):
    text = generate_text(1, 5000)
    decompressor = Mock(wraps=ZstdDecompressor())
    [record] = records(
        frame_documents(frame(spark, [document(1, text)]), frame_bytes=256)
    )
    framed = FramedText(record["frames"], ZstdCompressor(), decompressor)
    start = framed.seek(1000)
    end = framed.seek(20_000)
    stream = ZstdDecompressor().stream_reader(
        b"".join(framed.between(start, end)), read_across_frames=True
    )
    assert stream.read().decode() == text[start.chars : end.chars]
    assert len(record["frames"]) > 100 and decompressor.decompress.call_count == 2


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/empty")
    fim_df = fill_in_middle(frame_documents(spark.read.parquet(f"{tmp_path}/empty")))
    assert rows(fim_df, "output") == [] and "Exchange" not in get_physical_plan(fim_df)
