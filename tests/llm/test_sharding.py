"""Tests for sharding with a two-pass shuffle."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from contentrec.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import (
    document,
    frame,
    make_edge_case_documents,
    get_physical_plan,
    records,
)
from tests.support import rows

CORPUS = [
    document(doc_id, "copy" if doc_id % 3 == 0 else f"text {doc_id}")
    for doc_id in range(2000)
]


def test_fisher_yates_matches_in_place_reference(spark):
    rng = random.Random(1)
    cases = [
        [rng.randint(0, index) for index in range(size)]
        for size in (1, 2, 3, 4, 7, 8, 9, 64, 700)
    ]
    cases += [[0] * 33, list(range(33)), [max(index - 1, 0) for index in range(33)]]
    draws_df = spark.createDataFrame([(case,) for case in cases], "draws array<int>")
    shuffled_df = draws_df.withColumn(
        "items", fisher_yates(F.sequence(F.lit(0), F.size("draws") - 1), F.col("draws"))
    )
    for case, items in shuffled_df.collect():
        expected = list(range(len(case)))
        for index, swap_index in reversed(list(enumerate(case))):
            expected[index], expected[swap_index] = (
                expected[swap_index],
                expected[index],
            )
        assert items == expected


def test_written_shards_are_balanced_and_preserve_edge_case_rows(spark, tmp_path):
    documents_df = frame(spark, CORPUS[:90] + make_edge_case_documents())
    written_df = write_shards(documents_df, str(tmp_path / "shards"), shards=8)
    assert rows(written_df, *documents_df.columns) == rows(documents_df)
    sizes = Counter(shard for (shard,) in rows(written_df, "shard"))
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) == 1
    )
    assert set(rows(written_df, "shard", "slot")) == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(frame(spark, CORPUS[:3]), str(tmp_path / "shards"), shards=8)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_positions(corpus, num_partitions, seed):
        sharded_df = shuffle_into_shards(
            frame(spark, corpus, partitions=num_partitions), 4, seed, bucket_bytes=1000
        )
        return {
            row["doc_id"]: row["shard"] * 500 + row["slot"]
            for row in records(sharded_df)
        }

    baseline = get_positions(CORPUS, 1, seed=0)
    assert (
        baseline
        == get_positions(CORPUS[::-1], 7, seed=0)
        != get_positions(CORPUS, 1, seed=1)
    )
    assert abs(np.corrcoef(list(baseline), list(baseline.values()))[0, 1]) < 0.1
    assert (
        max(Counter(baseline[doc_id] // 500 for doc_id in range(0, 2000, 3)).values())
        < 210
    )


def test_shard_assignment_matches_reference_two_pass_shuffle(spark):
    def seeded_hash(*fields):
        state = 42
        for field in (np.int32(5), *fields):
            state = xxhash.xxh64_intdigest(field.tobytes(), state)
        return int(np.uint64(state).astype(np.int64))

    buckets = [[] for _ in range(64)]
    for doc_id in range(len(CORPUS)):
        buckets[seeded_hash(np.int64(doc_id)) % 64].append(doc_id)
    for bucket_id, doc_ids in enumerate(buckets):
        for index in reversed(range(len(doc_ids))):
            swap_index = seeded_hash(np.int64(bucket_id), np.int32(index)) % (index + 1)
            doc_ids[index], doc_ids[swap_index] = doc_ids[swap_index], doc_ids[index]
    expected = [
        (*divmod(position, 500), doc_id)
        for position, doc_id in enumerate(sum(buckets, []))
    ]
    assert (
        sorted(
            rows(
                shuffle_into_shards(frame(spark, CORPUS), 4, seed=5),
                "shard",
                "slot",
                "doc_id",
            )
        )
        == expected
    )


def test_handles_small_or_empty_input_and_overwrites_slot_column(spark, tmp_path):
    assert write_shards(frame(spark, []), str(tmp_path / "none"), shards=8).count() == 0
    sharded_df = shuffle_into_shards(
        frame(spark, CORPUS[:3]).withColumn("slot", F.lit("mine")), shards=8
    )
    assert (
        rows(sharded_df, "slot") == [(0,)] * 3
        and len(set(rows(sharded_df, "shard"))) == 3
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
