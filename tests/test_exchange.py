"""Test that blocks receive the same responses regardless of key sharding, with or without relays."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from contentrec.operators.exchange import BLOCKS_PER_RELAY, Exchange, decode_responses

PAIR_DTYPE = np.dtype((np.int64, (2,)))


@pytest.mark.parametrize("shards, relays", [(1, 1), (7, 1), (3, 4)])
def test_each_block_receives_sums_and_lookup_results_for_its_keys(
    spark, as_if_large, shards, relays
):
    rng = np.random.default_rng(0)
    exchange = Exchange(relays * BLOCKS_PER_RELAY, shards)
    key_pool = rng.integers(-(2**63), 2**63, 200)
    totals = defaultdict(int)
    # Every block includes the minimum and maximum int64 keys.
    keys = [
        np.union1d([-(2**63), 2**63 - 1], rng.choice(key_pool, size))
        for size in range(0, 120, 10)
    ]
    values = [rng.integers(100, size=(len(block_keys), 2)) for block_keys in keys]
    for key, pair in zip(np.concatenate(keys).tolist(), np.vstack(values)):
        totals[key] += pair
    bundles_df = spark.createDataFrame(
        pa.concat_tables(map(exchange.bundles, range(len(keys)), keys, values))
    )
    lookup_values = {key: pair.tolist() for key, pair in totals.items() if key % 3}
    lookup_df = spark.createDataFrame(
        list(lookup_values.items()), "key bigint, values array<bigint>"
    )

    sum_responses = exchange.summed(bundles_df, PAIR_DTYPE).toArrow()
    lookup_responses = exchange.looked_up(bundles_df, lookup_df, PAIR_DTYPE).toArrow()
    for block_id, block_keys in enumerate(keys):
        sums, lookup_results = (
            decode_responses(
                responses.filter(pc.field("block") == block_id), PAIR_DTYPE
            )
            for responses in (sum_responses, lookup_responses)
        )
        assert sums.tolist() == [totals[key].tolist() for key in block_keys]
        assert lookup_results.tolist() == [
            lookup_values.get(key, [0, 0]) for key in block_keys
        ]
