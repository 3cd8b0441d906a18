from itertools import pairwise

import numpy as np

from flightspark.llm import exchange
from flightspark.llm.arrays import mix64
from flightspark.llm.tasks import map_batches


def test_scatter_preserves_entries_and_colocates_equal_keys():
    keys = np.random.default_rng(1).integers(0, 2**64, 500, np.uint64).repeat(2)
    entries = exchange.sort_by_key(exchange.stack_entries(keys, np.arange(-500, 500)))
    buckets, cells = exchange.scatter(entries, 7)
    blocks = [exchange.unpack(cell) for cell in cells]
    assert (
        buckets.tolist() == list(range(7)) and (np.concatenate(blocks) == entries).all()
    )
    assert all(
        previous[-1, 0] < current[0, 0] for previous, current in pairwise(blocks)
    )


def test_cells_per_block_are_bounded_by_fan_out():
    entries = exchange.sort_by_key(
        exchange.stack_entries(mix64(np.arange(2**20, dtype=np.uint64)))
    )
    for num_buckets in (exchange.FAN_OUT, 30_000_000, 2**32):
        assert len(exchange.scatter(entries, num_buckets)[1]) <= exchange.FAN_OUT


def test_multi_stage_shuffle_routes_entries_to_target_buckets(spark):
    num_buckets = 2**30

    def scatter_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy().view(np.uint64)
            yield exchange.scatter(
                exchange.sort_by_key(
                    exchange.stack_entries(mix64(numbers % 50), numbers)
                ),
                num_buckets,
            )
            yield exchange.pack_passthrough(
                exchange.stack_entries(numbers, numbers), num_buckets
            )

    def reduce_bucket(bucket, blocks):
        yield [
            [bucket],
            [sorted(number for block in blocks for number in block[:, 1].tolist())],
        ]

    cells_df = map_batches(
        spark.range(0, 200, 1, 4), scatter_batches, exchange.CELLS_SCHEMA
    )
    actual = exchange.gather(
        cells_df, num_buckets, reduce_bucket, "bucket long, numbers array<long>"
    ).collect()
    target_buckets = mix64(np.arange(50, dtype=np.uint64)) >> 34
    assert sorted(row for row in actual if row.bucket >= 0) == sorted(
        (bucket, list(range(key, 200, 50)))
        for key, bucket in enumerate(target_buckets.tolist())
    )
    assert sorted(
        number for row in actual if row.bucket < 0 for number in row.numbers
    ) == list(range(200))
