"""Sequential greedy shard assignment, which runs inside a task over a histogram of weights."""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa

# An assignment maps ``rank_count`` ranks, ``stride`` apart, to a shard that already holds ``filled`` channels.
ASSIGNMENT_SCHEMA = (
    "first_rank bigint, stride bigint, rank_count int, shard int, filled bigint"
)
_ASSIGNMENT_ARROW_SCHEMA = pa.schema(
    {
        "first_rank": pa.int64(),
        "stride": pa.int64(),
        "rank_count": pa.int32(),
        "shard": pa.int32(),
        "filled": pa.int64(),
    }
)
# Larger assignments are split so that a huge group of equal-weight channels can be spread across tasks.
_RANKS_PER_ASSIGNMENT = 10_000
_ASSIGNMENTS_PER_BATCH = 10_000


def deal_ties(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield shard assignments for equal-weight groups ``(pool, tie, weight, size)``, sorted by first rank ``tie``."""
    assignments = _assign_pools_to_shards(batches, shards)
    while chunk := list(islice(assignments, _ASSIGNMENTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ASSIGNMENT_ARROW_SCHEMA)


def _assign_pools_to_shards(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[dict]:
    current_pool, heap, shard_sizes = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["pool"] != current_pool or not heap:
                current_pool = row["pool"]
                heap = list(range(shards))
                shard_sizes = [0] * shards
            yield from _assign_to_least_loaded_shards(
                row["tie"], row["weight"], row["size"], heap, shard_sizes
            )


def _assign_to_least_loaded_shards(
    tie: int, weight: int, size: int, heap: list[int], shard_sizes: list[int]
) -> Iterator[dict]:
    """Assign ``size`` equal-weight channels to the least-loaded shards, updating ``heap`` and ``shard_sizes``.

    Heap keys are ``load * shards + shard``, which orders by load and then by shard index. Shards
    within one ``weight`` of the minimum load receive channels round-robin until they catch up with
    the next shard. Only shards that receive a channel are updated.
    """
    rank = tie
    end_rank = tie + size
    key_step = weight * len(shard_sizes)
    while rank < end_rank:
        shard_keys = [heappop(heap)]
        while (
            heap
            and len(shard_keys) < end_rank - rank
            and heap[0] < shard_keys[0] + key_step
        ):
            shard_keys.append(heappop(heap))
        num_rounds = _RANKS_PER_ASSIGNMENT
        if key_step > 0 and heap:
            num_rounds = min(num_rounds, max(1, (heap[0] - shard_keys[0]) // key_step))
        channel_count = min(end_rank - rank, num_rounds * len(shard_keys))
        for offset, key in enumerate(shard_keys):
            shard = key % len(shard_sizes)
            rank_count = len(range(offset, channel_count, len(shard_keys)))
            yield {
                "first_rank": rank + offset,
                "stride": len(shard_keys),
                "rank_count": rank_count,
                "shard": shard,
                "filled": shard_sizes[shard],
            }
            shard_sizes[shard] += rank_count
            heappush(heap, key + rank_count * key_step)
        rank += channel_count
