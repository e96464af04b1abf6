"""Multiway number partitioning using the Karmarkar-Karp largest differencing method."""

import heapq
import math
from bisect import insort

import numpy as np

# Each subset is packed into one integer: its sum in the high bits, a representative item index in the low bits.
_ITEM_BITS = 32
_ITEM = (1 << _ITEM_BITS) - 1


def partition(sizes: np.ndarray, num_subsets: int) -> np.ndarray:
    """Split positive ``sizes`` into ``num_subsets`` with near-equal sums; return each item's 0-based subset.

    Each item starts as its own partition, with all other subsets empty. The two partitions with the
    largest spread between their largest and smallest subset sums are merged until one remains. A merge
    pairs the largest subset of one with the smallest of the other, and so on, so the differences cancel.
    """
    parents = list(range(len(sizes)))
    heap = sorted(
        (-size, item, [size << _ITEM_BITS | item])
        for item, size in enumerate(sizes.tolist())
    )
    while len(heap) > 1:
        (_, partition_id, subsets), (_, _, other_subsets) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        # Only non-empty subsets are stored, in ascending order. The largest pair with empty ones and are unchanged.
        num_merges = max(len(subsets) + len(other_subsets) - num_subsets, 0)
        for i, subset in enumerate(reversed(subsets[:num_merges])):
            parents[subset & _ITEM] = other_subsets[i] & _ITEM
            other_subsets[i] += subset & ~_ITEM
        del subsets[:num_merges]
        for subset in other_subsets:
            insort(subsets, subset)
        min_sum = subsets[0] >> _ITEM_BITS if len(subsets) == num_subsets else 0
        heapq.heappush(
            heap, (min_sum - (subsets[-1] >> _ITEM_BITS), partition_id, subsets)
        )

    roots = np.array(parents, np.intp)
    while not np.array_equal(roots, roots[roots]):
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]


def pack_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack ``sizes`` into windows and return each item's window index. No size may exceed ``capacity``.

    The window count starts at its lower bound. If any window overflows, partitioning is retried with
    enough extra windows to hold the overflow. The minimum increment grows with each failed attempt.
    """
    num_windows = max(
        math.ceil(sizes.sum() / capacity), np.count_nonzero(2 * sizes > capacity)
    )
    min_increment = 1.0
    while True:
        window_ids = partition(sizes, num_windows)
        overflow = np.maximum(np.bincount(window_ids, sizes) - capacity, 0).sum()
        if not overflow:
            return window_ids
        num_windows += max(math.ceil(overflow / capacity), int(min_increment))
        min_increment *= 1.25
