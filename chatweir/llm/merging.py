"""Vectorized byte pair merging for batches of pieces, using padded matrices."""

import heapq
from collections.abc import Iterator

import numpy as np

from chatweir.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges

# Maximum piece length per bucket. Each bucket is one matrix, and the cost per row is quadratic in its width.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 1024)


class PairTable:
    """Open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        pairs = [
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        keys, merged_ids = np.array(pairs, np.int64).reshape(-1, 2).T
        self.bits = (3 * len(pairs) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, self.none, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self.keys[slots] < 0
            self.keys[slots[is_free]] = keys[is_free]
            is_inserted = self.keys[slots] == keys
            self.merged[slots[is_inserted]] = merged_ids[is_inserted]
            keys = keys[~is_inserted]
            merged_ids = merged_ids[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self.keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, or the sentinel ``none``, which exceeds all ranks and doubles as padding."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        stored_keys = self.keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self.merged[slots].reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        """Return the table as a dict for single-pair lookups."""
        is_occupied = self.keys >= 0
        return {
            divmod(key, 1 << 32): rank
            for key, rank in zip(
                self.keys[is_occupied].tolist(), self.merged[is_occupied].tolist()
            )
        }

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * GOLDEN_GAMMA >> (64 - self.bits)).view(
            np.int64
        )


def merge_pieces(
    ids: np.ndarray, offsets: np.ndarray, table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to each piece until none apply; return ids and offsets. Pieces must be non-empty."""
    lengths = np.diff(offsets)
    merged_ids = np.full(len(ids), table.none, np.int32)
    buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
    for bucket, width in enumerate(BUCKET_WIDTHS):
        starts = offsets[:-1][buckets == bucket]
        sizes = lengths[buckets == bucket]
        matrix = np.full((len(starts), width + 2), table.none, np.int32)
        matrix[:, 1:-1][np.arange(width) < sizes[:, None]] = ids[
            concat_ranges(starts, sizes)
        ]
        for rows, finished in _merge_rows(matrix, table):
            is_token = finished != table.none
            merged_ids[concat_ranges(starts[rows], is_token.sum(axis=1))] = finished[
                is_token
            ]

    oversized = np.flatnonzero(buckets == len(BUCKET_WIDTHS))
    pair_ranks = table.as_dict() if len(oversized) else {}
    for start, end in zip(offsets[oversized], offsets[oversized + 1]):
        merged_ids[start:end] = _merge_by_heap(
            ids[start:end].tolist(), pair_ranks, table.none
        )
    is_token = merged_ids != table.none
    return merged_ids[is_token], lengths_to_offsets(is_token)[offsets]


def _merge_rows(
    matrix: np.ndarray, table: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and token ids of rows as they finish merging. Rows are padded at both ends.

    Each pass merges the leftmost lowest-rank pair in every row. The matrix is then compacted by dropping
    the merged position and the finished rows, and only the two new pairs per row are looked up.
    """
    rows = np.arange(len(matrix))
    ranks = table.lookup(matrix[:, :-1], matrix[:, 1:])
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), merge_pos]
        is_active = min_ranks != table.none
        yield rows[~is_active], matrix[~is_active]

        keep_mask = is_active[:, None] & (
            np.arange(matrix.shape[1]) != merge_pos[:, None]
        )
        rows = rows[is_active]
        merge_pos = merge_pos[is_active]
        min_ranks = min_ranks[is_active]
        width = matrix.shape[1] - 1
        matrix = matrix[keep_mask].reshape(len(rows), width)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 1)
        row_idx = np.arange(len(rows))
        matrix[row_idx, merge_pos] = min_ranks
        ranks[row_idx, merge_pos - 1] = table.lookup(
            matrix[row_idx, merge_pos - 1], min_ranks
        )
        ranks[row_idx, merge_pos] = table.lookup(
            min_ranks, matrix[row_idx, merge_pos + 1]
        )


def _merge_by_heap(
    ids: list[int], pair_ranks: dict[tuple[int, int], int], pad_id: int
) -> list[int]:
    """Merge one long piece using a heap to avoid quadratic cost. Vacated positions are set to ``pad_id``."""
    ids = [*ids, pad_id]
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids) + 1))
    heap = sorted(
        (pair_ranks[pair], pos)
        for pos, pair in enumerate(zip(ids, ids[1:]))
        if pair in pair_ranks
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if pair_ranks.get((ids[pos], ids[next_pos[pos]])) != rank:
            continue
        ids[pos], ids[next_pos[pos]] = rank, pad_id
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if (ids[left], ids[right]) in pair_ranks:
                heapq.heappush(heap, (pair_ranks[ids[left], ids[right]], left))
    return ids[:-1]
