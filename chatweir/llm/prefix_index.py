"""Compute prefix-filter signatures for each document, ordering its shingles by corpus frequency.

A corpus has about as many distinct shingles as words, so shingles are not shuffled as individual rows.
Documents are hash-partitioned into blocks and shingles into shards, both of bounded size. Each block
sends one packed row of partial counts to each shard, which returns the global counts in the same
order. A shingle that occurs in every document therefore costs its shard only one entry per block.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from chatweir.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_byte_buffer,
    lengths_to_offsets,
    is_run_start,
)
from chatweir.llm.corpus import block_count, estimate_text_bytes, text_hash
from chatweir.llm.shingles import PrefixScheme, build_shingle_sets

_BLOCKS_PER_SHARD = 4

_SIGNATURE_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, fingerprint binary, "
    "signatures array<struct<signature: bigint, lacking: bigint>>, text string"
)


def compute_signatures(
    texts: DataFrame, shingle_size: int, scheme: PrefixScheme, block_bytes: int
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash``, shingle set ``size`` and ``signatures`` of each row.

    Rows with a signature also include their ``text`` and a 128-bit ``fingerprint`` of their shingle set.
    The rest, usually the majority, have a null id or too many unique shingles to match another row.
    """
    num_blocks = max(
        block_count(estimate_text_bytes(texts), block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_shards = block_count(num_blocks, _BLOCKS_PER_SHARD)

    def count_block_shingles(docs: pa.Table) -> pa.Table:
        tokens, _ = build_shingle_sets(docs["text"].combine_chunks(), shingle_size)
        slots, counts = np.unique(
            _get_counter_slots(tokens, num_shards), return_counts=True
        )
        starts = np.flatnonzero(is_run_start(slots >> 32))
        offsets = np.append(starts, len(slots))
        return pa.table(
            {
                "block": np.full(len(starts), docs["block"][0].as_py()),
                "shard": slots[starts] >> 32,
                "slots": to_binary_array(slots.astype("<u4"), offsets),
                "counts": to_binary_array(_clip_to_16_bits(counts), offsets),
            }
        )

    def compute_block_signatures(docs: pa.Table, shard_counts: pa.Table) -> pa.Table:
        tokens, offsets = build_shingle_sets(
            docs["text"].combine_chunks(), shingle_size
        )
        _, slot_indices = np.unique(
            _get_counter_slots(tokens, num_shards), return_inverse=True
        )
        counts, _ = to_byte_buffer(
            shard_counts.sort_by("shard")["counts"].combine_chunks()
        )
        return _signed(docs, tokens, counts.view("<u2")[slot_indices], offsets, scheme)

    texts_with_block = texts.select("*", text_hash()).withColumn(
        "block", pmod(xxhash64("doc_id", "text_hash"), num_blocks)
    )
    by_block = texts_with_block.groupBy("block")
    partial_counts = by_block.applyInArrow(
        count_block_shingles, "block bigint, shard bigint, slots binary, counts binary"
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        _sum_shard_counts, "block bigint, shard bigint, counts binary"
    )
    return by_block.cogroup(global_counts.groupBy("block")).applyInArrow(
        compute_block_signatures, _SIGNATURE_SCHEMA
    )


def _get_counter_slots(tokens: np.ndarray, shards: int) -> np.ndarray:
    """Map tokens to counter slots, with the shard in the high bits and the index in the low 32 bits.

    Slot collisions can only overestimate a token's frequency.
    """
    return (tokens % np.uint64(shards << 32)).view(np.int64)


def _clip_to_16_bits(counts: np.ndarray) -> np.ndarray:
    """Clip ``counts`` to 16 bits. Tokens with saturated counts rank last, with ties broken by hash."""
    return np.minimum(counts, 0xFFFF).astype("<u2")


def _sum_shard_counts(tallies: pa.Table) -> pa.Table:
    """Replace each block's partial counts with the totals across all blocks."""
    slots, offsets = to_byte_buffer(tallies["slots"].combine_chunks())
    counts, _ = to_byte_buffer(tallies["counts"].combine_chunks())
    order = np.argsort(slots.view("<u4"))
    starts = np.flatnonzero(is_run_start(slots.view("<u4")[order]))
    sums = _clip_to_16_bits(
        np.add.reduceat(counts.view("<u2")[order], starts, dtype=np.int64)
    )
    totals = np.empty(len(order), "<u2")
    totals[order] = np.repeat(sums, np.diff(starts, append=len(order)))
    return tallies.select(["block", "shard"]).append_column(
        "counts", to_binary_array(totals, offsets // 4)
    )


def _signed(
    docs: pa.Table,
    tokens: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    scheme: PrefixScheme,
) -> pa.Table:
    sizes = np.diff(offsets)
    singleton_counts = np.diff(lengths_to_offsets(counts == 1)[offsets])
    is_candidate = (
        (sizes > 0)
        & (singleton_counts <= scheme.spare(sizes))
        & docs["doc_id"].is_valid().to_numpy()
    )

    fingerprints = [None] * len(sizes)
    lengths = np.zeros_like(sizes)
    prefixes = [np.empty((2, 0), np.uint64)]
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        fingerprints[row] = xxhash.xxh3_128_digest(
            tokens[doc_slice].astype("<u8").tobytes()
        )
        prefixes.append(scheme.sign(tokens[doc_slice], counts[doc_slice]))
        lengths[row] = len(prefixes[-1][0])
    signatures = pa.StructArray.from_arrays(
        list(np.hstack(prefixes).astype(np.int64)), ["signature", "lacking"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "signatures": to_list_array(signatures, lengths_to_offsets(lengths)),
            "text": docs["text"].take(
                pa.array(np.arange(len(sizes)), mask=~is_candidate)
            ),
        }
    )
