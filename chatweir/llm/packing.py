"""Pack tokenized documents into training sequences of nearly equal length.

Documents are hash-partitioned into pools of bounded size, which mixes sources and spreads out
duplicates. A task tokenizes a pool, splits documents that exceed the sequence length, and assigns the
pieces to sequences by multiway differencing (:mod:`chatweir.llm.differencing`). The text is
shuffled once; token ids are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chatweir.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from chatweir.llm.corpus import block_count, estimate_text_bytes, select_texts
from chatweir.llm.differencing import pack_windows
from chatweir.llm.tokenizing import TokenizerFile

_TASK_BYTES = 128 << 20
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    The output columns are ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    Each document is encoded as its token ids followed by ``eos_id``, and every token belongs to exactly
    one piece. ``start`` is the piece's token offset in its document and ``offset`` is its token offset
    in its sequence, which holds at most ``capacity`` contiguous tokens. ``ids`` are little-endian
    unsigned 32-bit integers. Sequence ids are deterministic but not consecutive.

    A document that fits in a sequence is not split unless its pool's fraction of avoidable padding would
    exceed ``max_padding``. In that case, the maximum piece length is halved until the limit is met.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates and rows
    with a null id. Ties between pieces of equal length are broken by id. Empty input gives empty output.
    Texts are never truncated. Other columns are ignored, regardless of their names.
    """
    texts = select_texts(docs)
    total_bytes = estimate_text_bytes(texts)
    num_pools = block_count(total_bytes, pool_bytes)
    tokenizer_cache = {}

    def pack_pool(pool: pa.Table) -> pa.Table:
        if not tokenizer_cache:
            tokenizer_cache["encode"] = tokenizer.load()
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = tokenizer_cache["encode"](pool["text"].combine_chunks())
        doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(doc_tokens - 1), eos_id
        ).astype("<u4")
        row_indices, starts, lengths, windows = split_and_pack(
            doc_tokens, capacity, max_padding
        )
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "sequence_id": windows * num_pools + pool["pool"][0].as_py(),
                "offset": _compute_window_offsets(windows, lengths),
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )

    num_partitions = min(
        num_pools,
        max(
            block_count(total_bytes, _TASK_BYTES),
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    pooled_texts = texts.withColumn(
        "pool", pmod(xxhash64("doc_id", "text"), num_pools).cast("int")
    )
    return (
        pooled_texts.repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)`` rows padded to ``capacity``.

    Sequences whose length is a power of two are not padded.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = rpad("ids", 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def split_and_pack(
    doc_tokens: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, ...]:
    """Return the document index, start, length and window of each piece, in document order."""
    min_windows = math.ceil(doc_tokens.sum() / capacity)
    max_piece_length = capacity
    while True:
        piece_counts = -(-doc_tokens // max_piece_length)
        row_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        starts = max_piece_length * concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        lengths = np.minimum(doc_tokens[row_indices] - starts, max_piece_length)
        windows = pack_windows(lengths, capacity)
        if (windows.max() + 1) * (1 - max_padding) <= min_windows:
            return row_indices, starts, lengths, windows
        max_piece_length //= 2


def _compute_window_offsets(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(windows, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = lengths_to_offsets(lengths[order])[:-1]
    return (
        offsets
        - lengths_to_offsets(np.bincount(windows, lengths).astype(np.int64))[windows]
    )
