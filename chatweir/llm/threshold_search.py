"""Exact top-k search by inner product, using Fagin's threshold algorithm.

The corpus is partitioned into blocks. Each block is indexed by one list per dimension, with its rows
sorted by that component. A query scans each list from its highest-scoring end and computes the full
score of every row it encounters. The values at the current depth give an upper bound on the score of
any unseen row, and the query stops once that bound is below its k-th best score. The per-block
results are then merged.

The algorithm terminates early when a few dimensions dominate the score. With many equally weighted
dimensions it reads nearly every row and costs about as much as a full scan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chatweir.llm.arrays import is_run_start
from chatweir.llm.corpus import block_count
from chatweir.operators.ordering import first_per_group, top_per_group
from chatweir.session import materialize_with_aggregates

BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    scale: float = 256,
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` rows of ``corpus`` per query.

    Both inputs need ``vec_id`` and ``embedding``. Each component ``x`` is quantized to ``floor(scale * x)``,
    so scores are exact, except that they are clamped to the range of a long. Ties go to the smaller id.
    ``skip_own`` excludes a query's own id. If fewer than ``k`` rows remain, all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
    Other columns are ignored, regardless of name. If either input is empty, the result is empty.
    Each task holds about ``block_rows`` rows of each input, even if many vectors are identical.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, query_count), (corpus, corpus_count) = (
        _materialize_valid_vectors(df, scale) for df in (queries, corpus)
    )
    n_bands = block_count(query_count, block_rows)
    n_blocks = block_count(corpus_count, block_rows)

    def search(query_band: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(query_band, block, k, scale, skip_own)

    by_band = queries.select(
        "*",
        _assign_block_id(n_bands).alias("band"),
        _explode_block_ids(n_blocks).alias("block"),
    )
    by_block = corpus.select(
        "*",
        _explode_block_ids(n_bands).alias("band"),
        _assign_block_id(n_blocks).alias("block"),
    )
    tiles = by_band.groupBy("band", "block").cogroup(by_block.groupBy("band", "block"))
    candidates = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def threshold_top_k(
    queries: np.ndarray, vectors: np.ndarray, sorted_indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the query indices, row indices and scores of each query's top ``k``, and the number of rows scored.

    ``sorted_indices`` holds the row indices of ``vectors`` in ascending order of each dimension. All queries
    advance together in growing strides, so each step scores its new rows with a single matrix product.
    """
    top_k = np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, vectors.dtype)
    active = np.arange(len(queries))
    seen = np.zeros(len(vectors), bool)
    depth = 0
    dimensions = np.arange(vectors.shape[1])
    while len(active) and not seen.all():
        weights = queries[active]
        next_depth = min(2 * depth + k, len(vectors))
        highest = sorted_indices[::-1][depth:next_depth]
        lowest = sorted_indices[depth:next_depth]
        is_candidate = np.zeros_like(seen)
        is_candidate[highest[:, (weights >= 0).any(axis=0)]] = True
        is_candidate[lowest[:, (weights < 0).any(axis=0)]] = True
        new_rows = np.flatnonzero(is_candidate & ~seen)
        seen, depth = seen | is_candidate, next_depth
        if len(new_rows):
            top_k = _merge_top_k(
                top_k, active, new_rows, weights @ vectors[new_rows].T, k
            )

        frontier = vectors[highest[-1], dimensions], vectors[lowest[-1], dimensions]
        upper_bound = np.maximum(weights * frontier[0], weights * frontier[1]).sum(
            axis=1
        )
        # An unseen row that ties the k-th score could still win the tie-break on id.
        active = active[
            upper_bound >= top_k[2][np.searchsorted(top_k[0], active, "right") - 1]
        ]
    return *top_k, int(seen.sum())


def _merge_top_k(
    top_k: tuple, active: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    """Merge new ``scores`` into each query's top ``k``, ordered by query, descending score and row."""
    kth = max(len(rows) - k, 0)
    query_idx, row_idx = np.nonzero(
        scores >= np.partition(scores, kth, axis=1)[:, kth, None]
    )
    queries, rows, scores = map(
        np.concatenate,
        zip(top_k, (active[query_idx], rows[row_idx], scores[query_idx, row_idx])),
    )
    order = np.lexsort((rows, -scores, queries))
    positions = np.arange(len(order))
    selected = order[
        positions - np.maximum.accumulate(positions * is_run_start(queries[order])) < k
    ]
    return queries[selected], rows[selected], scores[selected]


def _search_tile(
    query_band: pa.Table, block: pa.Table, k: int, scale: float, skip_own: bool
) -> pa.Table:
    block = block.sort_by("vec_id")
    matrix = _to_fixed_point(
        pa.concat_arrays(
            [table["embedding"].combine_chunks() for table in (query_band, block)]
        ),
        scale,
    )
    queries = matrix[: len(query_band)]
    vectors = matrix[len(query_band) :]
    query_ids = query_band["vec_id"].to_numpy()
    vec_ids = block["vec_id"].to_numpy()
    sorted_indices = np.argsort(vectors, axis=0)
    hits = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query, row, score, _ = threshold_top_k(
            queries[start : start + _QUERY_BATCH_SIZE],
            vectors,
            sorted_indices,
            k + skip_own,
        )
        hits.append(
            [
                query_ids[start + query],
                vec_ids[row],
                score.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
            ]
        )
    hits = np.hstack(hits)
    return pa.table(
        list(hits[:, hits[0] != hits[1]] if skip_own else hits),
        ["query_id", "vec_id", "score"],
    )


def _to_fixed_point(embeddings: pa.ListArray, scale: float) -> np.ndarray:
    """Quantize vectors to integers, stored as doubles if all inner products stay exact, else as Python ints."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(
        scale * embeddings.flatten().to_numpy()
    )
    fits_float64 = int(np.abs(matrix).max(initial=0)) ** 2 * matrix.shape[1] < 2**53
    return matrix if fits_float64 else np.frompyfunc(int, 1, 1)(matrix)


def _materialize_valid_vectors(df: DataFrame, scale: float) -> tuple[DataFrame, int]:
    df = df.select(col("vec_id").cast("bigint"), col("embedding").cast("array<double>"))
    is_finite = forall(
        "embedding", lambda component: F.abs(component * scale) < float("inf")
    )
    deduplicated = first_per_group(
        df.filter(col("vec_id").isNotNull() & is_finite), ["vec_id"], ["embedding"]
    )
    return materialize_with_aggregates(deduplicated, count("*"))


def _assign_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), n_blocks).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
