import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatweir.llm.threshold_search import threshold_top_k, top_k_search
from tests.llm.corpora import table


def make_vectors_df(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_top_k(rows, k):
    valid_vectors = {}
    for vec_id, vector in rows:
        if (
            vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            valid_vectors[vec_id] = min(vector, valid_vectors.get(vec_id, vector))
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    for query_id, query in quantized.items():
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), n)
            for n, candidate in quantized.items()
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("block_rows", [25, 8192])
def test_search_matches_brute_force_on_edge_cases(spark, block_rows):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(60, 5)).tolist()))
    rows += [(n, [0.5] * 5) for n in range(100, 140)]
    rows += [
        (200, None),
        (201, [1.0, None]),
        (202, [math.nan]),
        (203, [-math.inf]),
        (None, [9.0] * 5),
    ]
    rows += [
        (204, []),
        (205, [0.0] * 5),
        (206, [-1e-30, 2.0]),
        (207, [1e9, 0.1, 0.0, 0.0, 0.0, 7.0]),
    ]
    rows += [(208, [2.0, 1.0]), (208, [2.0, 1.0]), (209, [3.0]), (209, [-3.0])]
    result = top_k_search(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows),
        k=5,
        block_rows=block_rows,
    )
    assert sorted(map(tuple, result.collect())) == sorted(brute_force_top_k(rows, 5))


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(
        top_k_search(
            vectors_df.filter("vec_id = 1"), vectors_df, 5, skip_own=False
        ).collect()
    ) == [
        (1, 1, 1, 65536),
        (1, 2, 2, -65536),
    ]
    assert (
        top_k_search(vectors_df, empty_df, 5).collect()
        == top_k_search(empty_df, vectors_df, 5).collect()
        == []
    )


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = make_vectors_df(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])])
    assert [
        row.score
        for row in sorted(top_k_search(vectors_df, vectors_df, 2).collect())[:2]
    ] == [2**63 - 1, -(2**63)]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 200),
    st.integers(1, 4),
    st.integers(1, 6),
    st.integers(1, 20),
    st.integers(0, 2**32),
)
def test_early_termination_preserves_top_k_and_tie_order(
    block_size, dimensions, k, max_magnitude, seed
):
    rng = np.random.default_rng(seed)
    block, queries = (
        rng.integers(-max_magnitude, max_magnitude + 1, (num_rows, dimensions)).astype(
            float
        )
        for num_rows in (block_size, 3)
    )
    query_indices, row_indices, _, _ = threshold_top_k(
        queries, block, np.argsort(block, axis=0), k
    )
    for i, query in enumerate(queries):
        assert (
            row_indices[query_indices == i].tolist()
            == np.argsort(-block @ query, kind="stable")[:k].tolist()
        )


def test_upper_bound_prunes_most_rows_when_few_dimensions_dominate():
    block = np.floor(np.random.default_rng(0).normal(size=(20_000, 3)) * 256)
    *_, num_scored = threshold_top_k(
        np.array([[200.0, -90.0, 10.0]]), block, np.argsort(block, axis=0), 5
    )
    assert num_scored < 1000
