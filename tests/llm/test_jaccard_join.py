import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatweir.llm.jaccard_join import JaccardJoin
from chatweir.llm.shingles import PrefixScheme
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= threshold


def expected_classes(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if None not in (left_id, right_id) and meets_jaccard_threshold(
            left, right, threshold
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return Counter(
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


def generate_near_duplicates(seed, count):
    """Generate texts by making small edits to earlier ones, so the similarity graph has both chains and gaps."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + n, length).split()
        for n, length in enumerate([2, 8, 30, 64, 70, 130])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.sample(
                ["One", "one", "two", "three"], rng.randint(0, 1)
            )
        texts.append(words)
    return list(zip(rng.sample(range(800), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(5, 0.8, class_limits=(3, 12), block_bytes=8000, tile_rows=4),
    ],
    ids=["single tokens", "combinations in small blocks and tiles"],
)
def test_similarity_classes_match_brute_force(spark, join):
    rows = generate_near_duplicates(1, 150) + make_edge_case_documents()
    expected = expected_classes(rows, join.shingle_words, Fraction(str(join.threshold)))
    assert (
        Counter(map(tuple, join.classes(make_documents_df(spark, rows)).collect()))
        == expected
    )


def test_links_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(2, 90)
    min_doc_ids = {
        shingles(text, 3): doc_id for doc_id, text in sorted(rows, reverse=True) if text
    }
    pairs_df, duplicates_df = JaccardJoin(
        3, 0.7, class_limits=(4, 10), tile_rows=5
    ).links(make_documents_df(spark, rows))
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (
            *sorted((min_doc_ids[left], min_doc_ids[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_doc_ids, 2)
        if meets_jaccard_threshold(left, right, Fraction(7, 10))
    )
    members = {
        (doc_id, min_doc_ids[shingles(text, 3)]) for doc_id, text in rows if text
    }
    assert set(map(tuple, duplicates_df.collect())) == {
        (a, b) for a, b in members if a != b
    }


def test_keep_one_per_class_uses_inclusive_threshold(spark):
    words = generate_text(5, 10).split()
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:9])),
        (1, " ".join(words[:8])),
        (4, "É a"),
        (5, "é A"),
    ]
    docs = make_documents_df(spark, rows + make_edge_case_documents())
    deduplicated_df = JaccardJoin(1, 0.9).keep_one_per_class(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 2, 4, 5, 901, 902, 903, 904, 905, 906, 907, 907, None, None, -5]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_large_duplicate_groups_avoid_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(self, pairs, *args, **kwargs):
        candidate_counts.append(pairs.count())
        return original_verify(self, pairs, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    near_text = generate_text(1, 80)
    exact_text = generate_text(2, 100)
    common_text = generate_text(3, 30)
    rows = [(n, f"{near_text} {n}") for n in range(3000)] + [
        (n, exact_text) for n in range(3000, 6000)
    ]
    # Document 6000 has no unique shingles and shares all the near-duplicate group's buckets without matching it.
    rows += [(6000, f"{near_text} {common_text}")] + [
        (n, f"{generate_text(n, 30)} {near_text[-40:]} {common_text}")
        for n in range(7000, 11_000)
    ]
    classes_df = (
        JaccardJoin(class_limits=(32,))
        .classes(make_documents_df(spark, rows))
        .filter("doc_id < 7000")
    )
    assert dict(classes_df.groupBy("component_id").count().collect()) == {
        0: 3000,
        3000: 3000,
        6000: 1,
    }
    assert sum(candidate_counts) == 2999


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).collect() == []


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 150),
    st.sampled_from(["3/10", "1/2", "4/5", "9/10", "1"]),
    st.randoms(use_true_random=True),
)
def test_sets_at_threshold_share_signature_within_difference_bounds(
    num_shared, threshold, rng
):
    scheme = PrefixScheme(Fraction(threshold), (3, 6))
    num_differing = int(num_shared / scheme.threshold) - num_shared
    tokens = [rng.getrandbits(64) for _ in range(num_shared + num_differing)]
    min_count = rng.randint(2, 8)
    counts = {token: rng.randint(min_count, 9) for token in tokens}
    split_index = num_shared + rng.randint(0, num_differing)

    def compute_signatures(unshared_tokens):
        members = sorted(tokens[:num_shared] + unshared_tokens)
        signatures, min_missing = scheme.sign(
            np.array(members, np.uint64), np.array([counts[token] for token in members])
        )
        return set(signatures[min_missing <= len(unshared_tokens)].tolist())

    assert compute_signatures(tokens[num_shared:split_index]) & compute_signatures(
        tokens[split_index:]
    )


def test_signature_count_stays_linear_for_frequent_tokens():
    tokens = np.unique(
        np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    )
    scheme = PrefixScheme(Fraction(9, 10), (32, 4096))
    num_singles, num_pairs, num_triples = (
        len(scheme.sign(tokens, np.full(20_000, count))[0]) for count in (2, 100, 5000)
    )
    assert num_singles == 2001 < num_pairs < num_triples < 8 * num_singles
