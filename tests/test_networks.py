"""Tests for audience similarity and graph algorithms, checked against brute-force results."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from chatweir.operators.audiences import detect_communities
from chatweir.operators.graphs import connected_components
from chatweir.operators.joins import join_in_tiles
from chatweir.operators.similarity import (
    SimilarityThreshold,
    estimate_similar_pairs,
    find_similar_pairs,
    find_spanning_edges,
)
from chatweir.plans.audience import approx_similar_audiences, channel_flow_rank
from chatweir.plans.sql import load_statement
from tests.support import assert_same_rows, collect_rows, run_sql, make_df


def make_members_df(spark, audiences):
    rows = [
        (channel, str(member))
        for channel, members in audiences.items()
        for member in members
    ]
    return make_df(spark, "channel_name string, member string", rows)


def brute_force_similarities(audiences):
    return [
        (
            a,
            b,
            len(audiences[a] & audiences[b]),
            len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b]),
        )
        for a, b in itertools.combinations(sorted(audiences), 2)
    ]


def assert_estimates_within_tolerance(estimated_df, exact_pairs):
    exact = {(a, b): similarity for a, b, _, similarity in exact_pairs}
    estimates = {(a, b): estimate for a, b, estimate in collect_rows(estimated_df)}
    expected_pairs = {pair for pair, similarity in exact.items() if similarity >= 0.3}
    assert (
        expected_pairs
        and len(expected_pairs - estimates.keys()) <= len(expected_pairs) / 10
    )
    assert all(
        exact[pair] >= 0.15 and abs(exact[pair] - value) <= 0.12
        for pair, value in estimates.items()
    )


@pytest.mark.parametrize(
    ("roamer_channels", "min_shared", "min_similarity"),
    [(1, 3, 0.1), (4, 1, 0.3), (12, 3, 0.2), (1000, 3, 0.1)],
)
def test_similar_pairs_match_brute_force_with_high_degree_members(
    spark, roamer_channels, min_shared, min_similarity
):
    rng = random.Random(2)
    audiences = defaultdict(set)
    for member, channel_count in enumerate(
        [70, 60, 40, 25, *[14] * 6, *[6] * 15, *[3] * 40, *[1] * 60]
    ):
        for channel in rng.sample(range(70), channel_count):
            audiences[f"c{channel}"].add(member)
    expected = [
        pair
        for pair in brute_force_similarities(audiences)
        if pair[2] >= min_shared and pair[3] >= min_similarity
    ]
    result_df = find_similar_pairs(
        make_members_df(spark, audiences),
        SimilarityThreshold(min_shared, min_similarity),
        roamer_channels,
    )
    assert_same_rows(result_df, expected)


def test_bots_in_every_channel_do_not_cause_pair_explosion(spark):
    """A naive self-join on member would produce 450 million channel pairs per bot."""
    members_df = spark.range(30_000).selectExpr(
        "string(id) AS channel_name",
        "explode(array('bot', 'other bot', string(id DIV 2))) AS member",
    )
    assert find_similar_pairs(members_df, SimilarityThreshold(3, 0.1)).count() == 15_000


def test_identical_audiences_form_one_community_without_pair_explosion(spark):
    chat_df = spark.range(30_000).selectExpr(
        "string(id) AS channel_name", "explode(array('a', 'b', 'c')) AS nickname"
    )
    assert collect_rows(
        detect_communities(chat_df).drop("channel_name").distinct()
    ) == [("0", 30_000)]


def test_channels_sharing_only_a_bot_are_not_candidate_pairs(spark):
    members_df = spark.range(30_000).selectExpr(
        "string(id) AS channel_name",
        "explode(array('bot', concat('a', id), concat('b', id))) AS member",
    )
    assert estimate_similar_pairs(members_df).isEmpty()


def test_spanning_edges_link_channels_sharing_bots_to_one_hub(spark):
    members_df = spark.range(30_000).selectExpr(
        "string(id) AS channel_name",
        "explode(array('a', 'b', 'c', string(id))) AS member",
    )
    edges_df = find_spanning_edges(members_df, SimilarityThreshold(3, 0.2)).filter(
        "channel_a != channel_b"
    )
    assert collect_rows(edges_df.groupBy("channel_b").count()) == [("0", 29_999)]


@pytest.mark.parametrize(("roamer_channels", "min_similarity"), [(1, 0.6), (8, 0.5)])
def test_spanning_edges_preserve_connected_components(
    spark, roamer_channels, min_similarity
):
    def find_components(edges):
        components = {name: frozenset([name]) for name in audiences}
        for a, b in edges:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
        return set(components.values())

    rng = random.Random(5)
    audiences = defaultdict(set)
    for member, channel_count in enumerate(
        [70, 60, 40, 25, *[14] * 10, *[6] * 15, *[1] * 30]
    ):
        for channel in rng.sample(range(70), channel_count):
            audiences[f"c{channel}"].add(member)
    expected = find_components(
        pair[:2]
        for pair in brute_force_similarities(audiences)
        if pair[2] >= 3 and pair[3] >= min_similarity
    )
    edges_df = find_spanning_edges(
        make_members_df(spark, audiences),
        SimilarityThreshold(3, min_similarity),
        roamer_channels,
    )
    assert (
        1 < len(expected) < 60 and find_components(collect_rows(edges_df)) == expected
    )


def test_tiled_join_spreads_key_skewed_on_both_sides_across_tasks(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("greatest(id, 199) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = join_in_tiles(left_df, right_df.filter("b != 250"), "key", tile_rows=20)
    assert joined_df.distinct().count() == joined_df.count() == 200 * 200 + 99
    assert (
        joined_df.groupBy(spark_partition_id().alias("task"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 16_000
    )


def test_estimates_are_accurate_for_audiences_much_larger_than_sketch_size(spark):
    audiences = {f"c{n:02d}": set(range(500 * n, 500 * n + 4000)) for n in range(16)}
    audiences |= {"inner": set(range(1300)), "tiny": {-1}, "tiny too": {-1, -2}}
    assert_estimates_within_tolerance(
        estimate_similar_pairs(make_members_df(spark, audiences)),
        brute_force_similarities(audiences),
    )


def test_approx_similar_audiences_is_within_tolerance_on_sample_data(spark, sample_dir):
    exact_pairs = collect_rows(run_sql(sample_dir, load_statement("audience_pairs")))
    assert_estimates_within_tolerance(
        approx_similar_audiences(spark, sample_dir), exact_pairs
    )


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(4).sample(range(600), 600)
    star = [(2000, leaf) for leaf in range(1000, 1300)]
    edges = [
        *itertools.pairwise(chain),
        *star,
        (3000, 3001),
        (3001, 3000),
        (4000, 4000),
        (None, 5000),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in (2000, *range(1000, 1300))
    ]
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert_same_rows(result_df, [*expected, (3000, 3000), (3001, 3000)])
