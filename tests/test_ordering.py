"""Tests for skew-resistant operators, run on many small partitions and checked against plain Python."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from chatweir.operators.joins import join_lookup, join_skewed, with_group_totals
from chatweir.operators.ordering import (
    number_rows,
    top_per_group,
    with_previous,
    with_running_total,
)
from chatweir.operators.spans import merge_spans, build_partial_spans
from tests.support import (
    assert_same_rows,
    after_noon,
    get_query_plan,
    settings,
    make_df,
)

ROWS = sorted(
    (random.Random(n).choice("aaaabcd"), n, random.Random(-n).randrange(50))
    for n in range(300)
)


@pytest.fixture
def rows(spark):
    """Yield a randomly ordered DataFrame with a skewed key, with AQE partition coalescing disabled."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield make_df(
            spark,
            "key string, step bigint, value bigint",
            random.Random(0).sample(ROWS, len(ROWS)),
        )


def groups():
    return [list(group) for _, group in itertools.groupby(ROWS, key=lambda row: row[0])]


def test_rows_are_numbered_across_partitions(rows):
    numbered_df = number_rows(rows, ["key", "step"], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(ROWS, 1)]
    )


def test_previous_row_is_found_across_blocks(rows):
    result_df = with_previous(rows, "key", ["step"], ["value"], block_rows=7).select(
        "step", "previous.value"
    )
    expected = [
        (row[1], group[index - 1][2] if index else None)
        for group in groups()
        for index, row in enumerate(group)
    ]
    assert_same_rows(result_df, expected)


def test_running_total_carries_across_blocks(rows):
    result_df = with_running_total(
        rows, "key", "step", floor(col("step") / 11), {"value": F.sum}
    )
    expected = [
        (*row[:2], total)
        for group in groups()
        for row, total in zip(group, itertools.accumulate(row[2] for row in group))
    ]
    assert_same_rows(result_df, expected)


def test_group_totals_are_added_without_duplicating_rows(rows):
    result_df = with_group_totals(rows, ["key"], [F.sum("value")], salt_by="step")
    assert_same_rows(
        result_df,
        [
            (*row, sum(other[2] for other in group))
            for group in groups()
            for row in group
        ],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_per_group(rows, ["key"], ["step"], 3)
    )


def test_gap_equal_to_threshold_does_not_split_span(spark):
    events_df = make_df(
        spark,
        "key string, ts timestamp",
        [("a", after_noon(s)) for s in (0, 0, 10, 20, 30.001, 31, 50)],
    )
    assert_same_rows(
        merge_spans(build_partial_spans(events_df, ["key"], "ts", 10), ["key"], 10),
        [
            ("a", after_noon(0), after_noon(20), 4),
            ("a", after_noon(30.001), after_noon(31), 2),
            ("a", after_noon(50), after_noon(50), 1),
        ],
    )


@pytest.mark.parametrize(
    ("threshold", "join"), [("1k", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, rows, threshold, join
):
    lookup_df = make_df(
        spark, "key string, word string", [("a", "hot"), ("z", "unused")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_lookup(rows, lookup_df, ["key"], "left", salt_by="step")
        assert join in get_query_plan(joined_df)
        assert_same_rows(
            joined_df, [(*row, "hot" if row[0] == "a" else None) for row in ROWS]
        )


def test_hot_key_is_split_when_the_lookup_is_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        facts_df = spark.range(60_000).withColumn(
            "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 999)
        )
        joined_df = join_skewed(facts_df, facts_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df)
