"""Fuzzy matching of mistyped channel names within edit distance 2, using blocking to avoid a cross join.

Each known name is split into eight segments. Two edits affect at most two segments, so a matching
name still has the prefix before those two, the suffix after them, and the text between them,
shifted by at most two characters. These three parts form a blocking key for the join. The number
of keys per name is independent of its length, and there are no false negatives.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    lower,
    substring,
    xxhash64,
)

from chatweir.operators.ordering import top_per_group
from chatweir.session import materialize

MAX_EDIT_DISTANCE = 2
_SEGMENT_COUNT = 8


def suggest_names(requests: DataFrame, chat: DataFrame, limit: int = 3) -> DataFrame:
    """Return the closest known names for each unknown requested name, with busier channels winning ties.

    A name with no match gets a single row with ``place`` 0.
    """
    named_chat = chat.filter(col("channel_name").isNotNull())
    known_names = materialize(
        named_chat.groupBy(col("channel_name").alias("suggested_name")).count()
    )
    requested_names = requests.select(col("channel_name").alias("asked_name")).filter(
        col("asked_name") != ""
    )
    unknown_names = requested_names.distinct().join(
        known_names, col("asked_name") == col("suggested_name"), "left_anti"
    )

    order_by = ["edit_distance", desc("count"), "suggested_name"]
    top_matches = top_per_group(
        _find_fuzzy_matches(unknown_names, known_names), ["asked_name"], order_by, limit
    )
    suggestions = unknown_names.join(top_matches, "asked_name", "left").fillna(
        0, "place"
    )
    return suggestions.select("asked_name", "place", "suggested_name", "edit_distance")


def _find_fuzzy_matches(unknown_names: DataFrame, known_names: DataFrame) -> DataFrame:
    delta_range = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    length_deltas = [
        (a, b)
        for a in delta_range
        for b in delta_range
        if abs(a) + abs(b) <= MAX_EDIT_DISTANCE
    ]
    known_keys = _with_blocking_keys(known_names, "suggested_name", [(0, 0)])
    # Force a sort-merge join: Spark's size estimates ignore the exploded keys, so neither side is safe to broadcast.
    candidates = _with_blocking_keys(unknown_names, "asked_name", length_deltas).join(
        known_keys.hint("merge"), "key"
    )
    distance = levenshtein(
        lower("asked_name"), lower("suggested_name"), MAX_EDIT_DISTANCE
    )
    return (
        candidates.drop("key")
        .distinct()
        .withColumn("edit_distance", distance)
        .filter("edit_distance >= 0")
    )


def _with_blocking_keys(
    names: DataFrame, name_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Explode each name into one blocking key per combination of two edited segments and their length deltas."""
    text = col("_text")
    first_edited = col("_spoiled")[0]
    second_edited = col("_spoiled")[1]
    first_delta = col("_growth")[0]
    total_delta = col("_growth")[0] + col("_growth")[1]
    original_length = length(text) - total_delta

    def slice_segments(
        start_segment: Column, end_segment: Column, offset: Column
    ) -> Column:
        start, end = (
            floor(original_length * segment / _SEGMENT_COUNT)
            for segment in (start_segment, end_segment)
        )
        return substring(text, start + offset + 1, end - start)

    prefix = slice_segments(lit(0), first_edited, lit(0))
    middle = slice_segments(first_edited + 1, second_edited, first_delta)
    suffix = slice_segments(second_edited + 1, lit(_SEGMENT_COUNT), total_delta)
    return (
        names.withColumn("_text", lower(name_col))
        .withColumn(
            "_spoiled",
            explode(
                lit([list(pair) for pair in combinations(range(_SEGMENT_COUNT), 2)])
            ),
        )
        .withColumn("_growth", explode(lit([list(pair) for pair in length_deltas])))
        .select(
            *names.columns,
            xxhash64(original_length, prefix, middle, suffix).alias("key")
        )
    )
