"""Gap-based sessionization: group events into spans in which consecutive events are at most a gap apart.

A span is ``(first_at, last_at, event_count)`` plus its grouping keys. Merging spans is associative
and commutative, so the same two steps work for batch jobs and for streams with late events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from chatweir.functions.times import add_seconds, window_index


def build_partial_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events into one span per key and tumbling window of ``gap_seconds``.

    Events in the same window always belong to the same span. Even a hot key yields at most one row
    per window, so the sort in :func:`merge_spans` is bounded by the time range, not by event volume.
    """
    return (
        events.groupBy(*keys, window_index(time_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            count("*").alias("event_count"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap_seconds`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", col("first_at") > add_seconds(max_previous_end, gap_seconds)
        )
        .withColumn("_span", count_if("_opens").over(window_spec))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_span")
    )
