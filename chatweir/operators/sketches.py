"""Approximate distinct counts and quantiles from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_subtract,
    unix_millis,
    when,
    xxhash64,
)

from chatweir.functions.times import local_date, explode_week_end_dates
from chatweir.operators.chatters import filter_chatter_messages

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def build_chatter_sketches(chat: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of chatters per channel and local date."""
    # Hash nicknames first, because the sketch would otherwise skip empty strings.
    sketch = hll_sketch_agg(xxhash64("nickname"), _REGISTER_BITS)
    return (
        filter_chatter_messages(chat)
        .groupBy("channel_name", local_date("ts").alias("local_date"))
        .agg(count("*").alias("message_count"), sketch.alias("sketch"))
    )


def estimate_unique_chatters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct chatters for each day and its trailing week, using only the daily sketches."""
    is_last_day = col("local_date") == col("week_end")
    return (
        sketches.withColumn("week_end", explode_week_end_dates(col("local_date")))
        .groupBy("channel_name", "week_end")
        .agg(
            F.max(when(is_last_day, col("message_count"))).alias("message_count"),
            F.max(when(is_last_day, hll_sketch_estimate("sketch"))).alias(
                "day_chatters"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_chatters"),
        )
        .dropna(subset="message_count")
        .withColumnRenamed("week_end", "local_date")
    )


def estimate_lag_quantiles(items: DataFrame) -> DataFrame:
    """Estimate quantiles of ingestion lag (milliseconds from send to receipt) per collector."""
    overflow_bound = when(col("sent_ms") < 0, 2**63 - 1).otherwise(-(2**63))
    lag = coalesce(try_subtract(unix_millis("received_at"), "sent_ms"), overflow_bound)
    quantiles = percentile_approx(lag, list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        items.dropna(subset="sent_ms")
        .groupBy("shard")
        .agg(
            count("*").alias("message_count"),
            quantiles.alias("lags"),
            F.max(lag).alias("max_lag_ms"),
        )
        .withColumns(
            {name: col("lags")[index] for index, name in enumerate(_QUANTILES)}
        )
        .select("shard", "message_count", *_QUANTILES, "max_lag_ms")
    )
