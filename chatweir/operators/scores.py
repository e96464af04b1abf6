"""Score each channel's chat activity from 0 to 100.

The score is a weighted mean of five components, each from 0 to 1:

* ``reach``: distinct chatters per active day.
* ``activity``: active minutes per chatter per day on which they wrote.
* ``loyalty``: the share of chatters who wrote on more than one day.
* ``support``: the share of chatters who donated.
* ``engagement``: daily chatters per concurrent viewer; omitted if the channel was never listed.

Components count users and minutes rather than messages, so spam does not raise the score. They are
normalized against fixed reference values rather than other channels, so scores are comparable across runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
)

from chatweir.functions.senders import is_chatter, is_donation
from chatweir.functions.times import MINUTE, local_date, window_index
from chatweir.operators.listings import deduplicate_listings

# Each component's weight and midpoint (the metric value at which the component equals 0.5).
SCORE_COMPONENTS = {
    "reach": (0.30, 50.0),
    "activity": (0.20, 3.0),
    "loyalty": (0.20, 0.4),
    "support": (0.10, 0.1),
    "engagement": (0.20, 0.2),
}
# Smoothing prior: inactive users added to ratio denominators so that small samples cannot max them out.
_PRIOR_CHATTER_COUNT = 10


def compute_channel_scores(chat: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each named channel's ``score``, along with its components and underlying counts."""
    viewer_stats = (
        deduplicate_listings(listings)
        .groupBy("channel_name", "round_at")
        .agg(F.sum("viewer_count").alias("viewers"))
        .filter(col("viewers") >= 0)
        .groupBy("channel_name")
        .agg(avg("viewers").alias("mean_viewers"))
    )

    def smoothed_ratio(numerator: Column, denominator_col: str) -> Column:
        return numerator / (col(denominator_col) + _PRIOR_CHATTER_COUNT)

    daily_chatters = col("visits") / greatest("active_days", lit(1))
    metrics = {
        "reach": daily_chatters,
        "activity": smoothed_ratio(col("minutes"), "visits"),
        "loyalty": smoothed_ratio(col("returning"), "chatter_count"),
        "support": smoothed_ratio(col("donors"), "chatter_count"),
        "engagement": smoothed_ratio(daily_chatters, "mean_viewers"),
    }
    components = {
        name: metrics[name] / (metrics[name] + midpoint)
        for name, (_, midpoint) in SCORE_COMPONENTS.items()
    }
    weighted_sum = sum(
        weight * coalesce(name, lit(0))
        for name, (weight, _) in SCORE_COMPONENTS.items()
    )
    total_weight = sum(
        weight * col(name).isNotNull().cast("int")
        for name, (weight, _) in SCORE_COMPONENTS.items()
    )
    score = F.round(100 * weighted_sum / total_weight, 2).alias("score")
    return (
        _compute_chat_metrics(chat)
        .join(viewer_stats, "channel_name", "left")
        .withColumns(components)
        .select(
            "channel_name",
            score,
            *SCORE_COMPONENTS,
            "message_count",
            "chatter_count",
            "active_days",
            "mean_viewers"
        )
    )


def _compute_chat_metrics(chat: DataFrame) -> DataFrame:
    messages = chat.dropna(subset="channel_name").withColumn("day", local_date("ts"))
    totals = messages.groupBy("channel_name").agg(
        count("*").alias("message_count"), count_distinct("day").alias("active_days")
    )
    chatter_stats = (
        messages.filter(is_chatter() & col("ts").isNotNull())
        .groupBy("channel_name", "nickname", "day")
        .agg(
            count_distinct(window_index("ts", MINUTE)).alias("minutes"),
            bool_or(is_donation()).alias("gave"),
        )
        .groupBy("channel_name", "nickname")
        .agg(
            count("*").alias("visits"),
            F.sum("minutes").alias("minutes"),
            bool_or("gave").alias("gave"),
        )
        .groupBy("channel_name")
        .agg(
            count("*").alias("chatter_count"),
            F.sum("visits").alias("visits"),
            F.sum("minutes").alias("minutes"),
            count_if(col("visits") > 1).alias("returning"),
            count_if("gave").alias("donors"),
        )
    )
    return totals.join(chatter_stats, "channel_name", "left").fillna(0)
