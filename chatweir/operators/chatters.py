"""Chatter activity, retention and behavior metrics per channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    nullif,
    regexp_extract,
    trunc,
    when,
)

from chatweir.functions.senders import ANONYMOUS_NICKNAME, is_chatter, is_donation
from chatweir.functions.times import local_date, add_seconds, window_index
from chatweir.operators.activity import TOP_N
from chatweir.operators.ordering import top_per_group
from chatweir.operators.spans import merge_spans, build_partial_spans


def filter_chatter_messages(chat: DataFrame) -> DataFrame:
    """Return the messages that have a channel, a timestamp and an identifiable sender."""
    return chat.filter(
        is_chatter() & col("channel_name").isNotNull() & col("ts").isNotNull()
    )


def get_top_chatters(chat: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each channel's ``top_n`` chatters by message count."""
    counts = (
        chat.filter(is_chatter() & col("channel_name").isNotNull())
        .groupBy("channel_name", "nickname")
        .agg(count("*").alias("message_count"), F.max("ts").alias("last_ts"))
    )
    ranked = top_per_group(
        counts, ["channel_name"], [desc("message_count"), "nickname"], top_n
    )
    return ranked.select(
        "channel_name", "place", "nickname", "message_count", "last_ts"
    )


def summarize_donations(chat: DataFrame) -> DataFrame:
    """Count each channel's donations, anonymous donations, donors, and donors who gave on multiple local dates."""
    # A channel's non-donation messages collapse into one group, so only donors are shuffled individually.
    sender_stats = (
        chat.filter(col("channel_name").isNotNull())
        .groupBy("channel_name", when(is_donation(), col("nickname")).alias("nickname"))
        .agg(
            count("*").alias("messages"),
            count_if(is_donation()).alias("gifts"),
            (local_date(F.min("ts")) < local_date(F.max("ts"))).alias("returned"),
        )
    )
    anonymous_donations = when(
        col("nickname") == ANONYMOUS_NICKNAME, col("gifts")
    ).otherwise(0)
    return sender_stats.groupBy("channel_name").agg(
        F.sum("gifts").alias("donation_count"),
        F.sum(anonymous_donations).alias("anonymous_count"),
        count_if(is_chatter()).alias("donor_count"),
        count_if(is_chatter() & col("returned")).alias("returning_donor_count"),
        (F.sum("gifts") / F.sum("messages")).alias("donation_share"),
    )


def compute_interaction_rate(chat: DataFrame, reply_seconds: int = 300) -> DataFrame:
    """Count ``@nickname`` mentions and replies (mentions of a recent sender) per channel and local date.

    Time buckets are ``reply_seconds`` wide, so it is enough to check the mentioned user's first message
    in the mention's bucket and their last in the previous one. Each mention thus joins to at most one row.
    """
    messages = chat.dropna(subset=["channel_name", "ts"])
    daily_keys = ["channel_name", local_date("ts").alias("local_date")]
    bucket = window_index("ts", reply_seconds)
    mentioned_nickname = regexp_extract("msg", r"\A@([^ \t\r\n]+)", 1)
    mentions = (
        messages.filter(col("msg").startswith("@") & (mentioned_nickname != ""))
        .groupBy(
            "channel_name",
            nullif(mentioned_nickname, col("nickname")).alias("nickname"),
            "ts",
        )
        .count()
        .withColumn("slot", bucket)
    )
    join_keys = ["channel_name", "nickname", "slot"]
    sender_activity = (
        messages.withColumn("slot", explode(array(bucket, bucket + 1)))
        .groupBy(*join_keys)
        .agg(
            F.min(when(col("slot") == bucket, col("ts"))).alias("first_within"),
            F.max(when(col("slot") > bucket, col("ts"))).alias("last_before"),
        )
    )
    is_reply = (col("first_within") <= col("ts")) | (
        col("last_before") >= add_seconds("ts", -reply_seconds)
    )
    reply_counts = (
        mentions.join(sender_activity, join_keys, "left")
        .groupBy(*daily_keys)
        .agg(
            F.sum("count").alias("mention_count"),
            F.sum(when(is_reply, col("count"))).alias("reply_count"),
        )
    )
    return (
        messages.groupBy(*daily_keys)
        .agg(count("*").alias("message_count"))
        .join(reply_counts, ["channel_name", "local_date"], "left")
        .fillna(0, ["mention_count", "reply_count"])
        .withColumn("reply_rate", col("reply_count") / col("message_count"))
    )


def compute_badge_distribution(items: DataFrame) -> DataFrame:
    """Count messages and senders per channel and sender class, from valid frame items."""
    sender_class = (
        when(col("anonymous"), "anonymous")
        .when(col("subscribed"), "subscriber")
        .when(col("verified"), "verified")
        .otherwise("plain")
    )
    counts = items.groupBy("channel_id", sender_class.alias("sender_class")).agg(
        count("*").alias("message_count"),
        count_distinct(when(~col("anonymous"), col("uid"))).alias("chatter_count"),
    )
    channel_total = F.sum("message_count").over(Window.partitionBy("channel_id"))
    return counts.withColumn("message_share", col("message_count") / channel_total)


def build_retention_cohorts(chat: DataFrame) -> DataFrame:
    """Compute weekly chatter retention per channel, with cohorts based on the week of the first message."""
    active_weeks = (
        filter_chatter_messages(chat)
        .groupBy("channel_name", "nickname")
        .agg(collect_set(trunc(local_date("ts"), "week")).alias("weeks"))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        active_weeks.select(
            "channel_name",
            array_min("weeks").alias("cohort_week"),
            explode("weeks").alias("week"),
        )
        .groupBy("channel_name", "cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_count"))
    )
    cohort_size = F.max("active_count").over(
        Window.partitionBy("channel_name", "cohort_week")
    )
    return active_counts.select(
        "channel_name",
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_count",
        (col("active_count") / cohort_size).alias("retained_share"),
    )


def detect_floods(
    chat: DataFrame, gap_seconds: int = 10, min_messages: int = 3
) -> DataFrame:
    """Find bursts in which a chatter repeatedly sends the same text to a channel."""
    group_keys = ["channel_name", "nickname", "msg"]
    partial_spans = build_partial_spans(
        filter_chatter_messages(chat).dropna(subset="msg"),
        group_keys,
        "ts",
        gap_seconds,
    )
    bursts = merge_spans(partial_spans, group_keys, gap_seconds).toDF(
        *group_keys, "first_ts", "last_ts", "message_count"
    )
    return bursts.filter(col("message_count") >= min_messages)
