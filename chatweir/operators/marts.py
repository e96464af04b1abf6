"""Data marts for the dashboard: the enriched chat log and daily statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lead,
    least,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from chatweir.functions.senders import is_chatter, is_donation
from chatweir.functions.times import (
    HOUR,
    MINUTE,
    local_date,
    add_seconds,
    window_index,
    window_start_timestamp,
)
from chatweir.operators.chatters import filter_chatter_messages
from chatweir.operators.joins import join_lookup
from chatweir.operators.listings import deduplicate_listings
from chatweir.operators.ordering import top_per_group
from chatweir.session import materialize

LISTING_TTL_SECONDS = 2 * HOUR


def with_live_show(messages: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the ``live_date`` and ``live_title`` of the channel's latest listing as of each message."""
    intervals = _build_listing_intervals(
        deduplicate_listings(listings).select("channel_id", "round_at", "live_title")
    )
    matched = _join_listing_as_of(messages, intervals)
    return matched.select(
        *messages.columns, local_date("round_at").alias("live_date"), "live_title"
    )


def build_show_recaps(
    items: DataFrame, listings: DataFrame, shows: DataFrame
) -> DataFrame:
    """Compute message, donation and chatter counts and the peak minute for each show that has chat.

    Listings are pruned to the hours in which their channel has chat before being joined to shows and
    messages. Messages carry only the show key; title and peak viewers are joined after aggregation.
    """
    show_key = ["channel_id", "first_round"]
    detail_cols = ["last_round", "live_title", "peak_viewers"]
    chatter = when(~col("anonymous"), col("uid")).alias("chatter")
    donated = is_donation().alias("donated")
    messages = materialize(
        items.select("frame_id", "channel_id", "received_at", chatter, donated)
    )
    active_hours = messages.select(
        "channel_id", window_index("received_at", HOUR).alias("hour")
    ).distinct()
    intervals = _build_listing_intervals(listings.select("channel_id", "round_at"))
    intervals = materialize(
        intervals.join(active_hours, ["channel_id", "hour"], "left_semi")
    )
    in_show = col("round_at").between(col("first_round"), col("last_round"))
    intervals = materialize(
        intervals.join(shows.select(*show_key, *detail_cols), "channel_id").filter(
            in_show
        )
    )
    show_messages = materialize(
        _join_listing_as_of(messages, intervals.drop(*detail_cols))
        .dropna(subset="round_at")
        .select(
            *show_key,
            window_index("received_at", MINUTE).alias("minute"),
            "chatter",
            "donated"
        )
    )

    totals = show_messages.groupBy(show_key).agg(
        count("*").alias("message_count"),
        count_if("donated").alias("donation_count"),
        count_distinct("chatter").alias("chatter_count"),
    )
    per_minute = show_messages.groupBy(
        *show_key, window_start_timestamp(col("minute"), MINUTE).alias("peak_minute")
    )
    per_minute = per_minute.agg(count("*").alias("peak_minute_count"))
    peaks = top_per_group(
        per_minute, show_key, [desc("peak_minute_count"), "peak_minute"], 1
    )
    return (
        intervals.select(*show_key, *detail_cols)
        .distinct()
        .join(totals, show_key)
        .join(peaks.drop("place"), show_key)
    )


def _build_listing_intervals(
    listings: DataFrame, ttl_seconds: int = LISTING_TTL_SECONDS
) -> DataFrame:
    """Add each listing's expiry time, ``until``, and explode its validity interval into one row per ``hour``.

    A listing is valid until the channel's next one, for at most ``ttl_seconds``, so intervals never overlap.
    """
    next_round = lead("round_at").over(
        Window.partitionBy("channel_id").orderBy("round_at")
    )
    intervals = listings.withColumn(
        "until", least(next_round, add_seconds("round_at", ttl_seconds))
    )
    return intervals.withColumn(
        "hour",
        explode(sequence(window_index("round_at", HOUR), window_index("until", HOUR))),
    )


def _join_listing_as_of(messages: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each message to the listing that was valid when it was received.

    The as-of join runs as an equi-join on channel and hour, so a message is only compared with that
    hour's ``intervals``.
    """
    hourly = messages.withColumn("hour", window_index("received_at", HOUR))
    in_interval = (col("received_at") >= col("round_at")) & (
        col("received_at") < col("until")
    )
    return join_lookup(
        hourly,
        intervals,
        ["channel_id", "hour"],
        "left",
        in_interval,
        salt_by="frame_id",
    )


def chatter_days(chat: DataFrame) -> DataFrame:
    """Aggregate messages per chatter, channel and local date, with message ids in chronological order.

    Ids are sorted within each hour in parallel, and the sorted arrays are then concatenated.
    """
    group_keys = ["nickname", "channel_name", "local_date"]
    hourly_stats = (
        filter_chatter_messages(chat)
        .withColumn("local_date", local_date("ts"))
        .groupBy(*group_keys, window_index("ts", HOUR).alias("hour"))
        .agg(
            count_if(is_donation()).alias("donation_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            sort_array(collect_list(struct("ts", "id")))["id"].alias("ids"),
        )
    )
    return hourly_stats.groupBy(*group_keys).agg(
        F.sum(size("ids")).alias("message_count"),
        F.sum("donation_count").alias("donation_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        flatten(sort_array(collect_list(struct("hour", "ids")))["ids"]).alias(
            "message_ids"
        ),
    )


def channel_days(chat: DataFrame) -> DataFrame:
    """Aggregate messages, donations, distinct chatters and last message time per channel and local date."""
    return (
        chat.dropna(subset=["channel_name", "ts"])
        .groupBy("channel_name", local_date("ts").alias("local_date"))
        .agg(
            count("*").alias("message_count"),
            count_if(is_donation()).alias("donation_count"),
            count_distinct(when(is_chatter(), col("nickname"))).alias("chatter_count"),
            F.max("ts").alias("last_ts"),
        )
    )
