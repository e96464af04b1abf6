"""Chat volume metrics: over time, by channel, and relative to audience size.

Every operator counts messages per window first. Partial aggregation handles skew from hot channels
at that stage, so the downstream row count per channel depends only on the time range.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
)

from chatweir.functions.times import (
    CHART_WINDOW,
    DAY,
    HOUR,
    INDEX_WINDOW,
    MINUTE,
    to_local_timestamp,
    local_date,
    add_seconds,
    window_index_at,
    window_start_datetime,
    window_index,
    window_start_timestamp,
    explode_week_end_dates,
)
from chatweir.operators.charts import window_counts
from chatweir.operators.joins import join_lookup
from chatweir.operators.listings import deduplicate_listings
from chatweir.operators.ordering import top_per_group
from chatweir.operators.search import stored_between
from chatweir.session import materialize

TOP_N = 10


def channel_rank_order() -> list[Column]:
    """Return the sort order for all channel rankings: message count descending, then name ascending."""
    return [desc("message_count"), asc("channel_name")]


def compute_hourly_load(chat: DataFrame) -> DataFrame:
    """Compute message count, channel count, per-minute peak and bytes for each of the week's 168 local hours."""
    per_minute = (
        chat.dropna(subset="ts")
        .groupBy(window_index("ts", MINUTE).alias("minute"))
        .agg(F.count("*").alias("messages"), F.sum(octet_length("msg")).alias("bytes"))
        .withColumn("ts", window_start_timestamp(col("minute"), MINUTE))
    )
    hour = (
        weekday(local_date("ts")) * 24
        + pmod(window_index(to_local_timestamp("ts"), HOUR), 24)
    ).alias("hour")
    volume = per_minute.groupBy(hour).agg(
        F.sum("messages").alias("message_count"),
        F.max("messages").alias("peak_per_minute"),
        F.sum("bytes").alias("msg_bytes"),
    )
    channel_counts = chat.groupBy(hour).agg(
        count_distinct("channel_name").alias("channel_count")
    )
    all_hours = chat.sparkSession.range(7 * 24).toDF("hour")
    return (
        all_hours.join(volume.join(channel_counts, "hour"), "hour", "left")
        .select(
            (floor(col("hour") / 24) + 1).cast("int").alias("iso_weekday"),
            (col("hour") % 24).cast("int").alias("local_hour"),
            "message_count",
            "channel_count",
            "peak_per_minute",
            "msg_bytes",
        )
        .fillna(0)
    )


def build_volume_series(chat: DataFrame, width: int = CHART_WINDOW) -> DataFrame:
    """Return message counts and deltas per channel and window, zero-filling gaps between windows of one local date."""
    slot = col("slot")
    count = col("message_count")
    by_channel = Window.partitionBy("channel_name").orderBy("slot")
    next_slot = lead(slot).over(by_channel)
    same_date = local_date(window_start_timestamp(next_slot, width)) == local_date(
        window_start_timestamp(slot, width)
    )
    previous_count = when(
        lag(slot).over(by_channel) == slot - 1, lag(count).over(by_channel)
    ).otherwise(0)
    counts = window_counts(chat, width).withColumns(
        {
            "before": previous_count,
            "silent_after": when(same_date, next_slot - slot - 1).otherwise(0),
        }
    )
    step = col("step")
    return counts.withColumn("step", explode(sequence(lit(0), "silent_after"))).select(
        "channel_name",
        window_start_timestamp(slot + step, width).alias("window_start"),
        when(step == 0, count).otherwise(0).alias("message_count"),
        when(step == 0, count - col("before"))
        .when(step == 1, -count)
        .otherwise(0)
        .alias("count_change"),
    )


def get_current_top_channels(
    chat: DataFrame, as_of: datetime | None = None, top_n: int = TOP_N
) -> DataFrame:
    """Return the top channels by message count in the last completed window, with their previous window's count."""
    current_slot = window_index_at(as_of, CHART_WINDOW)
    previous_start, start, end = (
        window_start_datetime(current_slot - offset, CHART_WINDOW)
        for offset in (2, 1, 0)
    )
    counts = (
        stored_between(chat, previous_start, end)
        .dropna(subset="channel_name")
        .groupBy("channel_name")
        .agg(
            count_if(col("ts") >= start).alias("message_count"),
            count_if(col("ts") < start).alias("previous_count"),
        )
    )
    top_channels = (
        counts.filter(col("message_count") > 0)
        .orderBy(*channel_rank_order())
        .limit(top_n)
    )
    leaderboard = sort_array(
        collect_list(struct(-col("message_count"), struct("*").alias("leader")))
    )
    ranked = top_channels.agg(leaderboard["leader"].alias("board")).select(
        posexplode("board")
    )
    return ranked.select((col("pos") + 1).alias("place"), "col.*")


def get_weekly_top_channels(chat: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top channels over the rolling seven days ending on each local date that has messages."""
    weekly = (
        chat.dropna(subset=["channel_name", "ts"])
        .groupBy("channel_name", local_date("ts").alias("day"))
        .count()
        .withColumn("local_date", explode_week_end_dates(col("day")))
        .groupBy("local_date", "channel_name")
        .agg(F.sum("count").alias("message_count"), F.max("day").alias("last_day"))
    )
    totals = (
        weekly.groupBy("local_date")
        .agg(
            F.sum("message_count").alias("total"), F.max("last_day").alias("last_chat")
        )
        .filter(col("last_chat") == col("local_date"))
    )
    share = (col("message_count") / col("total")).alias("message_share")
    top_channels = top_per_group(
        weekly, ["local_date"], channel_rank_order(), top_n
    ).join(totals, "local_date")
    return top_channels.select(
        "local_date", "place", "channel_name", "message_count", share
    )


def detect_bursts(
    chat: DataFrame, lookback: int = 30, min_messages: int = 5, factor: int = 4
) -> DataFrame:
    """Find ten-second windows with at least ``factor`` times the mean count of the previous ``lookback`` windows."""
    # Partition by channel and day, replicating the lookback windows that precede each day into its partition.
    day, next_day = (
        floor((col("slot") + offset) * INDEX_WINDOW / DAY) for offset in (0, lookback)
    )
    lookback_window = (
        Window.partitionBy("channel_name", "day")
        .orderBy("slot")
        .rangeBetween(-lookback, -1)
    )
    count = col("message_count")
    recent = col("recent")
    return (
        window_counts(chat, INDEX_WINDOW)
        .withColumn("day", explode(sequence(day, next_day)))
        .withColumn("recent", coalesce(F.sum(count).over(lookback_window), lit(0)))
        .filter(
            (col("day") == day)
            & (count >= min_messages)
            & (count * lookback >= factor * recent)
        )
        .select(
            "channel_name",
            window_start_timestamp(col("slot"), INDEX_WINDOW).alias("window_start"),
            count,
            (recent / lookback).alias("baseline"),
        )
    )


def compute_messages_per_viewer(
    listings: DataFrame, chat: DataFrame, width: int = CHART_WINDOW
) -> DataFrame:
    """Compute messages per viewer over the ``width`` seconds before each crawl round, for each channel with chat."""
    keys = ["round_at", "channel_name"]
    listings_in_range = listings.filter(
        col("round_at") <= chat.select(F.max("ts")).scalar()
    )
    viewers = materialize(
        deduplicate_listings(listings_in_range)
        .groupBy(*keys)
        .agg(F.sum("viewer_count").alias("viewer_count"))
        .join(chat.select("channel_name").distinct(), "channel_name")
    )
    # The interval before a crawl overlaps at most two aligned windows, so the range join becomes an equi-join.
    start = add_seconds("round_at", -width)
    last_slot = window_index("round_at", width)
    round_slots = viewers.select(
        "round_at", explode(array(last_slot - 1, last_slot)).alias("slot")
    ).distinct()
    message_counts = (
        join_lookup(
            chat.withColumn("slot", window_index("ts", width)),
            round_slots,
            ["slot"],
            salt_by="id",
        )
        .filter((col("ts") >= start) & (col("ts") < col("round_at")))
        .groupBy(*keys)
        .agg(F.count("*").alias("message_count"))
    )
    ratio = when(col("viewer_count") > 0, col("message_count") / col("viewer_count"))
    joined = viewers.join(message_counts, keys, "left").fillna(
        0, ["viewer_count", "message_count"]
    )
    return joined.withColumn("messages_per_viewer", ratio)
