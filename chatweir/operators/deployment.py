"""Parse the channel lists deployed to the collectors and audit them against the catalog and observed traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    when,
)

from chatweir.functions.times import HOUR, MINUTE, add_seconds, window_index
from chatweir.operators.catalog import CHANNEL_VALUE_COLUMNS, MIN_FOLLOWERS, is_eligible
from chatweir.operators.documents import with_parsed_json
from chatweir.operators.listings import deduplicate_listings, flatten_listings
from chatweir.operators.ordering import first_per_group, number_rows
from chatweir.session import materialize

_SHARD_LIST_SCHEMA = "array<struct<channelId: string, channelName: string, concurrentUserCount: bigint, followerCount: bigint>>"


def parse_shard_lists(files: DataFrame) -> DataFrame:
    """Parse each ``shard`` file into ``entries``, which is null unless the file is a valid JSON array."""
    return with_parsed_json(files, "entries", col("body"), _SHARD_LIST_SCHEMA).drop(
        "body"
    )


def explode_list_entries(files: DataFrame) -> DataFrame:
    """Return one row per entry of each valid shard list, with its 1-based ``shard_pos``."""
    entries = parse_shard_lists(files).select(
        "shard", posexplode("entries").alias("index", "entry")
    )
    return entries.select(
        "shard",
        (col("index") + 1).alias("shard_pos"),
        col("entry.channelId").alias("channel_id"),
        col("entry.channelName").alias("channel_name"),
        col("entry.concurrentUserCount").alias("viewer_count"),
        col("entry.followerCount").alias("follower_count"),
    )


def entries_to_catalog(entries: DataFrame) -> DataFrame:
    """Build a catalog in shard list order, keeping the first entry for each non-null channel id."""
    order_by = ["shard", "shard_pos"]
    deduplicated = first_per_group(
        entries.dropna(subset="channel_id"), ["channel_id"], order_by
    )
    return number_rows(deduplicated, order_by, "seq").select(
        "seq", "channel_id", *CHANNEL_VALUE_COLUMNS
    )


def audit_coverage(
    connections: DataFrame, catalog: DataFrame, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Return a coverage ``finding`` for every channel that is collected or eligible for collection."""
    # Pre-aggregate to one row per channel and collector, however often a list repeats the channel.
    repeated_shards = array_repeat("shard", col("count").cast("int"))
    channel_shards = (
        connections.groupBy("channel_id", "shard")
        .count()
        .groupBy("channel_id")
        .agg(sort_array(flatten(collect_list(repeated_shards))).alias("shards"))
    )
    follower_counts = (
        catalog.dropna(subset="channel_id")
        .groupBy("channel_id")
        .agg(F.max(coalesce("follower_count", lit(0))).alias("follower_count"))
    )
    finding = (
        when(col("shards").isNull(), "missed")
        .when(size("shards") > 1, "doubled")
        .when(col("follower_count").isNull(), "uncataloged")
        .when(~is_eligible(min_followers), "too_small")
        .otherwise("ok")
    )
    shards = coalesce("shards", array().cast("array<bigint>"))
    return (
        channel_shards.join(follower_counts, "channel_id", "full")
        .filter(col("shards").isNotNull() | is_eligible(min_followers))
        .select(
            "channel_id",
            "follower_count",
            shards.alias("shards"),
            finding.alias("finding"),
        )
    )


def compute_collector_load(
    files: DataFrame, connections: DataFrame, frames: DataFrame
) -> DataFrame:
    """Summarize each collector's assigned channels and followers alongside the frames it ingested."""
    assigned_totals = connections.groupBy("shard").agg(
        count("*").alias("listed_channels"),
        F.sum("follower_count").alias("follower_total"),
    )
    active_counts = frames.groupBy("shard").agg(
        count_distinct("channel_id").alias("heard_channels")
    )
    traffic = (
        frames.groupBy("shard", window_index("received_at", MINUTE))
        .agg(count("*").alias("frames"), F.sum(octet_length("frame")).alias("bytes"))
        .groupBy("shard")
        .agg(
            F.sum("frames").alias("frame_count"),
            F.sum("bytes").alias("frame_bytes"),
            F.max("frames").alias("peak_frames_per_minute"),
        )
    )
    planned_load = files.select("shard").join(assigned_totals, "shard", "left")
    return planned_load.join(
        active_counts.join(traffic, "shard"), "shard", "full"
    ).fillna(0)


def diff_assignments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare ``old`` and ``new`` assignments, marking each collector's channels ``open``, ``keep`` or ``close``."""
    sides = [
        assignments.select("shard", "channel_id", col("shard_pos").alias(name))
        for assignments, name in ((old, "old_pos"), (new, "new_pos"))
    ]
    change_kind = (
        when(col("old_pos").isNull(), "open")
        .when(col("new_pos").isNull(), "close")
        .otherwise("keep")
    )
    return (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .groupBy("shard", "channel_id")
        .agg(F.min("old_pos").alias("old_pos"), F.min("new_pos").alias("new_pos"))
        .withColumn("change_kind", change_kind)
    )


def compute_live_coverage(
    files: DataFrame, connections: DataFrame, pages: DataFrame, frames: DataFrame
) -> DataFrame:
    """Report live channels, viewers, and channel ids with no frames in the next hour, per crawl round and collector.

    ``unheard_ids`` is null for a crawl round outside the time range of ``frames``. Any kind of frame
    counts as activity. A one-hour interval overlaps at most two hourly buckets, so it is enough to
    check the first and last frame of each.
    """
    connection_keys = ["shard", "channel_id"]
    hourly_activity = materialize(
        frames.groupBy(
            *connection_keys, window_index("received_at", HOUR).alias("hour")
        ).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    hour = window_index("round_at", HOUR)
    start = col("round_at")
    has_activity = (col("last_at") >= start) & (
        col("first_at") < add_seconds(start, HOUR)
    )
    live_channels = (
        deduplicate_listings(flatten_listings(pages))
        .join(connections.select(connection_keys).distinct(), "channel_id")
        .withColumn("hour", explode(array(hour, hour + 1)))
        .join(hourly_activity, [*connection_keys, "hour"], "left")
        .groupBy("round_at", *connection_keys, "viewer_count")
        .agg((count_if(has_activity) == 0).alias("unheard"))
    )
    # The crawl schedule bounds the number of crawl rounds, so they fit in one array per collector row.
    schedule = pages.select(collect_set("round_at")).scalar()
    shard_rounds = files.select("shard", schedule.alias("schedule")).select(
        "shard", explode("schedule").alias("round_at")
    )
    in_frame_range = start.between(
        hourly_activity.select(F.min("first_at")).scalar(),
        hourly_activity.select(F.max("last_at")).scalar(),
    )
    return (
        live_channels.unionByName(shard_rounds, allowMissingColumns=True)
        .groupBy("round_at", "shard")
        .agg(
            count("channel_id").alias("live_channels"),
            coalesce(F.sum("viewer_count"), lit(0)).alias("viewer_total"),
            sort_array(collect_list(when(col("unheard"), col("channel_id")))).alias(
                "unheard_ids"
            ),
        )
        .withColumn("unheard_ids", when(in_frame_range, col("unheard_ids")))
    )
