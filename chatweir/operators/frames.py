"""Parse raw socket frames into validated chat messages.

Every step is stateless, so batch and streaming jobs share them. Each item of a frame is validated
independently: an invalid item does not affect other items or fail the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    timestamp_millis,
    timestamp_seconds,
    try_variant_get,
    when,
)

from chatweir.functions.senders import ANONYMOUS_NICKNAME, CHAT, DONATION
from chatweir.operators.documents import with_parsed_json
from chatweir.operators.joins import join_lookup

# The socket protocol's command codes, and the uid used for anonymous senders.
PING_COMMAND = 0
CHAT_COMMAND = 93101
DONATION_COMMAND = 93102
ANONYMOUS_UID = "anonymous"

_FRAME_SCHEMA = "struct<cmd: bigint, bdy: array<variant>>"
_ITEM_SCHEMA = "struct<uid: string, profile: string, msg: string, msgTime: bigint>"
_PROFILE_SCHEMA = "struct<nickname: variant, verified: boolean, subscribed: boolean>"

# The supported timestamp range (years 1 to 9999) in epoch milliseconds.
_EARLIEST_MS = -62_135_596_800_000
_LATEST_MS = 253_402_300_799_999


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's ``frame_kind`` and, for chat and donation frames with an array body, its ``items``."""
    command = col("_frame.cmd")
    frame_kind = (
        when(col("_frame").isNull(), "unreadable")
        .when(command == CHAT_COMMAND, "chat")
        .when(command == DONATION_COMMAND, "donation")
        .when(command == PING_COMMAND, "ping")
        .otherwise("other")
    )
    items = when(command.isin(CHAT_COMMAND, DONATION_COMMAND), col("_frame.bdy"))
    parsed_frames = with_parsed_json(frames, "_frame", col("frame"), _FRAME_SCHEMA)
    return parsed_frames.withColumns({"frame_kind": frame_kind, "items": items}).drop(
        "_frame"
    )


def explode_frame_items(parsed_frames: DataFrame) -> DataFrame:
    """Return one row per item of the parsed frames, with its fields and two validation columns.

    ``fault`` is the reason the collector drops the item, or null. ``complete`` indicates whether
    it also passes strict validation, which applies no defaults. Both distinguish a missing key
    from a null value. ``sent_ms`` is the raw, unvalidated sender time, and ``sent_at`` is that
    value clamped to the supported timestamp range.
    """

    def has_key(key: str) -> Column:
        return try_variant_get("_raw", f"$.{key}", "variant").isNotNull()

    items = parsed_frames.select(
        "*", posexplode("items").alias("item_pos", "_raw")
    ).drop("items")
    items = items.withColumn("_item", try_variant_get("_raw", "$", _ITEM_SCHEMA))
    items = with_parsed_json(items, "_profile", col("_item.profile"), _PROFILE_SCHEMA)

    item, profile = col("_item"), col("_profile")
    is_anonymous = item["uid"].eqNullSafe(ANONYMOUS_UID)
    has_timestamp = item["msgTime"].isNotNull()
    clamped_ms = least(greatest(item["msgTime"], lit(_EARLIEST_MS)), lit(_LATEST_MS))
    sent_at = when(has_timestamp, timestamp_millis(clamped_ms))
    item_error = (
        when(item.isNull(), "not_object")
        .when(is_anonymous, None)
        .when(has_key("profile") & profile.isNull(), "bad_profile")
        .when(~has_key("msg"), "no_msg")
    )
    has_nickname = is_anonymous | profile["nickname"].isNotNull()
    fields = {
        "chat_type": when(col("frame_kind") == "donation", DONATION).otherwise(CHAT),
        "uid": item["uid"],
        "anonymous": is_anonymous,
        "nickname": when(is_anonymous, ANONYMOUS_NICKNAME).otherwise(
            profile["nickname"].cast("string")
        ),
        "verified": when(~is_anonymous, profile["verified"]),
        "subscribed": when(~is_anonymous, profile["subscribed"]),
        "msg": when(has_key("msg"), item["msg"]).otherwise(""),
        "sent_ms": item["msgTime"],
        "sent_at": sent_at,
        "fault": item_error,
        "complete": has_key("uid") & has_key("msg") & has_timestamp & has_nickname,
    }
    return items.withColumns(fields).drop("_raw", "_item", "_profile")


def extract_valid_items(frames: DataFrame) -> DataFrame:
    """Return the items that pass the collector's validation. ``sent_at`` is null if an item has no send time."""
    return explode_frame_items(parse_frames(frames)).filter(col("fault").isNull())


def extract_complete_items(frames: DataFrame) -> DataFrame:
    """Return the items that have a sender, message text and send time."""
    return explode_frame_items(parse_frames(frames)).filter("complete")


def items_to_chat(items: DataFrame, names: DataFrame, how: str = "inner") -> DataFrame:
    """Enrich valid ``items`` with their channel name; unmatched items are kept only in a ``left`` join.

    ``names`` has one row per ``channel_id``. A missing send time defaults to the Unix epoch.
    """
    valid_items = items.filter(col("fault").isNull())
    messages = valid_items.withColumn(
        "sent_at", coalesce("sent_at", timestamp_seconds(lit(0)))
    )
    return join_lookup(messages, names, ["channel_id"], how, salt_by="frame_id")


def frames_to_chat(frames: DataFrame, names: DataFrame) -> DataFrame:
    """Convert raw ``frames`` to chat messages using the collector's rules."""
    return items_to_chat(explode_frame_items(parse_frames(frames)), names)


def count_commands(frames: DataFrame) -> DataFrame:
    """Count frames and items per channel and frame kind."""
    item_count = coalesce(array_size("items"), lit(0))
    return (
        parse_frames(frames)
        .groupBy("channel_id", "frame_kind")
        .agg(count("*").alias("frame_count"), F.sum(item_count).alias("item_count"))
    )


def extract_rejected_records(frames: DataFrame) -> DataFrame:
    """Return rejected records with their ``reason`` and raw ``frame``. Frame-level errors have ``item_pos`` -1."""
    frame_kind = col("frame_kind")
    is_missing_items = frame_kind.isin("chat", "donation") & col("items").isNull()
    frame_error = when(frame_kind == "unreadable", "bad_frame").when(
        is_missing_items, "no_items"
    )
    # Give each invalid frame one null item so that a single pass finds both frame and item errors.
    items = when(frame_error.isNull(), col("items")).otherwise(array(lit(None)))
    validated = explode_frame_items(
        parse_frames(frames).withColumns({"frame_fault": frame_error, "items": items})
    )
    return validated.filter(col("fault").isNotNull()).select(
        "frame_id",
        when(col("frame_fault").isNull(), col("item_pos"))
        .otherwise(-1)
        .alias("item_pos"),
        "channel_id",
        coalesce("frame_fault", "fault").alias("reason"),
        "frame",
    )
