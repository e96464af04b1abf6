"""The collector, which parses raw socket frames and publishes chat records to the topic.

The record format has no fields for a message's origin, so that is sent in headers. In a file-based topic,
each collector has its own partition with contiguous offsets. Across restarts, delivery is exactly-once
for a file-based topic and at-least-once for Kafka.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    struct,
    timestamp_millis,
    unix_millis,
)

from chatweir.functions.keys import key_bucket
from chatweir.operators.frames import explode_frame_items, items_to_chat, parse_frames
from chatweir.operators.joins import join_lookup
from chatweir.operators.names import (
    extract_channel_names,
    with_channel_name_as_of_receipt,
)
from chatweir.operators.records import CONTENT, decode_records, encode_records
from chatweir.session import cached, materialize_with_aggregates
from chatweir.sources.outputs import repartition_for_write, write_dataset
from chatweir.sources.topic import Topic
from chatweir.sources.versioned import VersionedTable
from chatweir.streaming.runner import maintain_table, run

log = logging.getLogger(__name__)

_PENDING_MESSAGES_SCHEMA = (
    "frame_id bigint, item_pos int, channel_id string, shard bigint, received_at timestamp, "
    "chat_type string, nickname string, msg string, bucket bigint"
)
_RESOLVED_LOOKUPS_SCHEMA = "channel_id string, fetched_at timestamp, lookup_id bigint, channel_name string, bucket bigint"


def collect(
    frames: DataFrame,
    load_names: Callable[[], DataFrame],
    topic: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Publish every valid message in the ``frames`` stream, with channel names from ``load_names`` per batch.

    Parse failures and messages whose channel has no name are dropped, and their counts are logged.
    :func:`collect_with_buffering` buffers the latter instead.
    """

    def publish_batch(items: DataFrame, batch_id: int) -> None:
        messages = items_to_chat(items, load_names(), "left")
        messages = messages.select(
            "frame_id", "item_pos", "shard", "received_at", "sent_at", *CONTENT
        )
        messages, unmatched = materialize_with_aggregates(
            messages, count_if(col("channel_name").isNull())
        )
        if unmatched:
            log.warning(
                "batch %d: %d messages are not published, as their channels have no name",
                batch_id,
                unmatched,
            )
        envelopes = _build_envelopes(
            messages, col("received_at"), sent_ms=unix_millis("sent_at")
        )
        topic.publish_batch(envelopes, batch_id)

    run(
        _extract_items_with_metrics(frames).writeStream.foreachBatch(publish_batch),
        checkpoint,
        interval,
    )


def decode_collected_messages(envelopes: DataFrame) -> DataFrame:
    """Decode the records published by :func:`collect`, including their headers."""
    sent_at = timestamp_millis(_header_column("sent_ms", "bigint")).alias("sent_at")
    return decode_records(envelopes).select(*_origin_columns(), *CONTENT, sent_at)


def collect_with_buffering(
    frames: DataFrame,
    lookups: DataFrame,
    topic: Topic,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Publish each message with its channel name as of receipt, buffering it until a name is available.

    Buffered messages are published with their channel's first name and that lookup's timestamp. Return
    both published and pending messages. Pending counts per channel are also written to ``held_counts``.
    """
    spark = frames.sparkSession
    buffer = VersionedTable(
        spark, f"{folder}/held_messages", _PENDING_MESSAGES_SCHEMA, "bucket"
    )
    names_table = VersionedTable(
        spark, f"{folder}/found_names", _RESOLVED_LOOKUPS_SCHEMA, "bucket"
    )
    item_columns = buffer.empty().columns

    def write_batch(events: DataFrame, batch_id: int) -> None:
        new_names = events.filter("lookup_id IS NOT NULL").select(
            names_table.empty().columns
        )
        names_table.append(repartition_for_write(new_names, "bucket"), batch_id)
        resolved_ids = new_names.select("channel_id").distinct()
        to_flush = join_lookup(
            buffer.read(buffer.partitions_of(new_names)),
            resolved_ids,
            ["channel_id"],
            salt_by="frame_id",
        )
        items = (
            events.filter("frame_id IS NOT NULL").select(item_columns).union(to_flush)
        )

        with cached(
            with_channel_name_as_of_receipt(items, names_table.read().drop("bucket"))
        ) as messages:
            headers = {"channel_id": col("channel_id"), "lookup_id": col("lookup_id")}
            topic.publish_batch(
                _build_envelopes(
                    messages, greatest("received_at", "fetched_at"), **headers
                ),
                batch_id,
            )
            pending = messages.filter("channel_name IS NULL").select(item_columns)

            def update_buffer(existing: DataFrame) -> DataFrame:
                return existing.join(
                    resolved_ids, "channel_id", "left_anti"
                ).unionByName(pending)

            if affected_partitions := buffer.partitions_of(to_flush):
                buffer.rewrite(affected_partitions, update_buffer, batch_id)
            else:
                buffer.append(repartition_for_write(pending, "bucket"), batch_id)

    events = (
        _extract_items_with_metrics(frames)
        .filter("fault IS NULL")
        .unionByName(extract_channel_names(lookups), True)
    )
    events = events.select("*", key_bucket("channel_id"))
    pending = maintain_table(
        buffer, events, lambda batch: batch, write_batch, interval, beside=[names_table]
    )
    write_dataset(
        pending.groupBy("channel_id").agg(count("*").alias("held_count")),
        folder,
        "held_counts",
    )
    published = decode_records(topic.read(spark)).select(
        *_origin_columns(),
        _header_column("channel_id"),
        _header_column("lookup_id", "bigint"),
        "channel_name",
        "published_at",
        *CONTENT[1:],
    )
    return published.unionByName(
        pending.drop("shard", "received_at", "bucket"), allowMissingColumns=True
    )


def _extract_items_with_metrics(frames: DataFrame) -> DataFrame:
    parsed = parse_frames(frames).observe(
        "frames",
        count("*").alias("read"),
        count_if(col("frame_kind") == "unreadable").alias("unreadable"),
    )
    return explode_frame_items(parsed.drop("frame")).observe(
        "items",
        count("*").alias("read"),
        count("fault").alias("dropped"),
        count_if(col("fault") == "bad_profile").alias("bad_profile"),
    )


def _build_envelopes(
    messages: DataFrame, published_at: Column, **headers: Column
) -> DataFrame:
    """Build envelopes, in frame order, for the ``messages`` that have a channel name."""
    origin = {name: col(name) for name in ("frame_id", "item_pos")}
    resolved = messages.dropna(subset="channel_name")
    return encode_records(
        resolved, col("shard"), struct(*origin), published_at, origin | headers
    )


def _origin_columns() -> list[Column]:
    return [_header_column("frame_id", "bigint"), _header_column("item_pos", "int")]


def _header_column(name: str, data_type: str = "string") -> Column:
    return col("headers")[name].cast(data_type).alias(name)
