"""Streaming check that each collected message reaches the topic within the latency SLA."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, unix_seconds

from chatweir.functions.times import add_seconds
from chatweir.operators.audits import MAX_RELAY_SECONDS, with_relay_time
from chatweir.operators.frames import items_to_chat, extract_valid_items
from chatweir.operators.records import CONTENT, decode_records
from chatweir.session import cached
from chatweir.sources.outputs import repartition_for_write
from chatweir.sources.versioned import VersionedTable
from chatweir.streaming.ledger import read_stored_in_range
from chatweir.streaming.runner import hour_partition, maintain_table

_CONTENT_SCHEMA = ", ".join(f"{name} string" for name in CONTENT)
_RECORDS_SCHEMA = (
    f"{_CONTENT_SCHEMA}, published_at timestamp, second bigint, hour bigint"
)
_RELAY_STATUS_SCHEMA = (
    f"frame_id bigint, item_pos int, {_CONTENT_SCHEMA}, received_at timestamp, relayed_at timestamp, "
    "second bigint, hour bigint"
)
_ITEM_COLUMNS = [
    "frame_id",
    "item_pos",
    "channel_id",
    "chat_type",
    "nickname",
    "msg",
    "received_at",
    "sent_at",
    "fault",
]
_MESSAGE_COLUMNS = ["frame_id", "item_pos", *CONTENT, "received_at", "second", "hour"]


def maintain_relay_status(
    frames: DataFrame,
    load_names: Callable[[], DataFrame],
    envelopes: DataFrame,
    folder: str,
    interval: str | None = None,
    seconds: int = MAX_RELAY_SECONDS,
) -> DataFrame:
    """Maintain one relay status per collected message, with channel names from ``load_names`` per batch.

    Either side of the join may arrive first, so topic records are also stored, in every hour partition whose
    messages they could match. A batch appends a status for each of its own messages, and another for each stored
    message that one of its records relays earlier. Both are computed in one pass, and the earliest time is used.
    """
    spark = frames.sparkSession
    epoch_second = col("second")
    records_table = VersionedTable(
        spark, f"{folder}/relayed_records", _RECORDS_SCHEMA, "hour", ["second"]
    )
    status_table = VersionedTable(
        spark, f"{folder}/relay_verdicts", _RELAY_STATUS_SCHEMA, "hour", ["second"]
    )

    received = extract_valid_items(frames).drop("frame")
    # Select explicitly, as Spark does not prune columns across foreachBatch.
    received = received.select(
        *_ITEM_COLUMNS,
        unix_seconds("received_at").alias("second"),
        hour_partition("received_at"),
    )
    hours = sequence(
        hour_partition(add_seconds("published_at", -seconds)),
        hour_partition("published_at"),
    )
    relayed = decode_records(envelopes).select(
        *CONTENT,
        "published_at",
        unix_seconds("published_at").alias("second"),
        explode(hours).alias("hour"),
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        new_messages = items_to_chat(
            events.filter("frame_id IS NOT NULL").select(received.columns), load_names()
        ).select(_MESSAGE_COLUMNS)
        published = events.filter("frame_id IS NULL").select(relayed.columns)
        existing = _get_earliest_relays(
            read_stored_in_range(
                status_table, "second", published, epoch_second - seconds, epoch_second
            )
        )
        to_check = new_messages.withColumn("new", lit(True)).unionByName(
            existing.withColumnRenamed("relayed_at", "before"), allowMissingColumns=True
        )

        with cached(to_check) as messages:
            candidates = read_stored_in_range(
                records_table,
                "second",
                messages,
                epoch_second,
                epoch_second + seconds,
                pending=published,
            )
            records_table.append(
                repartition_for_write(published.distinct(), "hour"), batch_id
            )
            checked = with_relay_time(messages, candidates, seconds)
            updates = checked.filter(
                "new OR (on_time AND (before IS NULL OR relayed_at < before))"
            )
            status_table.append(
                repartition_for_write(updates.drop("new", "before"), "hour"), batch_id
            )

    events = received.unionByName(relayed, allowMissingColumns=True)
    statuses = maintain_table(
        status_table,
        events,
        lambda batch: batch,
        write_batch,
        interval,
        _get_earliest_relays,
        [records_table],
    )
    on_time = col("relayed_at").isNotNull().alias("on_time")
    return statuses.select(
        "frame_id", "item_pos", "channel_name", "relayed_at", on_time
    )


def _get_earliest_relays(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy(_MESSAGE_COLUMNS).agg(
        F.min("relayed_at").alias("relayed_at")
    )
