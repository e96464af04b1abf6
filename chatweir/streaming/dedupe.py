"""Streaming deduplication of messages from resent frames and from channels that are collected twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod

from chatweir.functions.keys import null_safe_join_condition
from chatweir.functions.times import DAY, window_index
from chatweir.operators.frames import extract_valid_items
from chatweir.operators.joins import join_lookup
from chatweir.sources.outputs import repartition_for_write
from chatweir.sources.versioned import VersionedTable
from chatweir.streaming.ledger import read_stored_in_range
from chatweir.streaming.runner import maintain_table

# Sender clocks are unreliable, so partition by day modulo this value to bound the partition count.
_RING_DAYS = 64

_MESSAGES_SCHEMA = (
    "channel_id string, uid string, sent_at timestamp, chat_type string, nickname string, msg string, "
    "sent_ms bigint, ring_day bigint"
)


def maintain_deduplicated_messages(
    frames: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Append the messages in ``frames`` that are not already in the table in ``folder``.

    A duplicate has the same send time as its original, so it is compared only with stored messages from that
    millisecond, however late it arrives. Messages without a send time cannot be deduplicated and are all kept.
    """
    table = VersionedTable(
        frames.sparkSession,
        f"{folder}/unique_messages",
        _MESSAGES_SCHEMA,
        "ring_day",
        ["sent_ms"],
    )
    sent_ms = col("sent_ms")

    def prepare_batch(batch: DataFrame) -> DataFrame:
        items = extract_valid_items(batch).withColumn(
            "ring_day", pmod(window_index("sent_at", DAY), _RING_DAYS)
        )
        return items.select(table.empty().columns)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        timestamped = messages.filter(sent_ms.isNotNull()).distinct()
        candidates = read_stored_in_range(table, "sent_ms", messages, sent_ms, sent_ms)
        existing = join_lookup(
            candidates, messages.select(sent_ms).distinct(), ["sent_ms"]
        )
        unseen = timestamped.join(
            existing,
            null_safe_join_condition(timestamped, existing, timestamped.columns),
            "left_anti",
        )
        table.append(
            repartition_for_write(
                unseen.unionByName(messages.filter(sent_ms.isNull())), "ring_day"
            ),
            batch_id,
        )

    return maintain_table(table, frames, prepare_batch, write_batch, interval).drop(
        "sent_ms", "ring_day"
    )
