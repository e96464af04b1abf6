"""Chatter sessionization and inactivity alerts for collector connections.

Both tables store time spans, which a late event may extend or merge.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from chatweir.functions.times import MINUTE, add_seconds
from chatweir.operators.chatters import filter_chatter_messages
from chatweir.operators.records import decode_records
from chatweir.operators.spans import merge_spans, build_partial_spans
from chatweir.sources.versioned import Partition, VersionedTable
from chatweir.streaming.ledger import AggregateTable
from chatweir.streaming.runner import hour_partition, maintain_table

SESSION_GAP = 10 * MINUTE
SILENCE_LIMIT = 5 * MINUTE

_SESSION_KEYS = ["channel_name", "nickname"]
_SESSIONS_SCHEMA = "channel_name string, nickname string, first_at timestamp, last_at timestamp, message_count bigint"
_SILENCES_SCHEMA = (
    "shard bigint, channel_id string, heard_from timestamp, frame_count bigint, "
    "silent_from timestamp, resumed_at timestamp, alert boolean, hour bigint"
)


def define_session_table(gap: int = SESSION_GAP) -> AggregateTable:
    """Define the sessions table. It stores partial spans, which can be merged into sessions in any order."""

    def merge_sessions(spans: DataFrame) -> DataFrame:
        sessions = merge_spans(
            spans.withColumnRenamed("message_count", "event_count"), _SESSION_KEYS, gap
        )
        return sessions.withColumnRenamed("event_count", "message_count")

    return AggregateTable("sessions", _SESSIONS_SCHEMA, merge_sessions)


def maintain_sessions(
    envelopes: DataFrame,
    folder: str,
    interval: str | None = None,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Maintain open and closed sessions per chatter and channel, split by over ``gap`` seconds of inactivity."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        spans = build_partial_spans(
            filter_chatter_messages(decode_records(batch)),
            _SESSION_KEYS,
            "published_at",
            gap,
        )
        return spans.withColumnRenamed("event_count", "message_count")

    return define_session_table(gap).keep(envelopes, aggregate_batch, folder, interval)


def maintain_silence_alerts(
    frames: DataFrame,
    folder: str,
    interval: str | None = None,
    timeout: int = SILENCE_LIMIT,
) -> DataFrame:
    """Detect gaps of over ``timeout`` seconds on a connection; ``resumed_at`` is null while a gap is ongoing.

    Each table row is a span of frames and the gap after it. The gap after a connection's last frame
    becomes an ``alert`` once the latest frame across all connections is more than ``timeout`` seconds newer.
    Rows are partitioned by the last hour in which a frame could still change them.
    """
    table = VersionedTable(
        frames.sparkSession, f"{folder}/silences", _SILENCES_SCHEMA, "hour"
    )
    connection_keys = ["shard", "channel_id"]
    renames = {
        "first_at": "heard_from",
        "last_at": "silent_from",
        "event_count": "frame_count",
    }

    def prepare_batch(batch: DataFrame) -> DataFrame:
        return build_partial_spans(batch, connection_keys, "received_at", timeout)

    def write_batch(new_spans: DataFrame, batch_id: int) -> None:
        def merge_new_spans(existing: DataFrame) -> DataFrame:
            existing_spans = existing.select(
                *connection_keys, *[col(old).alias(new) for new, old in renames.items()]
            )
            spans = existing_spans.unionByName(new_spans)
            max_event_time = spans.select(F.max("last_at")).scalar()
            resumed_at = lead("first_at").over(
                Window.partitionBy(*connection_keys).orderBy("first_at")
            )
            return (
                merge_spans(spans, connection_keys, timeout)
                .withColumns(
                    {
                        "resumed_at": resumed_at,
                        "alert": add_seconds("last_at", timeout) < max_event_time,
                    }
                )
                .withColumnsRenamed(renames)
                .select("*", hour_partition("resumed_at"))
            )

        table.rewrite(
            _get_affected_partitions(table, new_spans), merge_new_spans, batch_id
        )

    silences = maintain_table(
        table,
        frames.select(*connection_keys, "received_at"),
        prepare_batch,
        write_batch,
        interval,
    )
    return silences.filter("alert").select(
        *connection_keys, "silent_from", "resumed_at"
    )


def _get_affected_partitions(
    table: VersionedTable, new_spans: DataFrame
) -> set[Partition]:
    """Return the partitions from the earliest hour in ``new_spans`` on, plus the null partition of open spans."""
    min_hour = new_spans.agg(hour_partition(F.min("first_at"))).first()[0]
    if min_hour is None:
        return set()
    return {min_hour} | {
        hour for hour in table.partitions() if hour is None or hour > min_hour
    }
