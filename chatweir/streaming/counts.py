"""Streaming message counts: per window, per channel and as a leaderboard.

Each function maintains a table in ``folder`` and returns its rows once the stream ends.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from chatweir.functions.senders import is_donation
from chatweir.functions.times import (
    CHART_WINDOW,
    INDEX_WINDOW,
    MINUTE,
    add_seconds,
    window_index,
    window_start_timestamp,
)
from chatweir.operators.activity import TOP_N, channel_rank_order
from chatweir.operators.charts import window_counts
from chatweir.operators.frames import extract_valid_items
from chatweir.operators.ordering import top_per_group
from chatweir.operators.records import decode_records
from chatweir.sources.versioned import VersionedTable
from chatweir.streaming.ledger import AggregateTable
from chatweir.streaming.runner import upsert_counts, hour_partition, maintain_table

DEFAULT_LATENESS = 30 * MINUTE

_WINDOW_KEYS = ["channel_name", "window_start", "window_end"]
_WINDOW_COUNTS_SCHEMA = "channel_name string, window_start timestamp, window_end timestamp, message_count bigint"
_SLIDING_COUNTS_SCHEMA = (
    "window_end timestamp, channel_name string, message_count bigint, hour bigint"
)
_LEADERBOARD_SCHEMA = "window_end timestamp, place int, channel_name string, message_count bigint, hour bigint"
_LAST_RECORD_COLUMNS = [
    "last_at",
    "topic_partition",
    "topic_offset",
    "last_nickname",
    "last_msg",
]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_chat_index(rows: DataFrame) -> DataFrame:
    return rows.groupBy("channel_id", "window_start").agg(
        *_sum_columns("chat_index", "donation_count")
    )


def _aggregate_channel_totals(rows: DataFrame) -> DataFrame:
    last_record = F.max(struct(*_LAST_RECORD_COLUMNS)).alias("last")
    totals = rows.groupBy("channel_name").agg(
        *_sum_columns("message_count", "donation_count"), last_record
    )
    return totals.select("*", "last.*").drop("last")


CHAT_INDEX = AggregateTable(
    "chat_index",
    "channel_id string, window_start timestamp, chat_index bigint, donation_count bigint",
    _aggregate_chat_index,
)
CHANNEL_TOTALS = AggregateTable(
    "channel_totals",
    "channel_name string, message_count bigint, donation_count bigint, last_at timestamp, "
    "topic_partition bigint, topic_offset bigint, last_nickname string, last_msg string",
    _aggregate_channel_totals,
)


def maintain_window_counts(
    envelopes: DataFrame,
    folder: str,
    interval: str | None = None,
    window_seconds: int = CHART_WINDOW,
) -> DataFrame:
    """Maintain counts per channel and window that always match the dashboard's counts over stored chat."""
    table = VersionedTable(
        envelopes.sparkSession,
        f"{folder}/window_counts",
        f"{_WINDOW_COUNTS_SCHEMA}, hour bigint",
        "hour",
    )

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        upsert_counts(table, counts, _WINDOW_KEYS, batch_id)

    return maintain_table(
        table,
        envelopes,
        lambda batch: _count_by_window(batch, window_seconds),
        write_batch,
        interval,
    ).drop("hour")


def maintain_final_counts(
    envelopes: DataFrame,
    folder: str,
    interval: str | None = None,
    allowed_lateness: int = DEFAULT_LATENESS,
) -> DataFrame:
    """Maintain the same counts as :func:`maintain_window_counts`, flagging finalized windows for consumers.

    A window ``is_final`` once a window starting at least ``allowed_lateness`` seconds after its end has a record.
    Records that arrive after that are still counted, and are also reported in ``late_count``.
    """
    schema = f"{_WINDOW_COUNTS_SCHEMA}, late_count bigint, hour bigint"
    table = VersionedTable(
        envelopes.sparkSession, f"{folder}/final_window_counts", schema, "hour"
    )

    def is_final() -> Column:
        latest_partition = table.read(sorted(table.partitions())[-1:])
        return (
            add_seconds("window_end", allowed_lateness)
            <= latest_partition.select(F.max("window_start")).scalar()
        )

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        late_count = when(is_final(), col("message_count")).otherwise(0)
        upsert_counts(
            table, counts.withColumn("late_count", late_count), _WINDOW_KEYS, batch_id
        )

    counts = maintain_table(
        table,
        envelopes,
        lambda batch: _count_by_window(batch, CHART_WINDOW),
        write_batch,
        interval,
    )
    return counts.drop("hour").withColumn("is_final", is_final())


def maintain_chat_index(
    frames: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Count messages and donations per channel in ten-second windows of send time, which only frames contain."""
    window_start = window_start_timestamp(
        window_index("sent_at", INDEX_WINDOW), INDEX_WINDOW
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return (
            extract_valid_items(batch)
            .dropna(subset="sent_at")
            .groupBy("channel_id", window_start.alias("window_start"))
            .agg(
                count("*").alias("chat_index"),
                count_if(is_donation()).alias("donation_count"),
            )
        )

    return CHAT_INDEX.keep(frames, aggregate_batch, folder, interval)


def maintain_leaderboard(
    envelopes: DataFrame, folder: str, interval: str | None = None, top_n: int = TOP_N
) -> DataFrame:
    """Rank the top channels by message count over a five-minute window that slides every minute.

    Counts for all channels are stored in a separate table, as late records can raise any channel's rank.
    """
    spark = envelopes.sparkSession
    counts = VersionedTable(
        spark, f"{folder}/sliding_counts", _SLIDING_COUNTS_SCHEMA, "hour"
    )
    leaderboard = VersionedTable(
        spark, f"{folder}/leaderboard", _LEADERBOARD_SCHEMA, "hour"
    )
    window = F.window("minute", f"{CHART_WINDOW} seconds", "1 minute")

    def prepare_batch(batch: DataFrame) -> DataFrame:
        return (
            window_counts(decode_records(batch), MINUTE, "published_at")
            .withColumn("minute", window_start_timestamp(col("slot"), MINUTE))
            .select(window["end"].alias("window_end"), "channel_name", "message_count")
            .select("*", hour_partition("window_end"))
        )

    def write_batch(batch_counts: DataFrame, batch_id: int) -> None:
        hours = upsert_counts(
            counts, batch_counts, ["window_end", "channel_name"], batch_id
        )
        updated = counts.read().filter(col("hour").isin(hours))
        leaderboard.rewrite(
            hours,
            lambda _: top_per_group(
                updated, ["window_end"], channel_rank_order(), top_n
            ),
            batch_id,
        )

    return maintain_table(
        leaderboard, envelopes, prepare_batch, write_batch, interval, beside=[counts]
    ).drop("hour")


def maintain_channel_totals(
    envelopes: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain each channel's message count, donation count and latest message."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        counts = {
            "message_count": lit(1),
            "donation_count": when(is_donation(), 1).otherwise(0),
        }
        renames = {
            "published_at": "last_at",
            "nickname": "last_nickname",
            "msg": "last_msg",
        }
        return _aggregate_channel_totals(
            decode_records(batch).withColumns(counts).withColumnsRenamed(renames)
        )

    return CHANNEL_TOTALS.keep(envelopes, aggregate_batch, folder, interval).drop(
        "topic_partition", "topic_offset"
    )


def _count_by_window(envelopes: DataFrame, window_seconds: int) -> DataFrame:
    start = window_start_timestamp(col("slot"), window_seconds)
    end = window_start_timestamp(col("slot") + 1, window_seconds)
    return window_counts(decode_records(envelopes), window_seconds).select(
        "channel_name",
        start.alias("window_start"),
        end.alias("window_end"),
        "message_count",
        hour_partition(start),
    )
