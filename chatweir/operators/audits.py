"""Data quality checks: incomplete rows, message loss between stages, and topic partition health."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_micros,
)

from chatweir.functions.senders import CHAT, DONATION
from chatweir.functions.text import is_blank
from chatweir.functions.times import add_seconds, window_index, round_to_second
from chatweir.operators.frames import frames_to_chat
from chatweir.operators.joins import salt_column
from chatweir.operators.ordering import BLOCK_ROWS, with_running_total
from chatweir.operators.records import CONTENT, decode_records

STORED_CONTENT_COLUMNS = ["channel_name", "ts", "chat_type", "nickname", "msg"]
MAX_RELAY_SECONDS = 5


def count_missing_fields(chat: DataFrame) -> DataFrame:
    """Count messages per channel that lack a timestamp, nickname, text or valid chat type."""
    failure_conditions = {
        "no_ts_count": col("ts").isNull(),
        "no_nickname_count": is_blank(col("nickname")),
        "no_msg_count": is_blank(col("msg")),
        "bad_type_count": col("chat_type").isNull()
        | ~col("chat_type").isin(CHAT, DONATION),
    }
    return chat.groupBy("channel_name").agg(
        count("*").alias("message_count"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
        (count_if(~reduce(or_, failure_conditions.values())) / count("*")).alias(
            "complete_share"
        ),
    )


def count_collector_losses(
    frames: DataFrame, channel_names: DataFrame, envelopes: DataFrame
) -> DataFrame:
    """Count collected messages missing from the topic, per channel, over the time range both inputs cover."""
    start = frames.select(F.min("received_at")).scalar()
    end = envelopes.select(F.max("published_at")).scalar()
    collected = frames_to_chat(frames.filter(col("received_at") <= end), channel_names)
    published = decode_records(envelopes.filter(col("published_at") >= start))
    losses = _summarize_losses(
        _reconcile_counts(collected, published, CONTENT),
        "collected_count",
        "published_count",
    )
    return losses.filter(col("collected_count") > 0).drop("surplus_count")


def count_consumer_losses(envelopes: DataFrame, chat: DataFrame) -> DataFrame:
    """Count missing and surplus chat rows against the topic, per channel, over the time range both cover."""
    published = decode_records(envelopes).filter(
        col("ts") <= chat.select(F.max("ts")).scalar()
    )
    stored = chat.filter(col("ts") >= _first_stored_time(envelopes))
    return _summarize_losses(
        _reconcile_counts(published, stored, STORED_CONTENT_COLUMNS),
        "published_count",
        "stored_count",
    )


def find_missing_messages(
    envelopes: DataFrame, chat: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the topic records missing from ``chat``, with duplicates preserved and numbered by ``copy_no``.

    Unlike ``exceptAll``, this distributes the copies of a heavily duplicated record across many tasks.
    """
    stored = chat.filter(col("ts") >= _first_stored_time(envelopes))
    missing_count = col("sent") - col("arrived")
    block_starts = sequence(lit(1), missing_count, lit(block_rows))
    copy_numbers = sequence(
        "_first", least(col("_first") + block_rows - 1, missing_count)
    )
    return (
        _reconcile_counts(decode_records(envelopes), stored, STORED_CONTENT_COLUMNS)
        .filter(missing_count > 0)
        .withColumn("_first", explode(block_starts))
        .repartition(*STORED_CONTENT_COLUMNS, "_first")
        .select(*STORED_CONTENT_COLUMNS, explode(copy_numbers).alias("copy_no"))
    )


def _first_stored_time(envelopes: DataFrame) -> Column:
    return envelopes.select(round_to_second(F.min("published_at"))).scalar()


def _reconcile_counts(
    source: DataFrame, target: DataFrame, content_columns: list[str]
) -> DataFrame:
    """Count ``sent`` and ``arrived`` rows per distinct content. Grouping a union makes the match null-safe."""
    combined = source.select(*content_columns, lit(True).alias("_sent")).union(
        target.select(*content_columns, lit(False))
    )
    return combined.groupBy(*content_columns).agg(
        count_if("_sent").alias("sent"), count_if(~col("_sent")).alias("arrived")
    )


def _summarize_losses(
    counts: DataFrame, sent_alias: str, arrived_alias: str
) -> DataFrame:
    matched_count = least("sent", "arrived")
    lost_count = F.sum(col("sent") - matched_count)
    return counts.groupBy("channel_name").agg(
        F.sum("sent").alias(sent_alias),
        F.sum("arrived").alias(arrived_alias),
        lost_count.alias("lost_count"),
        F.sum(col("arrived") - matched_count).alias("surplus_count"),
        try_divide(lost_count, F.sum("sent")).alias("loss_rate"),
    )


def with_relay_time(
    messages: DataFrame, records: DataFrame, max_seconds: int = MAX_RELAY_SECONDS
) -> DataFrame:
    """Add ``on_time`` and ``relayed_at``, the first publish time of matching content within ``max_seconds``.

    Joining on content would pair every message of a spammed text with every one of its records.
    Instead, the distinct timestamps of both sides are sorted together in buckets of a few seconds,
    and a single window pass finds the next publish time for each.
    """
    content = struct(*CONTENT).alias("_content")
    received_at = col("received_at")
    published_at = col("published_at")
    buckets = array(
        window_index(published_at, max_seconds) - 1,
        window_index(published_at, max_seconds),
    )
    salt = salt_column("frame_id")
    events = messages.select(
        content,
        received_at,
        salt,
        window_index(received_at, max_seconds).alias("_slot"),
    ).unionByName(
        records.select(content, published_at, explode(buckets).alias("_slot")),
        allowMissingColumns=True,
    )
    lookahead_window = Window.partitionBy("_content", "_slot").orderBy(
        coalesce(received_at, published_at).desc()
    )
    join_keys = ["_content", "received_at", "_salt"]
    relay_times = (
        events.distinct()
        .select(
            *join_keys, F.min(published_at).over(lookahead_window).alias("relayed_at")
        )
        .filter(col("relayed_at") <= add_seconds(received_at, max_seconds))
    )
    matched = messages.select("*", content, salt).join(relay_times, join_keys, "left")
    return matched.select(
        *messages.columns, "relayed_at", col("relayed_at").isNotNull().alias("on_time")
    )


def compute_partition_health(
    envelopes: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Count missing offsets, unreadable records and late (out-of-order) records per topic partition.

    A topic has few partitions, so the running maximum is computed in blocks of offsets for parallelism.
    """
    publish_times = envelopes.select("topic_partition", "topic_offset", "published_at")
    block = floor(col("topic_offset") / block_rows)
    running_max = publish_times.withColumn("newest", col("published_at"))
    running_max = with_running_total(
        running_max, "topic_partition", "topic_offset", block, {"newest": F.max}
    )
    late_ms = floor((unix_micros("newest") - unix_micros("published_at")) / 1000)
    lateness = running_max.groupBy("topic_partition").agg(
        count_if(late_ms > MAX_RELAY_SECONDS * 1000).alias("late_count"),
        F.max(late_ms).alias("max_late_ms"),
    )
    return (
        decode_records(envelopes)
        .groupBy("topic_partition")
        .agg(
            count("*").alias("record_count"),
            (F.max("topic_offset") - F.min("topic_offset") - count("*") + 1).alias(
                "missing_offsets"
            ),
            count_if(~col("readable")).alias("unreadable_count"),
        )
        .join(lateness, "topic_partition")
    )
