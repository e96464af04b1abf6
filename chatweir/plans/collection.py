"""Collector jobs that turn raw socket frames into topic records, text logs and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chatweir.functions.transcript import format_log_line
from chatweir.operators import frames, names
from chatweir.operators.records import encode_records
from chatweir.session import materialize, resolve_output_folder, repartition_if_needed
from chatweir.sources.landed import read_table, stream_table
from chatweir.sources.outputs import write_dataset, write_lines
from chatweir.sources.topic import open_topic
from chatweir.streaming import collector


def channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's name from its latest lookup, which the collector uses to label messages."""
    return names.get_latest_channel_names(
        read_table(spark, data_dir, "channel_lookups")
    )


def collect_frames_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Publish valid messages from the frame stream to a topic, then read them back."""
    folder = resolve_output_folder(spark, output_dir)
    target = open_topic(topic, folder)
    source = stream_table(spark, data_dir, "chat_frames", rate_limit)
    collector.collect(
        source,
        partial(channel_names, spark, data_dir),
        target,
        f"{folder}/collector",
        interval,
    )
    return collector.decode_collected_messages(target.read(spark))


def collect_with_live_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Publish each message with its point-in-time channel name, buffering it until a name is available."""
    folder = resolve_output_folder(spark, output_dir)
    source = stream_table(spark, data_dir, "chat_frames", rate_limit)
    lookups = stream_table(spark, data_dir, "channel_lookups")
    return collector.collect_with_buffering(
        source, lookups, open_topic(topic, folder), folder, interval
    )


def republish_chat_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Replay the landed chat to a topic for a new consumer, then read the records back."""
    target = open_topic(topic, resolve_output_folder(spark, output_dir))
    chat = repartition_if_needed(read_table(spark, data_dir, "chat_messages"))
    target.publish(
        encode_records(chat, lit(0), col("id"), col("ts"), {"id": col("id")})
    )
    message_id = col("headers")["id"].cast("bigint").alias("id")
    return target.read(spark).select(
        message_id, "published_at", col("payload").cast("string")
    )


def write_chat_transcript(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a human-readable log with one line per collected message, overwriting any previous log."""
    messages = frames.frames_to_chat(
        read_table(spark, data_dir, "chat_frames"), channel_names(spark, data_dir)
    )
    lines = materialize(
        messages.select("frame_id", "item_pos", format_log_line().alias("log_line"))
    )
    write_lines(
        lines, "log_line", resolve_output_folder(spark, output_dir), "transcript"
    )
    return lines


def write_strict_transcript(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a log of only the messages that have a sender, text and timestamp. Channel names are not required."""
    messages = frames.extract_complete_items(read_table(spark, data_dir, "chat_frames"))
    line = format_log_line(with_channel=False).alias("log_line")
    lines = materialize(messages.select("frame_id", "item_pos", "channel_id", line))
    write_lines(
        lines, "log_line", resolve_output_folder(spark, output_dir), "strict_transcript"
    )
    return lines


def frame_command_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's frames by type: chat, donation, ping, other and malformed."""
    return frames.count_commands(read_table(spark, data_dir, "chat_frames"))


def frame_item_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine frames and items that fail validation, with the rejection reason and raw text."""
    rejects = frames.extract_rejected_records(
        read_table(spark, data_dir, "chat_frames")
    )
    return write_dataset(
        rejects, resolve_output_folder(spark, output_dir), "frame_quarantine"
    ).drop("frame")
