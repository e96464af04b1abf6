"""Streaming jobs that maintain tables incrementally.

With a trigger ``interval`` such as ``10 seconds``, a job runs until stopped. Without one, it processes
the available data and returns its table. ``rate_limit`` caps each micro-batch, in records for Kafka and
in files otherwise. Unless noted, results do not depend on arrival order or micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatweir.plans import catalog, collection
from chatweir.session import resolve_output_folder
from chatweir.sources.landed import read_table, stream_table
from chatweir.sources.topic import open_topic
from chatweir.streaming import counts, dedupe, discovery, presence, relay


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Maintain five-minute message counts per channel, reading directly from the topic."""
    envelopes = open_topic(topic, data_dir).stream(spark, rate_limit)
    return counts.maintain_window_counts(
        envelopes, resolve_output_folder(spark, output_dir), interval
    )


def stream_final_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
    lateness_seconds: int = counts.DEFAULT_LATENESS,
) -> DataFrame:
    """Maintain five-minute counts, mark windows final after the allowed lateness, and count late records."""
    envelopes = open_topic(topic, data_dir).stream(spark, rate_limit)
    return counts.maintain_final_counts(
        envelopes, resolve_output_folder(spark, output_dir), interval, lateness_seconds
    )


def stream_channel_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Maintain running totals and the latest message for each channel."""
    envelopes = open_topic(topic, data_dir).stream(spark, rate_limit)
    return counts.maintain_channel_totals(
        envelopes, resolve_output_folder(spark, output_dir), interval
    )


def stream_sliding_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Maintain the top ten channels by message count over a five-minute window that slides every minute."""
    envelopes = open_topic(topic, data_dir).stream(spark, rate_limit)
    return counts.maintain_leaderboard(
        envelopes, resolve_output_folder(spark, output_dir), interval
    )


def stream_chatter_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Maintain sessions per chatter and channel, with start time, end time and message count."""
    envelopes = open_topic(topic, data_dir).stream(spark, rate_limit)
    return presence.maintain_sessions(
        envelopes, resolve_output_folder(spark, output_dir), interval
    )


def stream_chat_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Maintain each channel's chat index: message counts per ten-second window, by event (send) time."""
    frames = stream_table(spark, data_dir, "chat_frames", rate_limit)
    return counts.maintain_chat_index(
        frames, resolve_output_folder(spark, output_dir), interval
    )


def stream_dedupe_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Deduplicate messages, since frames can be redelivered and some channels are collected twice."""
    frames = stream_table(spark, data_dir, "chat_frames", rate_limit)
    return dedupe.maintain_deduplicated_messages(
        frames, resolve_output_folder(spark, output_dir), interval
    )


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Record an alert whenever a collector receives no frames from a channel for over five minutes."""
    frames = stream_table(spark, data_dir, "chat_frames", rate_limit)
    return presence.maintain_silence_alerts(
        frames, resolve_output_folder(spark, output_dir), interval
    )


def stream_relay_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Reconcile the frame stream with the topic to check that each message is relayed within five seconds."""
    frames = stream_table(spark, data_dir, "chat_frames", rate_limit)
    envelopes = open_topic(topic, data_dir).stream(spark, rate_limit)
    load_channel_names = partial(collection.channel_names, spark, data_dir)
    return relay.maintain_relay_status(
        frames,
        load_channel_names,
        envelopes,
        resolve_output_folder(spark, output_dir),
        interval,
    )


def stream_catalog_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    rate_limit: int | None = None,
) -> DataFrame:
    """Insert each listed channel missing from the catalog exactly once, as pages arrive."""
    pages = stream_table(spark, data_dir, "live_pages", rate_limit)
    known_channels = read_table(spark, data_dir, "channel_catalog", missing_ok=True)
    followers = catalog.latest_follower_counts(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return discovery.maintain_discovered_channels(
        pages, known_channels, followers, folder, interval
    )
