"""Reports on chat volume and term usage by channel and time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatweir.operators import activity, scores, vocabulary
from chatweir.operators.activity import TOP_N
from chatweir.plans import catalog
from chatweir.session import repartition_if_needed
from chatweir.sources.chat_table import read_chat


def load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat load by local weekday and hour, to size the cluster for peak traffic."""
    return activity.compute_hourly_load(read_chat(spark, data_dir))


def channel_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's five-minute message counts and deltas, with empty windows zero-filled."""
    return activity.build_volume_series(read_chat(spark, data_dir))


def busiest_channels(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, top: int = TOP_N
) -> DataFrame:
    """Return the top channels by message count in the last complete window before ``as_of`` (default: now)."""
    return activity.get_current_top_channels(read_chat(spark, data_dir), as_of, top)


def busiest_channels_week(
    spark: SparkSession, data_dir: str, top: int = TOP_N
) -> DataFrame:
    """Return each day's top channels by rolling seven-day message count."""
    return activity.get_weekly_top_channels(read_chat(spark, data_dir), top)


def chat_burst_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect highlights: ten-second windows in which a channel's message rate far exceeds its recent baseline."""
    return activity.detect_bursts(read_chat(spark, data_dir))


def chat_viewer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages per concurrent viewer for each channel and crawl round."""
    return activity.compute_messages_per_viewer(
        catalog.live_listing_history(spark, data_dir), read_chat(spark, data_dir)
    )


def channel_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each channel from 0 to 100 based on chat reach, activity, loyalty and support."""
    return scores.compute_channel_scores(
        read_chat(spark, data_dir), catalog.live_listing_history(spark, data_dir)
    )


def channel_top_terms(
    spark: SparkSession, data_dir: str, top: int = TOP_N
) -> DataFrame:
    """Return each channel's most distinctive words and emotes by TF-IDF."""
    return vocabulary.find_distinctive_terms(
        repartition_if_needed(read_chat(spark, data_dir)), top
    )


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most frequent words and emotes across the platform, with estimated counts."""
    return vocabulary.estimate_frequent_terms(
        repartition_if_needed(read_chat(spark, data_dir))
    )
