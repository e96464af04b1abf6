"""Data quality checks for field completeness, data loss between stages and topic health."""

from pyspark.sql import DataFrame, SparkSession

from chatweir.operators import audits, frames, sketches
from chatweir.plans import collection
from chatweir.sources.chat_table import read_chat
from chatweir.sources.landed import read_table
from chatweir.sources.topic import open_topic


def field_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored messages missing a timestamp, nickname, text or known type, per channel."""
    return audits.count_missing_fields(read_chat(spark, data_dir))


def frame_to_topic_loss_audit(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Count collected messages that never reached the topic, per channel."""
    return audits.count_collector_losses(
        read_table(spark, data_dir, "chat_frames"),
        collection.channel_names(spark, data_dir),
        open_topic(topic, data_dir).read(spark),
    )


def topic_to_table_loss_audit(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Count topic records that the consumer lost or duplicated, per channel."""
    return audits.count_consumer_losses(
        open_topic(topic, data_dir).read(spark), read_chat(spark, data_dir)
    )


def topic_partition_health(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Report missing offsets, malformed records and out-of-order records per topic partition."""
    return audits.compute_partition_health(open_topic(topic, data_dir).read(spark))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of send-to-receive message latency per collector."""
    return sketches.estimate_lag_quantiles(
        frames.extract_valid_items(read_table(spark, data_dir, "chat_frames"))
    )
