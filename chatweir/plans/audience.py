"""Reports on chatter activity and audience overlap between channels."""

from pyspark.sql import DataFrame, SparkSession

from chatweir.operators import audiences, chatters, frames, similarity, sketches
from chatweir.operators.activity import TOP_N
from chatweir.session import resolve_output_folder
from chatweir.sources.chat_table import read_chat
from chatweir.sources.landed import read_table
from chatweir.sources.outputs import write_dataset


def top_chatters_per_channel(
    spark: SparkSession, data_dir: str, top: int = TOP_N
) -> DataFrame:
    """Return each channel's top chatters by message count."""
    return chatters.get_top_chatters(read_chat(spark, data_dir), top)


def donation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total donations, anonymous donations and repeat donors per channel."""
    return chatters.summarize_donations(read_chat(spark, data_dir))


def chat_interaction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viewer-to-viewer interaction rate per channel and day."""
    return chatters.compute_interaction_rate(read_chat(spark, data_dir))


def chatter_badge_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's distribution of anonymous, subscribed, verified and unbadged senders."""
    return chatters.compute_badge_distribution(
        frames.extract_valid_items(read_table(spark, data_dir, "chat_frames"))
    )


def chatter_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly chatter retention per channel, with cohorts based on the week of the first message."""
    return chatters.build_retention_cohorts(read_chat(spark, data_dir))


def repeat_message_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect floods in which a chatter repeats the same message, inflating the channel's counts."""
    return chatters.detect_floods(read_chat(spark, data_dir))


def approx_unique_chatters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch per channel and day, then estimate daily and weekly unique chatters from them."""
    daily_sketches = sketches.build_chatter_sketches(read_chat(spark, data_dir))
    return sketches.estimate_unique_chatters(
        write_dataset(
            daily_sketches, resolve_output_folder(spark, output_dir), "chatter_sketches"
        )
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = 3, min_similarity: float = 0.1
) -> DataFrame:
    """Find channel pairs whose chatter overlap meets ``min_shared`` and ``min_similarity``."""
    memberships = audiences.get_memberships(read_chat(spark, data_dir))
    return similarity.find_similar_pairs(
        memberships, similarity.SimilarityThreshold(min_shared, min_similarity)
    )


def approx_similar_audiences(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.3
) -> DataFrame:
    """Find channel pairs with highly similar audiences, estimated from a fixed-size sketch per channel."""
    memberships = audiences.get_memberships(read_chat(spark, data_dir))
    return similarity.estimate_similar_pairs(memberships, min_similarity)


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of channels linked by shared chatters."""
    return audiences.detect_communities(read_chat(spark, data_dir))


def channel_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by how strongly they attract chatters from other channels."""
    return audiences.rank_channels_by_transitions(read_chat(spark, data_dir))
