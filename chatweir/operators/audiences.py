"""Channel relationships based on audience overlap and chatter transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from chatweir.functions.senders import is_chatter
from chatweir.functions.times import HOUR, add_seconds
from chatweir.operators.graphs import connected_components, page_rank
from chatweir.operators.joins import with_group_totals
from chatweir.operators.ordering import with_previous
from chatweir.operators.similarity import SimilarityThreshold, find_spanning_edges
from chatweir.session import materialize

COMMUNITY_LINK_THRESHOLD = SimilarityThreshold(min_shared=3, min_similarity=0.2)


def get_memberships(chat: DataFrame) -> DataFrame:
    """Return distinct ``(channel_name, member)`` pairs, where ``member`` is a chatter's nickname."""
    messages = chat.filter(is_chatter() & col("channel_name").isNotNull())
    return messages.select("channel_name", col("nickname").alias("member")).distinct()


def detect_communities(
    chat: DataFrame, threshold: SimilarityThreshold = COMMUNITY_LINK_THRESHOLD
) -> DataFrame:
    """Assign each channel to a community: its connected component in the audience similarity graph."""
    edges = find_spanning_edges(get_memberships(chat), threshold)
    components = connected_components(edges).toDF("channel_name", "community")
    members = _distinct_channels(chat).join(components, "channel_name", "left")
    members = materialize(
        members.withColumn("community", coalesce("community", "channel_name"))
    )
    with_size = with_group_totals(
        members,
        ["community"],
        [count("*").alias("community_size")],
        salt_by="channel_name",
    )
    return with_size.select("channel_name", "community", "community_size")


def count_channel_transitions(chat: DataFrame, max_seconds: int = HOUR) -> DataFrame:
    """Count how often a chatter's consecutive messages go from ``source`` to ``target`` within ``max_seconds``."""
    messages = (
        chat.filter(is_chatter())
        .select("nickname", "channel_name", "ts", "id")
        .dropna()
    )
    message_pairs = with_previous(
        messages, "nickname", ["ts", "id"], ["channel_name", "ts"]
    )
    source = col("previous.channel_name")
    target = col("channel_name")
    return (
        message_pairs.filter(
            (source != target) & (col("ts") <= add_seconds("previous.ts", max_seconds))
        )
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("moves"))
    )


def rank_channels_by_transitions(chat: DataFrame) -> DataFrame:
    """Return each channel's inbound and outbound transition counts and its PageRank in the transition graph."""
    transitions = materialize(count_channel_transitions(chat))
    ranked = page_rank(_distinct_channels(chat), transitions).toDF(
        "channel_name", "score"
    )
    for endpoint_col, count_col in (("target", "moves_in"), ("source", "moves_out")):
        totals = transitions.groupBy(col(endpoint_col).alias("channel_name")).agg(
            F.sum("moves").alias(count_col)
        )
        ranked = ranked.join(totals, "channel_name", "left").fillna(0, count_col)
    return ranked.select("channel_name", "moves_in", "moves_out", "score")


def _distinct_channels(chat: DataFrame) -> DataFrame:
    return chat.select("channel_name").dropna().distinct()
