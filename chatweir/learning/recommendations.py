"""Channel recommendations based on co-occurrence with a chatter's home channel.

A chatter's home channel is the one they post in most. It is paired with each of their other
channels, so the number of pairs per chatter is linear rather than quadratic in their channel count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    sign,
    stack,
    struct,
)

from chatweir.operators.chatters import filter_chatter_messages
from chatweir.operators.joins import join_lookup, join_skewed
from chatweir.operators.ordering import number_rows, top_per_group
from chatweir.session import materialize

NUM_RECOMMENDATIONS = 5
_VISIT_KEYS = ["nickname", "channel_name"]


class Recommender:
    """Recommender fitted on ``history`` only, with one ranking per home channel and a global popularity ranking."""

    def __init__(self, history: DataFrame):
        self.visits = materialize(
            filter_chatter_messages(history).groupBy(*_VISIT_KEYS).count()
        )
        home_channel = F.min(struct(-col("count"), "channel_name"))["channel_name"]
        self.chatters = materialize(
            self.visits.groupBy("nickname").agg(
                home_channel.alias("home"), F.count("*").alias("tried")
            )
        )
        # Count each (home, channel) pair in both directions, and once with a null home for the popularity ranking.
        pairs = stack(
            lit(3),
            "home",
            "channel_name",
            "channel_name",
            "home",
            lit(None),
            "channel_name",
        )
        pair_counts = (
            self.visits.join(self.chatters, "nickname")
            .select(pairs.alias("home", "channel_name"))
            .filter(~col("home").eqNullSafe(col("channel_name")))
            .groupBy("home", "channel_name")
            .count()
        )
        self.entries = number_rows(
            pair_counts, ["home", desc("count"), "channel_name"], "entry"
        )

    def recommend(self, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return each chatter's top unvisited channels from their home channel's ranking, falling back to popularity."""
        bounds = self.entries.groupBy("home").agg(
            F.min("entry").alias("first"), F.count("*").alias("length")
        )
        chatters = join_skewed(self.chatters, bounds, "home", "left").fillna(
            0, "length"
        )
        limit = col("tried") + top_k
        personalized = _generate_candidates(
            chatters.filter(col("length") > 0), 0, col("first"), least("length", limit)
        )
        popular = _generate_candidates(
            chatters.filter(col("length") < limit), 1, lit(1), limit
        )
        return self._best_untried(personalized.union(popular), top_k)

    def hit_rates(
        self,
        recommendations: DataFrame,
        test_df: DataFrame,
        top_k: int = NUM_RECOMMENDATIONS,
    ) -> DataFrame:
        """Return one row with the hit rate and a popularity baseline for chatters who visit a new channel in ``test_df``."""
        known_channels = self.entries.filter(col("home").isNull()).select(
            "channel_name"
        )
        new_visits = (
            filter_chatter_messages(test_df)
            .select(*_VISIT_KEYS)
            .distinct()
            .join(self.visits, _VISIT_KEYS, "left_anti")
        )
        new_visits = materialize(
            new_visits.join(self.chatters, "nickname").join(
                known_channels, "channel_name"
            )
        )
        test_chatters = new_visits.select("nickname", "tried").distinct()
        baseline = self._best_untried(
            _generate_candidates(test_chatters, 0, lit(1), col("tried") + top_k), top_k
        )
        hits = (
            new_visits.join(recommendations, _VISIT_KEYS, "left")
            .join(
                baseline.withColumnRenamed("place", "popular_place"),
                _VISIT_KEYS,
                "left",
            )
            .groupBy("nickname")
            .agg(
                F.count("place").alias("hits"),
                F.count("popular_place").alias("popular_hits"),
            )
        )
        return hits.agg(
            F.count("*").alias("test_chatters"),
            avg(sign("hits")).alias("hit_rate"),
            avg(sign("popular_hits")).alias("popularity_hit_rate"),
        )

    def _best_untried(self, candidates: DataFrame, top_k: int) -> DataFrame:
        unvisited = (
            join_lookup(
                candidates,
                self.entries.select("entry", "channel_name"),
                ["entry"],
                salt_by="nickname",
            )
            .groupBy(*_VISIT_KEYS)
            .agg(F.min("rank").alias("rank"))
            .join(self.visits, _VISIT_KEYS, "left_anti")
        )
        top_channels = top_per_group(unvisited, ["nickname"], ["rank"], top_k)
        return top_channels.select("nickname", "place", "channel_name")


def _generate_candidates(
    chatters: DataFrame, tier: int, first_entry: Column, count: Column
) -> DataFrame:
    """Generate ``count`` candidate entries per chatter, ranked after those of any lower ``tier``.

    For a chatter who has visited n channels, the top k unvisited ones are within the first n + k
    entries of a ranking, so only those entries need to be joined.
    """
    candidates = chatters.select(
        "nickname",
        explode(sequence(first_entry, first_entry + count - 1)).alias("entry"),
    )
    return candidates.withColumn("rank", struct(lit(tier).alias("tier"), "entry"))
