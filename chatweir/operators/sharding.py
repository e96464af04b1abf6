"""Balance channels across collectors: largest first, to the least-loaded shard (LPT scheduling; Graham, 1969)."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    struct,
)

from chatweir.operators import dealing
from chatweir.operators.catalog import MIN_FOLLOWERS, is_eligible
from chatweir.operators.joins import join_lookup
from chatweir.operators.ordering import number_rows

SHARD_COUNT = 10
COLLECTOR_CAPACITY = 100

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(dealing)


def assign_shards(
    channels: DataFrame,
    shards: int = SHARD_COUNT,
    min_followers: int = MIN_FOLLOWERS,
    tiebreakers: Sequence[str] = ("seq",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``shard_pos`` to the eligible channels, separately for each pool defined by ``by``.

    Each assignment depends on all earlier ones, but channels with equal follower counts are assigned in
    round-robin cycles that can be computed in bulk. Channels are therefore ranked in parallel, one task
    per pool streams over just its distinct follower counts, and the assignments are joined back by rank.
    A pool with T total followers has fewer than sqrt(2T) + 1 distinct counts, regardless of row count.
    The task's state is two numbers per shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    eligible = channels.filter(is_eligible(min_followers))
    weighted = eligible.withColumns(
        {
            "pool": struct(*by) if by else lit(0),
            "weight": coalesce("follower_count", lit(0)),
        }
    )
    ranked = number_rows(weighted, [*by, desc("weight"), *tiebreakers], "rank")
    tie_groups = ranked.groupBy("pool", "weight").agg(
        F.min("rank").alias("tie"), count("*").alias("size")
    )
    cycle = col("lap")
    assignments = (
        tie_groups.repartition("pool")
        .sortWithinPartitions("tie")
        .mapInArrow(
            partial(dealing.deal_ties, shards=shards), dealing.ASSIGNMENT_SCHEMA
        )
        # Pin the partition count: AQE only sees the few assignment rows, not the many channels they explode into.
        .repartition(
            int(channels.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "first_rank",
        )
        .withColumn("lap", explode(sequence(lit(0), col("rank_count") - 1)))
        .select(
            (col("first_rank") + cycle * col("stride")).alias("rank"),
            "shard",
            (col("filled") + cycle + 1).cast("int").alias("shard_pos"),
        )
    )
    return join_lookup(ranked, assignments, ["rank"]).select(
        *channels.columns, "shard", "shard_pos"
    )


def summarize_shards(assignments: DataFrame, shards: int = SHARD_COUNT) -> DataFrame:
    """Return the follower total, channel count and largest channel per shard, including empty shards."""
    totals = assignments.groupBy("shard").agg(
        F.sum("follower_count").alias("follower_total"),
        count("*").alias("channel_count"),
        min_by("channel_name", "shard_pos").alias("top_channel_name"),
        min_by("follower_count", "shard_pos").alias("top_follower_count"),
    )
    all_shards = assignments.sparkSession.range(shards).select(
        col("id").cast("int").alias("shard")
    )
    summary = all_shards.join(totals, "shard", "left").fillna(
        0, ["follower_total", "channel_count"]
    )
    return summary.orderBy("shard")


def select_opened_channels(
    entries: DataFrame, capacity: int = COLLECTOR_CAPACITY
) -> DataFrame:
    """Return the list entries that collectors connect to. Entries with a null id still count toward ``capacity``."""
    return entries.filter(
        (col("shard_pos") <= capacity) & col("channel_id").isNotNull()
    )
