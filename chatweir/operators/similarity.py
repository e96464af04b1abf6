"""Exact and sketch-based similarity joins on channel audiences that avoid comparing all pairs.

Audiences are represented as distinct ``(channel_name, member)`` rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chatweir.operators.graphs import connected_components
from chatweir.operators.joins import (
    join_in_tiles,
    join_lookup,
    join_salted,
    join_skewed,
    with_group_totals,
)
from chatweir.operators.ordering import top_per_group
from chatweir.session import materialize, materialize_with_aggregates

PAIR_COLUMNS = ["channel_a", "channel_b"]

# Members of more channels than this, such as bots, are high-degree ("roamers" in column and attribute
# names). Their channels are not expanded into all pairs.
HIGH_DEGREE_THRESHOLD = 32
SKETCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityThreshold:
    """Criteria for a similar pair: at least ``min_shared`` shared members and ``min_similarity`` Jaccard similarity.

    Pairs with at least ``ample_shared`` shared members are exempt from the Jaccard requirement.
    """

    min_shared: int
    min_similarity: float
    ample_shared: float = math.inf

    def met(
        self, overlap: Column, size_a: str = "size_a", size_b: str = "size_b"
    ) -> Column:
        """Return whether ``overlap`` meets the threshold for the audience sizes in the given columns."""
        is_similar = (_jaccard(overlap, size_a, size_b) >= self.min_similarity) | (
            overlap >= self.ample_shared
        )
        return (overlap >= self.min_shared) & is_similar


class _AudiencesByDegree:
    """Audiences split into low-degree and high-degree members for the similarity join.

    Low-degree members form few pairs, so their overlap is counted directly. High-degree members would
    form quadratically many, so they only generate candidates that pass a prefix filter, and are then
    looked up for every pair that can still qualify. The result is exact.
    """

    def __init__(
        self, members: DataFrame, threshold: SimilarityThreshold, degree_threshold: int
    ):
        members = materialize(members)
        degrees = members.groupBy("member").agg(count("*").alias("reach"))
        high_degree, self.roamer_count = materialize_with_aggregates(
            degrees.filter(col("reach") > degree_threshold), count("*")
        )
        flagged = members.join(high_degree, "member", "left")
        self.threshold = threshold
        self.sizes = flagged.groupBy("channel_name").agg(
            count("*").alias("size"), count("reach").alias("roamers")
        )
        self.counted = _count_shared_members(flagged.filter(col("reach").isNull()))
        self.roaming = flagged.dropna(subset="reach")
        if self.roamer_count:
            self.sizes, self.roaming = materialize(self.sizes), materialize(
                self.roaming
            )

    def proposers(self) -> DataFrame:
        """Apply a prefix filter to each channel's high-degree members (after Xiao et al., 2008).

        Keeps the members through which a channel could qualify on high-degree overlap alone. They are
        ranked per channel by descending degree. Two channels' high-degree overlap is at most the lower
        rank (``depth``) of their rarest shared member, which prunes the most frequent members.
        """
        # Each high-degree member is in many channels, so no channel holds more than a small share of these rows.
        degree_window = Window.partitionBy("channel_name").orderBy(
            desc("reach"), "member"
        )
        ranked = self.roaming.select(
            "member", "channel_name", row_number().over(degree_window).alias("depth")
        )
        ranked = ranked.join(self.sizes.drop("roamers"), "channel_name")
        # In the best case, the larger audience is paired with a subset, and the smaller with one of equal size.
        prefixes = ranked.filter(self.threshold.met(col("depth"), "depth", "size"))
        return materialize(
            prefixes.withColumn(
                "as_smaller", self.threshold.met(col("depth"), "size", "size")
            )
        )

    def proposals(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Join the ``smaller`` and ``larger`` prefixes into candidate pairs, one row per matching member."""
        sides = [
            _with_side_suffix(df, side).withColumnRenamed(f"member_{side}", "member")
            for df, side in ((smaller.filter("as_smaller"), "a"), (larger, "b"))
        ]
        in_order = struct("size_a", "channel_a") < struct("size_b", "channel_b")
        return join_in_tiles(*sides, "member").filter(
            in_order & self.threshold.met(least("depth_a", "depth_b"))
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the threshold, given their ``shared_count`` of low-degree members."""
        overlap = col("shared_count")
        if self.roamer_count:
            max_overlap = overlap + least("roamers_a", "roamers_b")
            candidates = _join_both_sides(pairs, self.sizes).filter(
                self.threshold.met(max_overlap)
            )
            pairs = _add_high_degree_overlap(materialize(candidates), self.roaming)
        else:
            pairs = _join_both_sides(
                pairs.filter(overlap >= self.threshold.min_shared), self.sizes
            )
        similarity = _jaccard(overlap, "size_a", "size_b").alias("similarity")
        return pairs.filter(self.threshold.met(overlap)).select(
            *PAIR_COLUMNS, overlap, similarity
        )


def find_similar_pairs(
    members: DataFrame,
    threshold: SimilarityThreshold,
    degree_threshold: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return exactly the channel pairs that meet ``threshold``, with ``shared_count`` and ``similarity``.

    If a high-degree member does make all its channels similar, pair generation is spread across many tasks.
    """
    audiences = _AudiencesByDegree(members, threshold, degree_threshold)
    pairs = audiences.counted
    if audiences.roamer_count:
        prefixes = audiences.proposers()
        pairs = pairs.join(
            _normalize_pairs(audiences.proposals(prefixes, prefixes)),
            PAIR_COLUMNS,
            "full",
        ).fillna(0)
    return audiences.verified(pairs)


def find_spanning_edges(
    members: DataFrame,
    threshold: SimilarityThreshold,
    degree_threshold: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return a reduced edge set with the same connected components as the full similarity graph.

    Channels with identical audiences, typical of bot farms, are deduplicated by a 128-bit fingerprint
    and linked to the first of them. Only that representative takes part in the similarity join.
    In the join, a high-degree member's channels are first compared with one hub channel among them,
    and then only with channels in other components.
    """
    members = materialize(members)
    hashes = [bit_xor(xxhash64(lit(seed), "member")) for seed in (0, 1)]
    fingerprints = members.groupBy("channel_name").agg(
        count("*").alias("size"), array(*hashes).alias("print")
    )
    fingerprints = fingerprints.filter(threshold.met(col("size"), "size", "size"))
    exact_matches = with_group_totals(
        fingerprints,
        ["size", "print"],
        [F.min("channel_name").alias("first")],
        "channel_name",
    )
    exact_matches = materialize(exact_matches.select("first", "channel_name"))
    representatives = exact_matches.filter(col("first") == col("channel_name")).drop(
        "first"
    )
    distinct_audiences = join_lookup(
        members, representatives, ["channel_name"], salt_by="member"
    )
    audiences = _AudiencesByDegree(distinct_audiences, threshold, degree_threshold)
    if not audiences.roamer_count:
        return (
            audiences.verified(audiences.counted)
            .select(*PAIR_COLUMNS)
            .union(exact_matches)
        )

    # The hub is the channel with the largest share of these high-degree members, so it is the likeliest match.
    hub = F.max(struct(col("depth") / col("size"), "channel_name"))[
        "channel_name"
    ].alias("hub")
    prefixes = with_group_totals(
        audiences.proposers(), ["member"], [hub], "channel_name"
    )
    hub_pairs = _normalize_pairs(
        prefixes.select("hub", "channel_name").toDF(*PAIR_COLUMNS)
    )
    edges = audiences.verified(
        audiences.counted.join(hub_pairs, PAIR_COLUMNS, "full").fillna(0)
    )
    components = connected_components(edges.select(*PAIR_COLUMNS))

    labeled = prefixes.join(
        components.toDF("channel_name", "part"), "channel_name", "left"
    )
    labeled = labeled.withColumn("part", coalesce("part", "channel_name"))
    hub_component = F.max(when(col("channel_name") == col("hub"), col("part"))).alias(
        "hub_part"
    )
    labeled = materialize(
        with_group_totals(labeled, ["member"], [hub_component], "channel_name")
    )
    unlinked = labeled.filter("part != hub_part")
    linked = labeled.filter("part = hub_part")
    candidates = (
        audiences.proposals(unlinked, labeled)
        .union(audiences.proposals(linked, unlinked))
        .filter("part_a != part_b")
    )
    # Pairs that share a low-degree member were already fully verified above.
    cross_component_edges = audiences.verified(
        _normalize_pairs(candidates).withColumn("shared_count", lit(0))
    )
    return (
        cross_component_edges.select(*PAIR_COLUMNS)
        .union(components)
        .union(exact_matches)
    )


def estimate_similar_pairs(
    members: DataFrame, min_similarity: float = 0.3, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Find channel pairs likely to reach ``min_similarity``, using bottom-k MinHash sketches.

    A sketch holds an audience's lowest member hashes (Broder, 1997), and an exact join over the sketches
    finds the candidates. If both audiences together fit in one sketch, the threshold applies exactly.
    Larger ones are kept from 80% of the threshold, three standard errors below it at the default size.
    """
    hashed = members.withColumn("member", xxhash64("member"))
    min_hashes = materialize(
        top_per_group(hashed, ["channel_name"], ["member"], sketch_size).drop("place")
    )
    sketches = min_hashes.groupBy("channel_name").agg(
        collect_list("member").alias("sketch")
    )
    relaxed_cutoff = 0.8 * min_similarity
    candidates = find_similar_pairs(
        min_hashes, SimilarityThreshold(1, min_similarity, relaxed_cutoff * sketch_size)
    ).select(*PAIR_COLUMNS)

    union_sketch = F.slice(
        sort_array(array_union("sketch_a", "sketch_b")), 1, sketch_size
    )
    shared_hashes = array_intersect(
        union_sketch, array_intersect("sketch_a", "sketch_b")
    )
    estimate = (size(shared_hashes) / size(union_sketch)).alias("estimated_similarity")
    scored_pairs = _join_both_sides(candidates, sketches).select(
        *PAIR_COLUMNS, estimate
    )
    return scored_pairs.filter(col("estimated_similarity") >= relaxed_cutoff)


def _jaccard(overlap: Column, size_a: str, size_b: str) -> Column:
    return overlap / (col(size_a) + col(size_b) - overlap)


def _with_side_suffix(df: DataFrame, side: str) -> DataFrame:
    """Rename columns for one side of a pair, e.g. ``channel_name`` to ``channel_a`` and ``size`` to ``size_a``."""
    return df.toDF(*[f"{name.removesuffix('_name')}_{side}" for name in df.columns])


def _join_both_sides(pairs: DataFrame, channel_attrs: DataFrame) -> DataFrame:
    with_a = join_skewed(pairs, _with_side_suffix(channel_attrs, "a"), "channel_a")
    return join_skewed(with_a, _with_side_suffix(channel_attrs, "b"), "channel_b")


def _count_shared_members(members: DataFrame) -> DataFrame:
    """Count shared members per channel pair. Assumes each member is in a bounded number of channels."""
    channel_lists = members.groupBy("member").agg(
        sort_array(collect_list("channel_name")).alias("channels")
    )
    remaining_channels = F.slice("channels", col("index") + 2, size("channels"))
    return (
        channel_lists.select(
            "channels", posexplode("channels").alias("index", "channel_a")
        )
        .select("channel_a", explode(remaining_channels).alias("channel_b"))
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("shared_count"))
    )


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs, order each pair so that ``channel_a < channel_b``, and deduplicate."""
    non_self_pairs = pairs.filter(col("channel_a") != col("channel_b"))
    return (
        non_self_pairs.select(least(*PAIR_COLUMNS), greatest(*PAIR_COLUMNS))
        .toDF(*PAIR_COLUMNS)
        .distinct()
    )


def _add_high_degree_overlap(
    pairs: DataFrame, high_degree_members: DataFrame
) -> DataFrame:
    """Add shared high-degree members to ``shared_count``, probing from the channel that has fewer."""
    a_has_fewer = col("roamers_a") <= col("roamers_b")
    probes = pairs.select(
        *PAIR_COLUMNS,
        when(a_has_fewer, col("channel_a"))
        .otherwise(col("channel_b"))
        .alias("channel_name"),
        when(a_has_fewer, col("channel_b"))
        .otherwise(col("channel_a"))
        .alias("partner"),
    )
    overlap_counts = (
        join_salted(probes, high_degree_members, ["channel_name"], "partner")
        .join(
            high_degree_members.withColumnRenamed("channel_name", "partner"),
            ["partner", "member"],
            "left_semi",
        )
        .groupBy(*PAIR_COLUMNS)
        .count()
    )
    total = col("shared_count") + coalesce("count", lit(0))
    return pairs.join(overlap_counts, PAIR_COLUMNS, "left").withColumn(
        "shared_count", total
    )
