"""Channel catalog operations: inserting new channels, updating stale rows, and ranking by followers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from chatweir.operators.joins import join_skewed
from chatweir.operators.listings import LISTING_ORDER
from chatweir.operators.ordering import first_per_group, number_rows

MIN_FOLLOWERS = 5_000
LOOKUP_BATCH_SIZE = 20
CHANNEL_VALUE_COLUMNS = ["channel_name", "viewer_count", "follower_count"]


def is_eligible(min_followers: int = MIN_FOLLOWERS) -> Column:
    """Return whether a channel has enough followers to be collected. A null count is treated as 0."""
    return coalesce("follower_count", lit(0)) >= min_followers


def find_new_channels(channels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of ``channels`` whose id is not in the catalog, using a null-safe anti join."""
    known_ids = catalog.select(col("channel_id").alias("_known")).distinct()
    return join_skewed(
        channels, known_ids, col("channel_id").eqNullSafe(col("_known")), "left_anti"
    )


def build_lookup_batches(
    snapshot: DataFrame, catalog: DataFrame, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Group the snapshot's distinct new ids, in listing order, into batches of at most ``batch_size``."""
    listed_ids = (
        snapshot.dropna(subset="channel_id")
        .groupBy("channel_id")
        .agg(F.min("seq").alias("seq"))
    )
    ordered_ids = sort_array(collect_list(struct("seq", "channel_id")))["channel_id"]
    return (
        number_rows(find_new_channels(listed_ids, catalog), ["seq"], "number")
        .groupBy(ceil(col("number") / batch_size).alias("batch_no"))
        .agg(ordered_ids.alias("channel_ids"))
    )


def with_followers(channels: DataFrame, followers: DataFrame) -> DataFrame:
    """Add ``follower_count`` from ``followers`` (one row per channel), defaulting to 0."""
    counts = followers.select("channel_id", "follower_count")
    return join_skewed(channels, counts, "channel_id", "left").fillna(
        0, "follower_count"
    )


def build_catalog_inserts(
    catalog: DataFrame,
    snapshot: DataFrame,
    followers: DataFrame,
    deduplicate: bool = False,
) -> DataFrame:
    """Build the rows a snapshot adds to the insert-only catalog, continuing from its highest ``seq``.

    A new id that is listed twice is inserted twice, unless ``deduplicate`` is set.
    """
    new_channels = find_new_channels(snapshot, catalog)
    if deduplicate:
        new_channels = first_per_group(new_channels, ["channel_id"], ["seq"])
    last_seq = coalesce(catalog.select(F.max("seq")).scalar(), lit(0))
    numbered = number_rows(with_followers(new_channels, followers), ["seq"], "_added")
    return numbered.select(
        (last_seq + col("_added")).alias("seq"), "channel_id", *CHANNEL_VALUE_COLUMNS
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Return the first catalog row for each non-null channel id."""
    return first_per_group(
        catalog.dropna(subset="channel_id"), ["channel_id"], ["seq"]
    ).drop("seq")


def upsert_catalog(
    existing: DataFrame, listings: DataFrame, followers: DataFrame
) -> DataFrame:
    """Upsert the latest listing and follower values into ``existing`` (one row per channel), adding ``change_kind``."""

    def latest_non_null(name: str) -> Column:
        return max_by(
            name, when(col(name).isNotNull(), struct("round_at", *LISTING_ORDER))
        ).alias(name)

    listings_by_channel = listings.dropna(subset="channel_id").groupBy("channel_id")
    joined = (
        existing.select("channel_id", struct(*CHANNEL_VALUE_COLUMNS).alias("old"))
        .join(
            listings_by_channel.agg(
                latest_non_null("channel_name"), latest_non_null("viewer_count")
            ),
            "channel_id",
            "full",
        )
        .join(followers, "channel_id", "left")
    )
    merged = joined.withColumns(
        {name: coalesce(name, f"old.{name}") for name in CHANNEL_VALUE_COLUMNS}
    )
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*CHANNEL_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return merged.fillna(0, "follower_count").select(
        "channel_id", *CHANNEL_VALUE_COLUMNS, change_kind.alias("change_kind")
    )


def rank_by_followers(
    catalog: DataFrame, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Rank every catalog row by follower count as ``place``, breaking ties by catalog order."""
    channels = catalog.drop("viewer_count").fillna(0, "follower_count")
    ranked = number_rows(channels, [desc("follower_count"), "seq"], "place")
    eligible = is_eligible(min_followers).alias("eligible")
    return ranked.select(
        "seq", "place", "channel_id", "channel_name", "follower_count", eligible
    )
