"""Channel discovery from a stream of listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from chatweir.operators.catalog import find_new_channels, with_followers
from chatweir.operators.listings import LISTING_ORDER, flatten_listings
from chatweir.operators.ordering import first_per_group
from chatweir.session import materialize
from chatweir.streaming.ledger import AggregateTable

_DISCOVERY_ORDER = ["first_seen_at", *LISTING_ORDER]

DISCOVERED_CHANNELS = AggregateTable(
    "discovered_channels",
    "channel_id string, first_seen_at timestamp, channel_name string, viewer_count bigint, "
    "follower_count bigint, page_id bigint, item_pos int",
    lambda df: first_per_group(df, ["channel_id"], _DISCOVERY_ORDER),
)


def maintain_discovered_channels(
    pages: DataFrame,
    catalog: DataFrame,
    followers: DataFrame,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the earliest listing of each channel that is not in ``catalog``.

    An existing row is superseded only when a late-arriving page contains an earlier listing.
    """
    followers = materialize(followers)

    def prepare_batch(batch: DataFrame) -> DataFrame:
        listings = (
            flatten_listings(batch)
            .drop("live_title")
            .withColumnRenamed("round_at", "first_seen_at")
        )
        earliest = first_per_group(
            listings.dropna(subset="channel_id"), ["channel_id"], _DISCOVERY_ORDER
        )
        existing = DISCOVERED_CHANNELS.read(batch.sparkSession, folder)
        updates = (
            find_new_channels(earliest, catalog)
            .join(
                existing.select(
                    "channel_id", struct(*_DISCOVERY_ORDER).alias("stored")
                ),
                "channel_id",
                "left",
            )
            .filter(
                col("stored").isNull() | (struct(*_DISCOVERY_ORDER) < col("stored"))
            )
        )
        return with_followers(updates.drop("stored"), followers)

    return DISCOVERED_CHANNELS.keep(pages, prepare_batch, folder, interval).drop(
        *LISTING_ORDER
    )
