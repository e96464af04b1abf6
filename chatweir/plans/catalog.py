"""Crawler jobs that build the live snapshot and channel catalog from landed listing and follower pages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chatweir.functions.keys import key_bucket
from chatweir.operators import catalog, listings
from chatweir.session import materialize, resolve_output_folder
from chatweir.sources import channel_lists
from chatweir.sources.landed import SCHEMAS, read_table, scan_table
from chatweir.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_INSERT_ONLY_CATALOG_SCHEMA = f"{SCHEMAS['channel_catalog']}, merge_no bigint"
_CURRENT_CATALOG_SCHEMA = (
    "channel_id string, channel_name string, viewer_count bigint, follower_count bigint, "
    "change_kind string, bucket bigint"
)


def live_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all landed pages into a history of live channels and their viewer counts."""
    return listings.flatten_listings(read_table(spark, data_dir, "live_pages"))


def latest_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported follower count for each channel."""
    return listings.get_latest_follower_counts(
        read_table(spark, data_dir, "follower_pages")
    )


def total_viewers_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count platform-wide concurrent viewers per crawl round."""
    return listings.count_viewers_per_round(read_table(spark, data_dir, "live_pages"))


def crawl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each crawl to identify partial snapshots."""
    return listings.compute_crawl_health(read_table(spark, data_dir, "live_pages"))


def channel_live_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each channel's listings into live shows, with peak and mean viewer counts."""
    return listings.sessionize_live_shows(read_table(spark, data_dir, "live_pages"))


def channel_follower_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalog channels by follower count and flag those that meet the collection threshold."""
    return catalog.rank_by_followers(read_table(spark, data_dir, "channel_catalog"))


def refresh_live_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the live channel snapshot with the latest crawl round and log any page failures."""
    folder = resolve_output_folder(spark, output_dir)
    pages = _read_latest_pages(spark, data_dir)
    failures_by_status = dict(
        pages.filter(~col("good")).groupBy("http_status").count().collect()
    )
    if failures_by_status:
        log.warning(
            "the snapshot is partial; failed or unreadable pages by HTTP status: %s",
            failures_by_status,
        )
    channel_lists.write_snapshot(listings.build_live_snapshot(pages), folder)
    return channel_lists.read_snapshot(spark, folder)


def follower_lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch live channels missing from the catalog into crawler lookup requests, 20 per request."""
    known_channels = read_table(spark, data_dir, "channel_catalog", missing_ok=True)
    return catalog.build_lookup_batches(
        listings.build_live_snapshot(_read_latest_pages(spark, data_dir)),
        known_channels,
    )


def refresh_channel_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    once_per_id: bool = False,
) -> DataFrame:
    """Refresh the snapshot and append its new channels to the catalog in ``output_dir``.

    The catalog is seeded from the landed catalog, or starts empty if there is none. Each merge that
    inserts rows adds a partition, and ``is_new`` flags the rows inserted by the current merge.
    """
    folder = resolve_output_folder(spark, output_dir)
    snapshot = refresh_live_snapshot(spark, data_dir, folder)
    table = VersionedTable(
        spark, f"{folder}/catalog", _INSERT_ONLY_CATALOG_SCHEMA, "merge_no"
    )
    if not table.exists():
        landed_catalog = read_table(spark, data_dir, "channel_catalog", missing_ok=True)
        table.append(landed_catalog.withColumn("merge_no", lit(0)))

    followers = latest_follower_counts(spark, data_dir)
    inserts = catalog.build_catalog_inserts(
        table.read(), snapshot, followers, once_per_id
    )
    insert_count = inserts.count()
    merge_no = max(table.partitions(), default=0) + 1
    if insert_count:
        table.append(inserts.withColumn("merge_no", lit(merge_no)))
    log.info("added %d channels to the catalog", insert_count)
    return (
        table.read().withColumn("is_new", col("merge_no") == merge_no).drop("merge_no")
    )


def catalog_refresh_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each channel's current name, viewer count and follower count, writing only changes.

    The table is seeded from the landed catalog. ``change_kind`` records the latest change to each row.
    """
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/current_catalog",
        _CURRENT_CATALOG_SCHEMA,
        "bucket",
    )
    landed_catalog = catalog.deduplicate_catalog(
        read_table(spark, data_dir, "channel_catalog", missing_ok=True)
    )
    table.fill_if_absent(
        landed_catalog.select(
            "*", lit("unchanged").alias("change_kind"), key_bucket("channel_id")
        )
    )

    listing_history = live_listing_history(spark, data_dir)
    followers = latest_follower_counts(spark, data_dir)
    changes = catalog.upsert_catalog(table.read(), listing_history, followers).filter(
        col("change_kind") != "unchanged"
    )
    table.upsert(
        materialize(changes.select("*", key_bucket("channel_id"))), ["channel_id"]
    )
    return table.read().drop("bucket")


def _read_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = listings.get_latest_crawl_pages(scan_table(spark, data_dir, "live_pages"))
    return materialize(listings.parse_live_pages(pages))
