"""Jobs that assign channels to collector shards and audit the deployed channel lists."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatweir.operators import deployment, listings, sharding
from chatweir.operators.catalog import MIN_FOLLOWERS, with_followers
from chatweir.operators.joins import join_lookup
from chatweir.operators.ordering import number_rows
from chatweir.operators.sharding import SHARD_COUNT
from chatweir.plans import catalog
from chatweir.session import resolve_output_folder
from chatweir.sources import channel_lists
from chatweir.sources.landed import read_table, scan_table
from chatweir.sources.outputs import write_dataset

log = logging.getLogger(__name__)


def build_shard_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = SHARD_COUNT,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Overwrite the shard files with the catalog channels that meet ``min_followers``, balanced by follower count."""
    folder = resolve_output_folder(spark, output_dir)
    channels = read_table(spark, data_dir, "channel_catalog")
    channel_lists.write_shards(
        sharding.assign_shards(channels, shards, min_followers),
        spark.range(shards),
        folder,
    )
    return channel_lists.read_shards(spark, folder)


def shard_summary(
    spark: SparkSession,
    data_dir: str,
    shards: int = SHARD_COUNT,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Return each shard's follower total, channel count and largest channel under a balanced assignment."""
    channels = read_table(spark, data_dir, "channel_catalog")
    return sharding.summarize_shards(
        sharding.assign_shards(channels, shards, min_followers), shards
    )


def shard_assign_per_round(
    spark: SparkSession,
    data_dir: str,
    shards: int = SHARD_COUNT,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Assign live channels to balanced shards, independently for each crawl round."""
    history = catalog.live_listing_history(spark, data_dir).select(
        "round_at", "channel_id", *listings.LISTING_ORDER
    )
    live = with_followers(
        listings.deduplicate_listings(history),
        catalog.latest_follower_counts(spark, data_dir),
    )
    assigned = sharding.assign_shards(
        live, shards, min_followers, listings.LISTING_ORDER, by=["round_at"]
    )
    return assigned.select(
        "round_at", "channel_id", "follower_count", "shard", "shard_pos"
    )


def listings_to_collectors_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = SHARD_COUNT,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Refresh the snapshot, catalog and shard lists in order, and return the channels each collector opens."""
    folder = resolve_output_folder(spark, output_dir)
    channels = catalog.refresh_channel_catalog(spark, data_dir, folder)
    viewers = listings.total_viewers(channel_lists.read_snapshot(spark, folder)).first()
    log.info("the snapshot has %d viewers", viewers.total_viewers)

    channel_lists.write_shards(
        sharding.assign_shards(channels, shards, min_followers),
        spark.range(shards),
        folder,
    )
    written = channel_lists.read_shards(spark, folder)
    for summary in sharding.summarize_shards(written, shards).take(shards):
        log.info("shard summary: %s", summary.asDict())
    return sharding.select_opened_channels(written).select(
        "shard", "shard_pos", "seq", "channel_id", "follower_count"
    )


def collector_channel_lists(
    spark: SparkSession,
    data_dir: str,
    shard: int | None = None,
    list_files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the channels each collector opens from its deployed list, optionally filtered to one ``shard``.

    Lists are read from the JSON files in the ``list_files`` folder if given, otherwise from the landed
    ``shard_files`` table. Every shard whose list fails to parse is written to ``unreadable_lists``.
    """
    files = _load_list_files(spark, data_dir, list_files)
    if shard is not None:
        files = files.filter(col("shard") == shard)
    _report_unreadable(files, resolve_output_folder(spark, output_dir))
    return _get_opened_channels(files).drop("viewer_count")


def redeploy_collectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_files: str | None = None,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Write a rebalanced list for each deployed collector and return the channels it must open, keep or close."""
    folder = resolve_output_folder(spark, output_dir)
    # The deployed lists may be read from the same files that this job overwrites.
    deployed = number_rows(
        _load_list_files(spark, data_dir, list_files), ["shard"], "number"
    )
    _report_unreadable(deployed, folder)

    channels = read_table(spark, data_dir, "channel_catalog")
    assigned = sharding.assign_shards(channels, max(deployed.count(), 1), min_followers)
    assigned = assigned.withColumn("number", col("shard") + 1).drop("shard")
    assigned = join_lookup(
        assigned, deployed.select("number", "shard"), ["number"], salt_by="seq"
    )
    channel_lists.write_shards(assigned, deployed.select("shard"), folder)
    written = channel_lists.read_list_files(spark, channel_lists.shards_path(folder))
    return deployment.diff_assignments(
        _get_opened_channels(deployed), _get_opened_channels(written)
    )


def catalog_from_lists(
    spark: SparkSession, data_dir: str, list_files: str | None = None
) -> DataFrame:
    """Build a catalog from JSON channel lists, to import a manually maintained catalog or restore a lost one."""
    return deployment.entries_to_catalog(
        deployment.explode_list_entries(_load_list_files(spark, data_dir, list_files))
    )


def shard_coverage_audit(
    spark: SparkSession, data_dir: str, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Find missing, duplicate and unnecessary channels in the deployed lists."""
    opened_channels = _get_opened_channels(read_table(spark, data_dir, "shard_files"))
    return deployment.audit_coverage(
        opened_channels, read_table(spark, data_dir, "channel_catalog"), min_followers
    )


def collector_live_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report covered live channels and viewers, and those with no frames received, per crawl round and collector."""
    files = read_table(spark, data_dir, "shard_files")
    pages = read_table(spark, data_dir, "live_pages")
    return deployment.compute_live_coverage(
        files,
        _get_opened_channels(files),
        pages,
        scan_table(spark, data_dir, "chat_frames"),
    )


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each collector's actual traffic with the channel and follower counts used to estimate it."""
    files = read_table(spark, data_dir, "shard_files")
    return deployment.compute_collector_load(
        files, _get_opened_channels(files), scan_table(spark, data_dir, "chat_frames")
    )


def _load_list_files(
    spark: SparkSession, data_dir: str, list_files: str | None
) -> DataFrame:
    if list_files:
        return channel_lists.read_list_files(spark, list_files)
    return read_table(spark, data_dir, "shard_files")


def _report_unreadable(files: DataFrame, folder: str) -> None:
    unreadable = (
        deployment.parse_shard_lists(files)
        .filter(col("entries").isNull())
        .select("shard")
    )
    if count := write_dataset(unreadable, folder, "unreadable_lists").count():
        log.warning(
            "%d shard files do not parse; they are listed in %s/unreadable_lists",
            count,
            folder,
        )


def _get_opened_channels(files: DataFrame) -> DataFrame:
    return sharding.select_opened_channels(deployment.explode_list_entries(files))
