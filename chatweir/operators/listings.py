"""Parse raw responses from the platform's web API: paginated live channels and follower counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    when,
)

from chatweir.operators.documents import with_parsed_json
from chatweir.operators.joins import join_lookup
from chatweir.operators.ordering import first_per_group, last_per_group, number_rows

HTTP_OK = 200
LISTING_ORDER = ["page_id", "item_pos"]

_LISTING_SCHEMA = "struct<channelId: string, channelName: string, concurrentUserCount: bigint, liveTitle: string>"
_LIVE_CONTENT_SCHEMA = (
    f"struct<data: array<{_LISTING_SCHEMA}>, page: struct<next: string>>"
)
_FOLLOWER_CONTENT_SCHEMA = (
    "struct<data: array<struct<channelId: string, followerCount: bigint>>>"
)


def parse_responses(responses: DataFrame, content_schema: str) -> DataFrame:
    """Replace ``body`` with its parsed ``content`` and a ``good`` flag (status 200 and a valid JSON object)."""
    body = when(col("http_status") == HTTP_OK, col("body"))
    parsed = with_parsed_json(
        responses, "_body", body, f"struct<content: {content_schema}>"
    )
    columns = {"good": col("_body").isNotNull(), "content": col("_body.content")}
    return parsed.withColumns(columns).drop("_body", "body")


def parse_live_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate and parse listing pages, which may have been ingested more than once."""
    return parse_responses(pages.distinct(), _LIVE_CONTENT_SCHEMA)


def flatten_listings(pages: DataFrame) -> DataFrame:
    """Return one row per listing on a valid page, keeping null ids and duplicate channels."""
    return _explode_listings(parse_live_pages(pages))


def _explode_listings(parsed_pages: DataFrame) -> DataFrame:
    entries = parsed_pages.select(
        "page_id", "round_at", posexplode("content.data").alias("item_pos", "listing")
    )
    return entries.filter(col("listing").isNotNull()).select(
        *LISTING_ORDER,
        "round_at",
        col("listing.channelId").alias("channel_id"),
        col("listing.channelName").alias("channel_name"),
        col("listing.concurrentUserCount").alias("viewer_count"),
        col("listing.liveTitle").alias("live_title"),
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the first listing per channel and crawl round, dropping rows with a null ``channel_id``."""
    return first_per_group(
        listings.dropna(subset="channel_id"), ["round_at", "channel_id"], LISTING_ORDER
    )


def get_latest_crawl_pages(pages: DataFrame) -> DataFrame:
    """Return the pages from the latest crawl round."""
    return pages.filter(col("round_at") == pages.select(F.max("round_at")).scalar())


def build_live_snapshot(parsed_pages: DataFrame) -> DataFrame:
    """Return the live channels from parsed pages, numbered by ``seq`` in listing order."""
    numbered = number_rows(
        _explode_listings(parsed_pages).drop("round_at", "live_title"),
        LISTING_ORDER,
        "seq",
    )
    return numbered.select("seq", "channel_id", "channel_name", "viewer_count")


def total_viewers(snapshot: DataFrame) -> DataFrame:
    """Return a single row with the snapshot's total concurrent viewers (0 if it is empty)."""
    return snapshot.agg(coalesce(F.sum("viewer_count"), lit(0)).alias("total_viewers"))


def get_latest_follower_counts(follower_pages: DataFrame) -> DataFrame:
    """Return the latest follower count for each channel. Incomplete entries are skipped individually."""
    entries = (
        parse_responses(follower_pages, _FOLLOWER_CONTENT_SCHEMA)
        .select(
            "fetched_at",
            "page_id",
            posexplode("content.data").alias("item_pos", "entry"),
        )
        .select("fetched_at", *LISTING_ORDER, "entry.*")
        .withColumnsRenamed(
            {"channelId": "channel_id", "followerCount": "follower_count"}
        )
        .dropna(subset=["channel_id", "follower_count"])
    )
    latest = last_per_group(entries, ["channel_id"], ["fetched_at", *LISTING_ORDER])
    return latest.select("channel_id", "follower_count", "fetched_at")


def count_viewers_per_round(pages: DataFrame) -> DataFrame:
    """Count listings, channels and viewers per crawl round, including rounds where every page failed."""
    entries = parse_live_pages(pages).select(
        "round_at", explode_outer("content.data").alias("listing")
    )
    return entries.groupBy("round_at").agg(
        count("listing").alias("listing_count"),
        count_distinct("listing.channelId").alias("channel_count"),
        coalesce(F.sum("listing.concurrentUserCount"), lit(0)).alias("total_viewers"),
    )


def compute_crawl_health(pages: DataFrame) -> DataFrame:
    """Count pages and listings per crawl, and derive its ``outcome`` from the last page."""
    page_outcome = (
        when(col("http_status") != HTTP_OK, "http_error")
        .when(~col("good"), "bad_body")
        .when(col("content.page.next") != "", "unfinished")
        .otherwise("complete")
    )
    page_listing_count = coalesce(array_size(array_compact("content.data")), lit(0))
    return (
        parse_live_pages(pages)
        .groupBy("crawl_id")
        .agg(
            F.min("round_at").alias("round_at"),
            count("*").alias("page_count"),
            count_if(~col("good")).alias("bad_page_count"),
            F.sum(page_listing_count).alias("listing_count"),
            max_by(page_outcome, "page_id").alias("outcome"),
        )
    )


def sessionize_live_shows(
    pages: DataFrame, deduped_listings: DataFrame | None = None
) -> DataFrame:
    """Sessionize listings into live shows: runs of consecutive crawl rounds in which a channel was listed.

    Pass ``deduped_listings`` to reuse an existing :func:`deduplicate_listings` result for ``pages``.
    """
    if deduped_listings is None:
        deduped_listings = deduplicate_listings(flatten_listings(pages))
    rounds = number_rows(pages.select("round_at").distinct(), ["round_at"], "round_no")
    # A channel has one row per crawl round here, so the window is bounded by the crawl schedule.
    listing_no = row_number().over(Window.partitionBy("channel_id").orderBy("round_no"))
    return (
        join_lookup(deduped_listings, rounds, ["round_at"], salt_by="channel_id")
        .withColumn("_run", col("round_no") - listing_no)
        .groupBy("channel_id", "_run")
        .agg(
            F.min("round_at").alias("first_round"),
            F.max("round_at").alias("last_round"),
            count("*").cast("int").alias("round_count"),
            F.max("viewer_count").alias("peak_viewers"),
            avg("viewer_count").alias("mean_viewers"),
            min_by("live_title", "round_at").alias("live_title"),
        )
        .drop("_run")
    )
