"""Jobs that build the data marts used by the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from chatweir.functions.times import local_date, local_date_bounds, utc_date
from chatweir.operators import frames, listings, marts
from chatweir.operators.audits import STORED_CONTENT_COLUMNS
from chatweir.operators.records import CONTENT, decode_records
from chatweir.operators.search import stored_between
from chatweir.plans import catalog, collection
from chatweir.session import materialize, resolve_output_folder
from chatweir.sources.chat_table import read_chat
from chatweir.sources.landed import read_table
from chatweir.sources.outputs import overwrite_date_partitions
from chatweir.sources.topic import open_topic
from chatweir.sources.versioned import VersionedTable

_CHANNEL_DAY_KEYS = ["channel_name", "local_date"]
_CHANNEL_DAY_SCHEMA = (
    "channel_name string, local_date date, message_count bigint, donation_count bigint, "
    "chatter_count bigint, last_ts timestamp"
)


def chat_log_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full chat log (text, sender, badges, timestamps, live show), partitioned by UTC collection date."""
    raw_frames = read_table(spark, data_dir, "chat_frames")
    messages = frames.frames_to_chat(
        raw_frames, collection.channel_names(spark, data_dir)
    ).select(
        "frame_id",
        "item_pos",
        "channel_id",
        *CONTENT,
        "sent_at",
        "received_at",
        "verified",
        "subscribed",
    )
    enriched_log = marts.with_live_show(
        messages, catalog.live_listing_history(spark, data_dir)
    )
    log_with_date = enriched_log.withColumn("collected_on", utc_date("received_at"))
    output = overwrite_date_partitions(
        log_with_date,
        resolve_output_folder(spark, output_dir),
        "chat_log",
        "collected_on",
        "channel_id",
    )
    return output.drop("collected_on")


def show_chat_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each live show's chat alongside its title and viewer counts."""
    pages = read_table(spark, data_dir, "live_pages")
    items = frames.extract_valid_items(read_table(spark, data_dir, "chat_frames"))
    unique_listings = materialize(
        listings.deduplicate_listings(listings.flatten_listings(pages))
    )
    return marts.build_show_recaps(
        items, unique_listings, listings.sessionize_live_shows(pages, unique_listings)
    )


def chatter_daily_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write the daily mart where chatters look up their own chat. If ``day`` is set, rebuild only that local date."""
    folder = resolve_output_folder(spark, output_dir)
    if day is None:
        chat = read_chat(spark, data_dir)
    else:
        chat = stored_between(
            read_chat(spark, data_dir, local_date_bounds(day, day)),
            *local_date_bounds(day, day),
        )
    return overwrite_date_partitions(
        marts.chatter_days(chat),
        folder,
        "chatter_days",
        "local_date",
        "nickname",
        only=day,
    )


def channel_daily_mart_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Build daily channel statistics from stored chat, then upsert updates from the topic.

    Distinct chatter counts are not additive, so days with new records are recomputed. Stored chat is
    reprocessed only from the mart's latest date onward, or from ``since`` after a backfill. The job is
    idempotent. Topic retention must cover all records newer than the stored chat.
    """
    mart = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/channel_days",
        _CHANNEL_DAY_SCHEMA,
        "local_date",
    )
    chat = read_chat(spark, data_dir)
    mart.fill_if_absent(marts.channel_days(chat))

    recent_chat = decode_records(open_topic(topic, data_dir).read(spark)).select(
        *STORED_CONTENT_COLUMNS
    )
    high_watermark_micros, last_day = chat.agg(
        unix_micros(F.max("ts")), local_date(F.max("ts"))
    ).first()
    if last_day is not None:
        first_day = min(
            last_day,
            since or last_day,
            max(mart.partitions(), default=date(1970, 1, 1)),
        )
        chat_to_reprocess = stored_between(
            chat, *local_date_bounds(first_day, last_day)
        ).select(*STORED_CONTENT_COLUMNS)
        recent_chat = chat_to_reprocess.union(
            recent_chat.filter(unix_micros("ts") > high_watermark_micros)
        )
    mart.upsert(
        materialize(marts.channel_days(recent_chat).subtract(mart.read())),
        _CHANNEL_DAY_KEYS,
    )
    return mart.read()
