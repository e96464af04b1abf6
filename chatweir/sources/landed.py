"""Readers for the landed tables. Each table is a file or folder named ``NAME.parquet`` in the data folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from chatweir.session import repartition_if_needed
from chatweir.sources.files import Location

SCHEMAS = {
    "chat_messages": (
        "id bigint, channel_name string, ts timestamp, chat_type string, nickname string, msg string"
    ),
    "chat_topic": "topic_offset bigint, topic_partition bigint, published_at timestamp, payload binary",
    "chat_frames": "frame_id bigint, channel_id string, shard bigint, received_at timestamp, frame string",
    "channel_lookups": (
        "lookup_id bigint, channel_id string, fetched_at timestamp, http_status int, body string"
    ),
    "live_pages": "page_id bigint, crawl_id bigint, round_at timestamp, http_status int, body string",
    "follower_pages": "page_id bigint, fetched_at timestamp, http_status int, body string",
    "channel_catalog": (
        "seq bigint, channel_id string, channel_name string, viewer_count bigint, follower_count bigint"
    ),
    "shard_files": "shard bigint, body string",
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp, tab string, channel_name string, keyword string"
    ),
    "mood_labels": "message_id bigint, mood string",
}

_JSON_HEAVY_TABLES = {"chat_frames", "chat_topic", "live_pages"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema, without repartitioning."""
    # Collectors publish each batch as a subfolder of the topic folder.
    nested = table == "chat_topic"
    return spark.read.schema(SCHEMAS[table]).parquet(
        table_path(data_dir, table), recursiveFileLookup=nested
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, missing_ok: bool = False
) -> DataFrame:
    """Read a landed table, repartitioning JSON-heavy tables if needed so they are parsed in parallel.

    With ``missing_ok``, return an empty DataFrame if the table does not exist.
    """
    if missing_ok and not Location(spark, table_path(data_dir, table)).exists():
        return create_empty_df(spark, SCHEMAS[table])
    df = scan_table(spark, data_dir, table)
    return repartition_if_needed(df) if table in _JSON_HEAVY_TABLES else df


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read a landed table as a stream, with at most ``max_files`` files per micro-batch."""
    return stream_parquet(spark, table_path(data_dir, table), SCHEMAS[table], max_files)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream a Parquet file or folder from the beginning, including subfolders if ``nested`` is set."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", nested)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not Location(spark, path).is_file():
        return reader.parquet(path)
    # The file stream source requires a folder or a glob, so use a glob that matches only this file.
    stream = reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", path))
    return repartition_if_needed(stream, spark.read.schema(schema).parquet(path))


def read_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``length`` in bytes of each data file under ``path``, without opening the files."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("length")
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
