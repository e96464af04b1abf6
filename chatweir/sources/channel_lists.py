"""Read and write JSON channel lists with the field names used by the platform and the collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    stack,
    struct,
    to_json,
    when,
)

JSON_NAMES = {
    "channel_name": "channelName",
    "channel_id": "channelId",
    "viewer_count": "concurrentUserCount",
    "follower_count": "followerCount",
}
_COLUMN_NAMES = {json_name: column for column, json_name in JSON_NAMES.items()}

_SNAPSHOT_SCHEMA = (
    "seq bigint, channelId string, channelName string, concurrentUserCount bigint"
)
_SHARDS_SCHEMA = f"{_SNAPSHOT_SCHEMA}, followerCount bigint, shard_pos int, shard int"


def write_snapshot(snapshot: DataFrame, folder: str) -> None:
    """Overwrite the live snapshot as JSON Lines. The ``seq`` field records the row order."""
    entries = snapshot.withColumnsRenamed(JSON_NAMES)
    entries.write.json(
        f"{folder}/live_snapshot", mode="overwrite", ignoreNullFields=False
    )


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the live snapshot written to ``folder`` by :func:`write_snapshot`."""
    entries = spark.read.json(
        f"{folder}/live_snapshot", schema=_SNAPSHOT_SCHEMA, mode="FAILFAST"
    )
    return entries.withColumnsRenamed(_COLUMN_NAMES)


def write_shards(assignments: DataFrame, shards: DataFrame, folder: str) -> None:
    """Overwrite all shard lists, writing one file under ``shards/shard=N`` per row of the single-column ``shards``.

    Each file is a JSON array in the format collectors load, with one entry per line in list order. An empty shard
    gets an empty array. A single task streams each file's lines, so no list has to fit in memory.
    """
    entry = struct(
        *[col(column).alias(name) for column, name in JSON_NAMES.items()],
        "seq",
        "shard_pos",
    )
    comma = when(col("shard_pos") > 1, ",").otherwise("")
    entries = assignments.select(
        "shard",
        "shard_pos",
        concat(comma, to_json(entry, {"ignoreNullFields": "false"})),
    )
    brackets = shards.select("*", stack(lit(2), lit(0), lit("["), lit(None), lit("]")))
    (
        entries.union(brackets)
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_last("shard_pos"))
        .drop("shard_pos")
        .write.partitionBy("shard")
        .option("partitionOverwriteMode", "static")
        .mode("overwrite")
        .text(shards_path(folder))
    )


def shards_path(folder: str) -> str:
    return f"{folder}/shards"


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lists written to ``folder`` by :func:`write_shards`. Filters on ``shard`` prune partitions."""
    entries = spark.read.json(
        shards_path(folder), schema=_SHARDS_SCHEMA, mode="FAILFAST", multiLine=True
    )
    return entries.withColumnsRenamed(_COLUMN_NAMES).select(
        "seq",
        "shard",
        "shard_pos",
        "channel_id",
        "channel_name",
        "viewer_count",
        "follower_count",
    )


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON array file as an unparsed ``(shard, body)`` row.

    The shard comes from the parent ``shard=N`` folder or, for manual files, from the last number in the file name.
    """
    shard_from_folder = regexp_extract(
        "_metadata.file_path", r"/shard=(-?\d+)/[^/]*$", 1
    ).try_cast("bigint")
    shard_from_name = regexp_extract("_metadata.file_name", r"(\d+)\D*$", 1).try_cast(
        "bigint"
    )
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        coalesce(shard_from_folder, shard_from_name).alias("shard"),
        col("value").alias("body"),
    )
