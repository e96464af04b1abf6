"""The stored chat table, which the consumer appends to and the maintenance jobs rewrite."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatweir.functions.times import resolve_as_of, utc_date
from chatweir.sources.database import ChatDatabase
from chatweir.sources.landed import read_table
from chatweir.sources.versioned import VersionedTable

SCHEMA = (
    "id decimal(38, 0), topic_partition bigint, topic_offset bigint, channel_name string, "
    "ts timestamp, chat_type string, nickname string, msg string, utc_date date"
)


def open_chat_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the chat table in ``folder``, partitioned by UTC date and sorted by channel and time once compacted."""
    return VersionedTable(
        spark, f"{folder}/chat_table", SCHEMA, "utc_date", ["channel_name", "ts", "id"]
    )


def to_table_schema(messages: DataFrame, table: VersionedTable) -> DataFrame:
    """Conform ``messages`` to the table schema. Messages not from the topic get a null partition and offset."""
    messages_with_date = messages.withColumn("utc_date", utc_date("ts"))
    return table.empty().unionByName(messages_with_date, allowMissingColumns=True)


def read_chat(
    spark: SparkSession,
    source: str,
    time_range: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Read stored chat messages from a JDBC URL or a folder.

    In a folder, the consumer's table takes precedence over the landed ``chat_messages`` table. ``time_range`` is
    only a pruning hint: the consumer table's date partitions outside it are neither listed nor read.
    """
    if source.startswith("jdbc:"):
        return ChatDatabase(spark, source).read()
    table = open_chat_table(spark, source)
    if not table.exists():
        return read_table(spark, source, "chat_messages")
    dates = table.partitions()
    if time_range:
        start_date, end_date = (resolve_as_of(bound).date() for bound in time_range)
        dates = {day for day in dates if day and start_date <= day <= end_date}
    return table.read(dates).drop("topic_partition", "topic_offset")
