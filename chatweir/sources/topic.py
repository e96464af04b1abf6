"""The chat topic, backed by Kafka or by a Parquet folder that emulates it.

Both carry envelopes with ``topic_partition``, ``topic_offset``, ``published_at``, ``payload`` and a
``headers`` map. Kafka brokers assign their own offsets. A folder topic preserves the partitions and
offsets of bulk-published records, and assigns offsets to streamed records in each micro-batch.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    map_entries,
    map_from_arrays,
    reverse,
    transform,
)

from chatweir.operators.joins import join_lookup
from chatweir.operators.ordering import number_rows
from chatweir.session import cached, repartition_if_needed
from chatweir.sources.files import Location
from chatweir.sources.landed import SCHEMAS, create_empty_df, stream_parquet, table_path

ENVELOPE_SCHEMA = f"{SCHEMAS['chat_topic']}, headers map<string, string>"

_POSITION_COLUMNS = ["topic_partition", "topic_offset"]
_LAST_OFFSETS_SCHEMA = "topic_partition bigint, last_offset bigint"


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained envelopes as a batch."""

    def stream(self, spark: SparkSession, rate_limit: int | None = None) -> DataFrame:
        """Stream envelopes from the earliest offsets, capping each micro-batch at ``rate_limit``."""

    def stream_from_latest(
        self, spark: SparkSession, consumer_dir: str, rate_limit: int | None = None
    ) -> DataFrame:
        """Stream only the envelopes published after the consumer using ``consumer_dir`` first started."""

    def publish(self, envelopes: DataFrame) -> None:
        """Publish envelopes in bulk. A folder topic skips any (partition, offset) it already contains."""

    def publish_batch(self, envelopes: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch ordered by ``topic_offset``, which may be of any sortable type.

        Replays are idempotent for a folder topic but create duplicates in Kafka. A folder topic supports
        only one streaming publisher.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. The rate limit is in files per micro-batch."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return repartition_if_needed(self._scan(spark))

    def stream(self, spark: SparkSession, rate_limit: int | None = None) -> DataFrame:
        return stream_parquet(
            spark, self.path, ENVELOPE_SCHEMA, rate_limit, nested=True
        )

    def stream_from_latest(
        self, spark: SparkSession, consumer_dir: str, rate_limit: int | None = None
    ) -> DataFrame:
        offsets_dir = Location(spark, f"{consumer_dir}/skipped")
        if not offsets_dir.exists():
            if Location(spark, f"{consumer_dir}/checkpoint").exists():
                return self.stream(spark, rate_limit)
            staging_dir = Location(spark, consumer_dir).new_folder("_draft")
            last_offsets = self._scan(spark).groupBy("topic_partition")
            last_offsets.agg(F.max("topic_offset").alias("last_offset")).write.parquet(
                staging_dir.path, mode="append"
            )
            staging_dir.publish_as(offsets_dir)
        last_offsets = spark.read.schema(_LAST_OFFSETS_SCHEMA).parquet(offsets_dir.path)
        joined = join_lookup(
            self.stream(spark, rate_limit),
            last_offsets,
            ["topic_partition"],
            "left",
            salt_by="topic_offset",
        )
        return joined.filter("last_offset IS NULL OR topic_offset > last_offset").drop(
            "last_offset"
        )

    def publish(self, envelopes: DataFrame) -> None:
        spark = envelopes.sparkSession
        if Location(spark, self.path).names():
            envelopes = envelopes.join(
                self._scan(spark), _POSITION_COLUMNS, "left_anti"
            )
        envelopes.write.parquet(self.path, mode="append")

    def publish_batch(self, envelopes: DataFrame, batch_id: int) -> None:
        # Each batch is committed atomically as a folder that also stores every partition's last offset.
        spark = envelopes.sparkSession
        topic_dir = Location(envelopes.sparkSession, self.path)
        batch_dir, previous_dir = (
            topic_dir / f"batch-{number:09d}" for number in (batch_id, batch_id - 1)
        )
        if batch_dir.exists():
            return
        if not batch_id and topic_dir.names():
            raise ValueError(f"{self.path} holds records of another publisher")
        last_offsets = (
            spark.read.schema(_LAST_OFFSETS_SCHEMA).parquet(
                f"{previous_dir.path}/_state/ends"
            )
            if batch_id
            else create_empty_df(spark, _LAST_OFFSETS_SCHEMA)
        )
        with cached(envelopes):
            numbered = number_rows(envelopes, _POSITION_COLUMNS, "number")
        batch_stats = numbered.groupBy("topic_partition").agg(
            F.min("number").alias("first"), count("*").alias("added")
        )
        offset_ranges = batch_stats.join(
            last_offsets, "topic_partition", "full"
        ).fillna({"last_offset": -1, "added": 0})
        offset = col("last_offset") + 1 + col("number") - col("first")
        with_offsets = join_lookup(
            numbered, offset_ranges, ["topic_partition"], salt_by="number"
        ).withColumn("topic_offset", offset)

        staging_dir = topic_dir.new_folder("_draft")
        with_offsets.select(envelopes.columns).write.parquet(
            staging_dir.path, mode="append"
        )
        last_offsets = offset_ranges.selectExpr(
            "topic_partition", "last_offset + added AS last_offset"
        )
        last_offsets.write.parquet(f"{staging_dir.path}/_state/ends")
        staging_dir.publish_as(batch_dir)

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. The rate limit is in records per micro-batch."""

    brokers: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka")
            .options(**self._connection, subscribe=self.name)
            .load()
        )

    def stream(self, spark: SparkSession, rate_limit: int | None = None) -> DataFrame:
        return self._stream(spark, self.stream_options("earliest", rate_limit))

    def stream_from_latest(
        self, spark: SparkSession, consumer_dir: str, rate_limit: int | None = None
    ) -> DataFrame:
        return self._stream(spark, self.stream_options("latest", rate_limit))

    def stream_options(
        self, starting_offsets: str, rate_limit: int | None
    ) -> dict[str, str]:
        """Build the Kafka source options. An existing checkpoint takes precedence over ``starting_offsets``."""
        limit_options = (
            {} if rate_limit is None else {"maxOffsetsPerTrigger": str(rate_limit)}
        )
        return (
            self._connection
            | {"subscribe": self.name, "startingOffsets": starting_offsets}
            | limit_options
        )

    def publish(self, envelopes: DataFrame) -> None:
        to_kafka(envelopes).write.format("kafka").options(
            **self._connection, topic=self.name
        ).save()

    def publish_batch(self, envelopes: DataFrame, batch_id: int) -> None:
        self.publish(envelopes)

    def _stream(self, spark: SparkSession, options: dict[str, str]) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka(reader.options(**options).load())

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, "includeHeaders": "true"}


def open_topic(location: str | None, data_dir: str) -> Topic:
    """Open the topic at ``kafka://BROKERS/NAME`` or a folder path, defaulting to ``chat_topic`` in ``data_dir``."""
    location = location or table_path(data_dir, "chat_topic")
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    brokers, _, name = location.removeprefix("kafka://").partition("/")
    if not brokers or not name:
        raise ValueError(f"expected kafka://BROKERS/NAME, got {location!r}")
    return KafkaTopic(brokers, name)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the envelope schema."""
    # Kafka allows duplicate header keys; keep the last value for each key.
    reversed_headers = reverse("headers")
    keys = array_distinct(reversed_headers["key"])
    values = transform(
        keys,
        lambda key: F.filter(reversed_headers, lambda header: header["key"] == key)[0][
            "value"
        ],
    )
    return records.select(
        col("offset").alias("topic_offset"),
        col("partition").cast("bigint").alias("topic_partition"),
        col("timestamp").alias("published_at"),
        col("value").alias("payload"),
        map_from_arrays(keys, values.cast("array<string>")).alias("headers"),
    )


def to_kafka(envelopes: DataFrame) -> DataFrame:
    """Convert envelopes to unkeyed records for Spark's Kafka sink, which timestamps them at send time."""
    headers = map_entries("headers").cast("array<struct<key: string, value: binary>>")
    return envelopes.select(col("payload").alias("value"), headers.alias("headers"))
