"""The chat table in a relational database, written and read by the executors over JDBC."""

import logging
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, timestamp_seconds

from chatweir.operators.records import CONTENT

log = logging.getLogger(__name__)

# Column size limits: code points for channel_name, chat_type and nickname; UTF-8 bytes for msg.
MAX_NAME_LENGTH = 255
MAX_MESSAGE_BYTES = 65_535

# IDs are stored as zero-padded strings because not every database supports this numeric precision.
_ID_DIGITS = 38
_INSERT_ATTEMPTS = 3

# (short string, timestamp, message) types per dialect. Derby only accepts Spark's null strings in CLOB columns.
_COLUMN_TYPES = {
    "mysql": (
        f"VARCHAR({MAX_NAME_LENGTH}) CHARACTER SET utf8mb4",
        "DATETIME",
        "TEXT CHARACTER SET utf8mb4",
    ),
    "postgresql": (f"VARCHAR({MAX_NAME_LENGTH})", "TIMESTAMPTZ", "TEXT"),
    "derby": ("CLOB", "TIMESTAMP", "CLOB"),
}


@dataclass(frozen=True)
class ChatDatabase:
    """A chat table accessed over JDBC by at most ``connections`` concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "chat_messages"
    connections: int = 5

    @property
    def product(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    def create_statement(self) -> str:
        """Return the CREATE TABLE statement in this database's SQL dialect."""
        if self.product not in _COLUMN_TYPES:
            raise ValueError(f"expected a JDBC URL for one of {sorted(_COLUMN_TYPES)}")
        name_type, ts_type, msg_type = _COLUMN_TYPES[self.product]
        return (
            f"CREATE TABLE {self.table} (id VARCHAR({_ID_DIGITS}) NOT NULL PRIMARY KEY, "
            f"channel_name {name_type}, ts {ts_type}, chat_type {name_type}, nickname {name_type}, msg {msg_type})"
        )

    def create_if_absent(self) -> None:
        """Create the table if needed, using JDBC directly because Spark's writer cannot define a primary key."""
        statement = self.create_statement()
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        try:
            metadata = connection.getMetaData()
            table_name = (
                self.table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.table
            )
            if not metadata.getTables(
                connection.getCatalog(), connection.getSchema(), table_name, None
            ).next():
                connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def insert_missing(self, messages: DataFrame) -> None:
        """Insert the decoded topic records whose ``id`` is not already in the table.

        Tasks commit independently, so a failed batch or a lost executor can leave a partial write.
        Anti-joining against existing IDs makes retries and batch replays idempotent.
        """
        rows = messages.withColumn(
            "id", lpad(col("id").cast("string"), _ID_DIGITS, "0")
        )
        id_ranges = (
            rows.groupBy("topic_partition").agg(F.min("id"), F.max("id")).collect()
        )
        filters = [
            f"id BETWEEN '{min_id}' AND '{max_id}'" for _, min_id, max_id in id_ranges
        ]
        if not filters:
            return
        predicates = [
            " OR ".join(filters[i :: self.connections])
            for i in range(min(self.connections, len(filters)))
        ]
        for attempt in range(1, _INSERT_ATTEMPTS + 1):
            try:
                existing = self.spark.read.jdbc(
                    self.url, self.table, predicates=predicates
                )
                missing = rows.join(existing.select("id"), "id", "left_anti").select(
                    existing.columns
                )
                writer = missing.write.options(
                    numPartitions=self.connections, batchsize=5000
                )
                writer.jdbc(self.url, self.table, mode="append")
                return
            except Py4JJavaError:
                if attempt == _INSERT_ATTEMPTS:
                    raise
                log.warning("insert into %s failed on attempt %d", self.table, attempt)

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned by ``ts``. Filters are pushed down to the database."""
        rows = self._scan("ts")
        if self.product != "derby":
            return rows
        # Derby cannot compare CLOB columns. Wrapping them in a no-op expression blocks predicate
        # pushdown on those columns, while timestamp filters are still pushed down.
        return rows.withColumns({name: concat(name, lit("")) for name in CONTENT})

    def read_inherited(self) -> DataFrame:
        """Read a legacy table, range-partitioned by ``id``, and map it to the stored chat schema.

        The legacy schema stores the channel in ``channelName`` and UTC times in a timezone-naive ``timestamp``.
        """
        since_epoch = col("timestamp") - lit("1970-01-01").cast("timestamp_ntz")
        return self._scan("id", preferTimestampNTZ=True).select(
            col("id").cast("bigint"),
            col("channelname").alias("channel_name"),
            timestamp_seconds(since_epoch.cast("decimal(18, 6)")).alias("ts"),
            "chat_type",
            "nickname",
            "msg",
        )

    def _scan(self, column: str, **options: bool) -> DataFrame:
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.table}) span"
        bounds = self.spark.read.jdbc(self.url, bounds_query)
        lower_bound, upper_bound = bounds.select(
            [col(name).cast("string") for name in bounds.columns]
        ).first()
        reader = self.spark.read.options(fetchsize=5000, **options)
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn=column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        rows = reader.jdbc(self.url, self.table)
        return rows.toDF(*[name.lower() for name in rows.columns])


def embedded_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of a Derby database in ``folder``, for local runs. Only this process can access it."""
    location = urlparse(folder)
    if location.scheme not in ("", "file"):
        raise ValueError(
            "an embedded database needs a local folder; give the JDBC URL of a shared one"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:{location.path}/database;create=true"
