"""Append-only, merge-on-read streaming tables, where the cost of a batch is proportional to its size.

A batch appends partial aggregates: counts, spans, or rows that may supersede earlier ones. A ``fold``
function merges them into one row per key. It is applied on read and during small-file compaction,
which keeps the number of stored rows close to the number of keys.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chatweir.sources.outputs import repartition_for_write
from chatweir.sources.versioned import Transform, VersionedTable
from chatweir.streaming.runner import maintain_table


@dataclass(frozen=True)
class AggregateTable:
    """A table of partial aggregates merged by ``fold``, which must be associative and commutative."""

    name: str
    schema: str
    fold: Transform

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the merged rows of the table in ``folder``. Filters on its key are pushed down to the scan."""
        return self.fold(self._table(spark, folder).read().drop("part"))

    def keep(
        self,
        stream: DataFrame,
        prepare_batch: Transform,
        folder: str,
        interval: str | None = None,
    ) -> DataFrame:
        """Append ``prepare_batch(batch)`` exactly once per batch; return the merged rows when the stream ends."""
        table = self._table(stream.sparkSession, folder)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            table.append(
                repartition_for_write(_with_single_partition(batch), "part"), batch_id
            )

        def combine(df: DataFrame) -> DataFrame:
            return _with_single_partition(self.fold(df.drop("part")))

        return maintain_table(
            table, stream, prepare_batch, write_batch, interval, combine
        ).drop("part")

    def _table(self, spark: SparkSession, folder: str) -> VersionedTable:
        return VersionedTable(
            spark, f"{folder}/{self.name}", f"{self.schema}, part int", "part"
        )


def read_stored_in_range(
    table: VersionedTable,
    column: str,
    batch: DataFrame,
    lower: Column,
    upper: Column,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Read the stored rows in the time range of ``batch``, skipping files outside it.

    For each partition in the batch, return the rows whose integer ``column`` is between the batch's
    minimum ``lower`` and maximum ``upper`` in that partition, inclusive. ``pending`` rows, which are about
    to be appended, are treated as stored, so that a batch need not read back its own writes.
    """
    if pending is None and not table.folders():
        return table.empty()
    bounds = (
        batch.groupBy(table.partition_by)
        .agg(F.min(lower), F.max(upper))
        .dropna()
        .collect()
    )
    filters = [
        (col(table.partition_by) == part) & col(column).between(start, end)
        for part, start, end in bounds
    ]
    stored = table.read({row[0] for row in bounds})
    return (stored if pending is None else stored.unionByName(pending)).filter(
        _any_of(filters)
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which stays shallow however many hours a batch covers."""
    if len(conditions) < 3:
        return reduce(operator.or_, conditions, lit(False))
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _with_single_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("part", lit(0))
