"""Helpers for running a streaming query and merging its micro-batches into a table.

Chat can arrive arbitrarily late, and a watermark would drop it. Without one, Spark's state store
grows without bound. The jobs in this package therefore keep their state in the table they maintain.
Small count tables are partitioned by hour, and a batch rewrites the affected partitions. Tables with a row
per message, session or channel are append-only (:mod:`chatweir.streaming.ledger`).
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chatweir.functions.times import HOUR, MINUTE, window_index
from chatweir.session import cached
from chatweir.sources.versioned import (
    Transform,
    ConcurrentModificationError,
    Partition,
    VersionedTable,
)

log = logging.getLogger(__name__)

# Replaced files are retained this long for readers that are still on an earlier version.
READER_GRACE_SECONDS = 10 * MINUTE
APPENDS_PER_COMPACTION = 8
_REPORT_INTERVAL_SECONDS = 5


def hour_partition(ts: Column | str) -> Column:
    """Return the ``hour`` partition column of a streaming table for the timestamp ``ts``."""
    return window_index(ts, HOUR).alias("hour")


def run(writer: DataStreamWriter, checkpoint: str, interval: str | None = None) -> None:
    """Trigger a batch every ``interval`` until stopped or, with no interval, process the available input.

    Observed metrics are logged for every batch. A failed batch raises an exception.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    last_logged_batch, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_logged_batch and progress.observedMetrics:
                    last_logged_batch = progress.batchId
                    metrics = {
                        name: row.asDict()
                        for name, row in progress.observedMetrics.items()
                    }
                    log.info("batch %d: %s", last_logged_batch, metrics)
    finally:
        query.stop()


def maintain_table(
    table: VersionedTable,
    stream: DataFrame,
    prepare_batch: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    combine: Transform = lambda df: df,
    beside: Sequence[VersionedTable] = (),
) -> DataFrame:
    """Call ``write_batch(prepare_batch(batch), batch_id)`` per batch; return the table with ``combine`` applied.

    The table and the auxiliary tables in ``beside`` are compacted after each batch and vacuumed when the stream ends.
    The checkpoint is stored inside the table's folder, because neither is valid without the other.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(prepare_batch(batch)) as prepared:
            write_batch(prepared, batch_id)
        compact_and_vacuum(table, combine)
        for auxiliary_table in beside:
            compact_and_vacuum(auxiliary_table)

    try:
        run(
            stream.writeStream.foreachBatch(process_batch),
            f"{table.path}/checkpoint",
            interval,
        )
    finally:
        for output_table in (table, *beside):
            output_table.sweep()
    return combine(table.read())


def compact_and_vacuum(
    table: VersionedTable, combine: Transform = lambda df: df
) -> None:
    """Compact a streaming table's small files and delete replaced files past the grace period."""
    try:
        table.merge_appends(APPENDS_PER_COMPACTION, combine)
    except ConcurrentModificationError:
        log.info("another job has rewritten the appends to %s first", table.path)
    table.sweep(READER_GRACE_SECONDS)


def upsert_counts(
    table: VersionedTable, counts: DataFrame, keys: list[str], batch_id: int
) -> set[Partition]:
    """Add a batch's ``counts`` to the existing counts with the same keys; return the affected partitions."""
    group_cols = [*keys, table.partition_by]
    measures = [name for name in counts.columns if name not in group_cols]

    def merge_counts(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(counts)
            .groupBy(*group_cols)
            .sum(*measures)
            .toDF(*group_cols, *measures)
        )

    affected_partitions = table.partitions_of(counts)
    table.rewrite(affected_partitions, merge_counts, batch_id)
    return affected_partitions
