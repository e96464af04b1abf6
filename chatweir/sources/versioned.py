"""Partitioned Parquet tables with atomic commits.

Plain Parquet cannot replace rows safely: a failure in the middle of an overwrite loses them. Here Spark
writes every change to a new folder under ``data/``, and a numbered manifest under ``versions/`` then
lists the folders that make up the table. Until that manifest exists, readers see the previous snapshot.
"""

import json
import logging
import re
import time
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, lit

from chatweir.sources.files import Location, OwnFile, OwnFolder
from chatweir.sources.landed import create_empty_df
from chatweir.sources.outputs import repartition_for_write

log = logging.getLogger(__name__)

Partition = date | int | None
Transform = Callable[[DataFrame], DataFrame]

MAX_ROWS_PER_FILE = 4_000_000
# Each run retains this many of its own manifests, for readers that have just listed them.
RETAINED_VERSIONS = 10


class ConcurrentModificationError(RuntimeError):
    """Another job replaced the rows that this one was rewriting. Nothing was committed."""


class VersionedTable:
    """A table partitioned by one date or integer column, whose rewrites are sorted by ``cluster_by``.

    A write may include the ``batch_id`` of the source stream. The id is committed with the rows, which
    makes the write idempotent: a batch replayed after a restart is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._data = Location(spark, f"{path}/data")
        self._versions = Location(spark, f"{path}/versions")
        self._state = {"version": 0, "folders": [], "batch_id": -1}
        self._written: dict[str, OwnFolder] = {}
        self._replaced_at: dict[str, float] = {}
        self._own_versions: deque[OwnFile] = deque()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest()["version"] > 0

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_df(self.spark, self.schema)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the latest snapshot, all partitions by default. Filters on the partition column also prune."""
        return self._read(self.folders(partitions))

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """List the active folders under ``data/``, optionally limited to ``partitions``."""
        folders = self._latest()["folders"]
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return set(map(_parse_partition, self.folders()))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` with its current partitioning, without a shuffle."""
        if not self._holds(batch_id):
            self._commit(self._write(df, "append"), [], batch_id)

    def fill_if_absent(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self.append(repartition_for_write(df, self.partition_by))

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Transform,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``transform`` applied to their rows. Other files are not touched."""
        if not self._holds(batch_id) and partitions:
            self._replace(self.folders(partitions), transform, "rewrite", batch_id)

    def compact(self) -> None:
        """Compact the partitions that have been appended to since their last rewrite."""
        appended = {
            _parse_partition(folder)
            for folder in self.folders()
            if _parse_compaction_tier(folder) is not None
        }
        self.rewrite(appended, lambda df: df)

    def merge_appends(self, fan_in: int, combine: Transform = lambda df: df) -> None:
        """Run tiered compaction: merge a partition's folders into the next tier once a tier has ``fan_in``.

        After n appends, a partition has O(log n) folders, and a row has been written O(log n) times.
        """
        tier = 0
        while tier <= max(
            (_parse_compaction_tier(folder) or 0 for folder in self.folders()),
            default=0,
        ):
            by_partition = defaultdict(list)
            for folder in self._state["folders"]:
                if _parse_compaction_tier(folder) == tier:
                    by_partition[_parse_partition(folder)].append(folder)
            tier += 1
            if to_merge := [
                folder
                for group in by_partition.values()
                if len(group) >= fan_in
                for folder in group
            ]:
                self._replace(to_merge, combine, f"merge{tier}")

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert ``df``, replacing rows with the same ``keys``. The keys must determine the partition."""

        def apply_updates(existing: DataFrame) -> DataFrame:
            combined = existing.withColumn("_new", lit(False)).unionByName(
                df.withColumn("_new", lit(True))
            )
            has_update = bool_or("_new").over(Window.partitionBy(*keys))
            return (
                combined.withColumn("_kept", col("_new") == has_update)
                .filter("_kept")
                .select(existing.columns)
            )

        self.rewrite(self.partitions_of(df), apply_updates, batch_id)

    def sweep(self, grace_seconds: float = 0) -> None:
        """Vacuum the folders that this run wrote and that were replaced at least ``grace_seconds`` ago.

        Obsolete folders written by an earlier run are only logged.
        """
        for folder, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() - replaced_at < grace_seconds:
                continue
            del self._replaced_at[folder]
            if folder not in self._written:
                log.warning(
                    "%s/%s is no longer part of the table and can be deleted",
                    self._data.path,
                    folder,
                )
            elif (write_folder := self._written.pop(folder)) in self._written.values():
                write_folder.remove(folder.rpartition("/")[2])
            else:
                write_folder.discard()

    def _replace(
        self,
        folders: list[str],
        transform: Transform,
        operation: str,
        batch_id: int | None = None,
    ) -> None:
        df = transform(self._read(folders))
        if self.cluster_by:
            df = df.orderBy(self.partition_by, *self.cluster_by)
        else:
            df = repartition_for_write(df, self.partition_by)
        self._commit(self._write(df, operation), folders, batch_id)

    def _latest(self) -> dict:
        stems = (name.removesuffix(".json") for name in self._versions.names())
        version = max(map(int, filter(str.isdigit, stems)), default=0)
        if version > self._state["version"]:
            self._state = json.loads((self._versions / f"{version}.json").read_text())
        return dict(self._state)

    def _holds(self, batch_id: int | None) -> bool:
        if batch_id is None:
            return False
        last_batch_id = self._latest()["batch_id"]
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} holds batch {last_batch_id}; batch {batch_id} is from another checkpoint"
            )
        return batch_id == last_batch_id

    def _read(self, folders: list[str]) -> DataFrame:
        empty_df = self.empty()
        if not folders:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self._data.path)
        return reader.parquet(
            *[f"{self._data.path}/{folder}" for folder in folders]
        ).select(empty_df.columns)

    def _write(self, df: DataFrame, operation: str) -> list[str]:
        target = self._data.new_folder(f"write={operation}")
        writer = df.to(self.empty().schema).write.partitionBy(self.partition_by)
        writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
            target.path, mode="append"
        )
        folders = [f"{target.name}/{partition_dir}" for partition_dir in target.names()]
        if not folders:
            target.discard()
        self._written.update(dict.fromkeys(folders, target))
        return folders

    def _commit(
        self, added: list[str], replaced: list[str], batch_id: int | None
    ) -> None:
        # Commit on top of the latest version to preserve streaming appends made during a rewrite.
        for _ in range(5):
            state = self._latest()
            if not set(replaced) <= set(state["folders"]):
                break
            state["version"] += 1
            state["folders"] = sorted(set(state["folders"]) - set(replaced)) + added
            if batch_id is not None:
                state["batch_id"] = batch_id
            if manifest := self._versions.create_file(
                f"{state['version']}.json", json.dumps(state)
            ):
                self._state = state
                self._replaced_at.update(dict.fromkeys(replaced, time.monotonic()))
                self._own_versions.append(manifest)
                if len(self._own_versions) > RETAINED_VERSIONS:
                    self._own_versions.popleft().discard()
                return
        raise ConcurrentModificationError(self.path)


def _parse_partition(folder: str) -> Partition:
    value = folder.rpartition("=")[2]
    if value == "__HIVE_DEFAULT_PARTITION__":
        return None
    return int(value) if value.lstrip("-").isdigit() else date.fromisoformat(value)


def _parse_compaction_tier(folder: str) -> int | None:
    """Return how many times the appends in a folder have been merged, or None for a rewrite."""
    match = re.match(r"write=(?:append|merge(\d+))-", folder)
    return match and int(match[1] or 0)
