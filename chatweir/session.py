"""Spark session setup, the shared working folder, and helpers for materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatweir.sources.files import Location

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce per-query overhead: streaming and iterative jobs run the same small queries repeatedly.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "chatweir", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's recommended settings. They do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="chatweir-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def repartition_if_needed(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition newly read ``rows`` across all cores, but only if there are too few input splits.

    This helps when parsing is much more expensive than reading. The partition key is the first column,
    which is an ID in every landed table. For a stream, pass a batch ``scan`` of the same files.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return (
        rows.repartition(parallelism, rows.columns[0])
        if 2 * num_partitions <= parallelism
        else rows
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregates(rows: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``rows`` and compute ``aggregates`` in the same pass, returning ``(df, *aggregate_values)``."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[agg.alias(f"_{i}") for i, agg in enumerate(aggregates)]
        )
    )
    return materialized, *[observation.get[f"_{i}"] for i in range(len(aggregates))]


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer this to :func:`materialize` for wide, large or self-joined data.

    Parquet is compressed and supports column pruning. Reading it back also resets the size statistics. A checkpoint
    keeps its plan's size estimate, which grows exponentially with each self-join in a loop until the planner stalls.
    """
    return _write_table(rows, resolve_output_folder(rows.sparkSession, None))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize_as_table` whose tables are deleted when the context exits."""
    folder = Location(spark, get_shared_folder(spark)).new_folder("scratch")
    try:
        yield lambda rows: _write_table(rows, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.discard()


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    # Shuffle files are not needed once the table is written, so clean them up to free executor disk space.
    spark = rows.sparkSession
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) != "true"
    if cleanup_was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
