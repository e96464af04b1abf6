"""Writers for derived datasets that are overwritten on each run.

Each dataset is written to a fixed subfolder of the job's output folder, so an overwrite can only
replace the job's own previous output.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

_WRITERS_PER_PARTITION = 16


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance ``df`` for a write partitioned by ``partition_column``.

    Salting spreads each partition value over a few tasks. Using all tasks would create small files, and a single
    task would be overloaded by a high-volume date. AQE then coalesces small partitions and splits large ones.
    """
    salt = pmod(F.hash(*df.columns), _WRITERS_PER_PARTITION)
    return (
        df.withColumn("_writer", salt)
        .hint("rebalance", partition_column, "_writer")
        .drop("_writer")
    )


def write_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet dataset ``name`` with ``df`` and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_date_partitions(
    df: DataFrame,
    folder: str,
    name: str,
    date_column: str,
    sort_by: str,
    only: date | None = None,
) -> DataFrame:
    """Overwrite just the date partitions present in ``df`` and read back the whole dataset.

    If ``only`` is given, all rows must belong to that date. Its partition is overwritten even if ``df`` is empty.
    """
    path = f"{folder}/{name}"
    sorted_df = repartition_for_write(df, date_column).sortWithinPartitions(
        date_column, sort_by
    )
    if only is None:
        sorted_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", partitionBy=date_column
        )
    else:
        sorted_df.drop(date_column).write.parquet(
            f"{path}/{date_column}={only}", "overwrite"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_lines(df: DataFrame, column: str, folder: str, name: str) -> None:
    """Overwrite the UTF-8 text dataset ``name`` with one line for each value of ``column``."""
    df.select(column).write.mode("overwrite").text(f"{folder}/{name}")
