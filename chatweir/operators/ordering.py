"""Order-dependent operators that avoid shuffling an entire table or group into a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    when,
)

from chatweir.session import materialize

BLOCK_ROWS = 50_000

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_INDEX_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    For limits up to 1,000, Spark applies the group limit in each input task, before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``, using partial aggregation."""
    return _pick_per_group(df, keys, order_by, F.min)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group according to ``order_by``, using partial aggregation."""
    return _pick_per_group(df, keys, order_by, F.max)


def _pick_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *value_cols)).alias("_picked")
    )
    return aggregated.select(*keys, "_picked.*").select(*df.columns)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive, 1-based global row numbers according to ``order_by``.

    Rows are range-partitioned, sorted in parallel and materialized to fix the partition boundaries.
    A row's number is its index within its partition plus the sizes of all preceding partitions. Only
    those sizes, one per shuffle partition, are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_at", monotonically_increasing_id())
    )
    partition_id = shiftright("_at", _INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = split(lit(" ".join(map(str, offsets))), " ").cast("array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, offset + col("_at") % 2**_INDEX_BITS
    ).drop("_at")


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row with the same ``key``, or null.

    Also adds ``row_no``, a global row number over ``key`` and ``order_by``, which splits the rows into equal
    blocks. Each block gets a copy of the preceding block's last row, so hot keys do not cause skew.
    """
    block, next_block = (
        floor((col("row_no") + offset) / block_rows) for offset in (0, 1)
    )
    block_window = Window.partitionBy("_block").orderBy("row_no")
    previous = when(
        lag(key).over(block_window) == col(key),
        lag(struct(*columns)).over(block_window),
    )
    return (
        number_rows(df, [key, *order_by], "row_no")
        .withColumn("_block", explode(sequence(block, next_block)))
        .withColumn("previous", previous)
        .filter(col("_block") == block)
        .drop("_block")
    )


def with_running_total(
    df: DataFrame,
    key: str,
    order_by: str,
    block: Column,
    aggregations: dict[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running aggregate per ``key``.

    ``block`` must increase with ``order_by`` and split each key's rows into blocks of bounded size. Each
    block is seeded with an extra row holding the total of the preceding blocks, so the functions must
    be able to re-aggregate their own results, as ``sum``, ``max`` and ``bit_xor`` can.
    """
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(key, "_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    blocks = df.withColumn("_block", block)
    seed_rows = (
        blocks.groupBy(key, "_block")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_blocks)
                for name, agg_fn in aggregations.items()
            }
        )
    )
    return (
        blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(block_window)
                for name, agg_fn in aggregations.items()
            }
        )
        .filter(col(order_by).isNotNull())
        .drop("_block")
    )
