"""Skew-tolerant joins for tables of unknown size, where a hot key may hold a large share of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from chatweir.session import materialize_with_aggregates

# Salt counts for lookups (replicated for every salt) and group totals (replicated only for the salts in use).
LOOKUP_SALTS = 16
GROUP_SALTS = 256
TILE_ROWS = 32


def salt_column(column: str, num_salts: int = GROUP_SALTS) -> Column:
    """Hash a high-cardinality ``column`` into a ``_salt`` below ``num_salts``, for splitting skewed groups."""
    return pmod(xxhash64(column), num_salts).alias("_salt")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a derived ``lookup`` on equal ``keys`` and an optional condition.

    The lookup is materialized and measured first, because Spark's size estimate is unreliable after
    parsing and aggregation. A small lookup is broadcast, which avoids shuffling the facts. Otherwise a
    sort-merge join is used, and adaptive execution splits skewed partitions. If the lookup is by far the
    smaller side, pass a high-cardinality column as ``salt_by`` to salt hot keys up front.
    """
    aliases = {key: f"_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(aliases)
    lookup, size_bytes = materialize_with_aggregates(
        lookup, estimate_total_bytes(lookup)
    )
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    strategy = choose_join_strategy(facts.sparkSession, size_bytes)
    if salt_by and strategy == "merge":
        lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), lit(LOOKUP_SALTS - 1)))
        )
        conditions.append(salt_column(salt_by, LOOKUP_SALTS) == col("_salt"))
    return facts.join(lookup.hint(strategy), conditions, how).drop(
        "_salt", *aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], salt_by: str
) -> DataFrame:
    """Add group aggregates to each row, as a window would, without shuffling a whole group to one task.

    A group's aggregates are replicated once per distinct salt in the group, so there are never more
    copies than rows. Rows with a null key are dropped.
    """
    salted = df.select("*", salt_column(salt_by))
    group_totals = salted.groupBy(*keys).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    return salted.join(
        group_totals.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join two large tables, salting ``facts`` to spread each key across many tasks.

    Each ``lookup`` row is replicated only for the salts that occur in its matching facts. This
    requires reading the facts' ``keys`` and ``salt_by`` columns twice.
    """
    salted = facts.select("*", salt_column(salt_by))
    salts_by_key = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    replicated_lookup = lookup.join(salts_by_key, list(keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on a ``key`` that may be skewed on both sides. Non-key column names must not overlap.

    A key's rows are split into blocks on each side, and each pair of blocks is joined independently.
    Adaptive execution cannot do this: it sees the small input, not the large output. The block size is
    roughly the larger of ``tile_rows`` and the square root of the key's row count on that side, so
    replication grows more slowly than the join output. Both sides are read more than once.
    """
    sides = {"_row": left, "_column": right}
    tagged_keys = left.select(key, lit("_row").alias("_side")).union(
        right.select(key, lit("_column"))
    )
    row_counts = {name: count_if(col("_side") == name) for name in sides}
    block_counts = [
        ceil(count / greatest(lit(tile_rows), sqrt(count))).alias(name)
        for name, count in row_counts.items()
    ]
    hot_keys = (
        tagged_keys.groupBy(key).agg(*block_counts).filter("_row > 1 OR _column > 1")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        hashed = sides[side].withColumn("_hash", xxhash64(*sides[side].columns))
        return (
            join_salted(hashed, hot_keys, [key], "_hash", "left")
            .withColumn(side, pmod("_hash", coalesce(side, lit(1))))
            .filter(coalesce(other_side, lit(1)) > 0)
            .withColumn(
                other_side, explode(sequence(lit(0), coalesce(other_side, lit(1)) - 1))
            )
            .drop("_hash")
            .repartition(num_partitions, key, *sides)
        )

    return (
        assign_tiles("_row", "_column")
        .join(assign_tiles("_column", "_row").hint("merge"), [key, *sides])
        .drop(*sides)
    )


def join_skewed(
    facts: DataFrame,
    totals: DataFrame,
    on: str | Column | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``facts`` to per-key ``totals`` that may be too large to broadcast.

    Adaptive execution broadcasts the totals if it measures them as small. Otherwise it splits the skewed
    partitions of ``facts``, but only when both sides come directly from a shuffle. The rebalance hint
    stops the totals from reusing their aggregation's partitioning, which would prevent the split.
    """
    return facts.join(totals.hint("rebalance"), on, how)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``df`` in bytes, erring on the high side."""
    return F.sum(
        octet_length(struct(*df.columns).cast("string")) + 16 * len(df.columns)
    )


def choose_join_strategy(spark: SparkSession, size_bytes: int | None) -> str:
    """Return the join hint: ``broadcast`` if ``size_bytes`` is within Spark's threshold, otherwise ``merge``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return "broadcast" if (size_bytes or 0) <= threshold_bytes else "merge"
