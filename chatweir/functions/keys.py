"""Column expressions for partition keys and join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

KEY_BUCKETS = 8


def key_bucket(key: str) -> Column:
    """Hash ``key`` into a ``bucket`` partition column, for tables with no time column to partition by."""
    return pmod(xxhash64(key), lit(KEY_BUCKETS)).alias("bucket")


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equi-join condition on ``keys``."""
    return [left[key].eqNullSafe(right[key]) for key in keys]
