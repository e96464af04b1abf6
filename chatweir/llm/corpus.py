"""Shared helpers for document DataFrames, which have an integer ``doc_id`` and a ``text`` column."""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    translate,
    xxhash64,
)

from chatweir.sources.landed import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, untruncated ``text``."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def text_hash() -> Column:
    """Return the ``text_hash`` column, which distinguishes different texts that share an id or have a null id."""
    return xxhash64(sanitized_text()).alias("text_hash")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark skips subexpression elimination in array functions."""
    return transform(array(value), lambda x: body(x))[0]


def estimate_text_bytes(texts_df: DataFrame) -> int:
    """Estimate the in-memory size of ``texts_df`` in bytes, including a per-row overhead."""
    return texts_df.agg(F.sum(octet_length("text").cast("bigint") + 64)).first()[0] or 0


def block_count(total_size: int, block_size: int) -> int:
    """Return the number of blocks of ``block_size`` needed to hold ``total_size``, at least one."""
    return max(1, math.ceil(total_size / block_size))


def select_retained_rows(docs: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``retained_df`` on ``doc_id`` and ``text_hash``, keeping all columns.

    Rows that share both keys are deduplicated deterministically.
    """
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash())
    keyed_df = docs.select(join_key.alias("key"), struct("*").alias("row"))
    matched_df = keyed_df.join(
        retained_df.select(struct("doc_id", "text_hash").alias("key")),
        "key",
        "left_semi",
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return (
        matched_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
