"""Exact deduplication in three aggregation steps, so no task has to process every copy of a text.

1. Within each task batch, keep one representative row per content, with the ids of its duplicates.
2. Group the representatives by digest and salt.
3. Group the remaining representatives, at most one per content and salt, by digest.

The digest only controls partitioning. Every step compares the full content, so a hash collision
cannot merge different texts. A row's content is dropped as soon as the row is found to be a duplicate.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    desc,
    first,
    length,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from chatweir.llm.arrays import to_list_array, is_run_start, split_batches
from chatweir.llm.corpus import select_retained_rows, text_hash, select_texts
from chatweir.session import materialize_as_table

NUM_SALTS = 256

_BATCH_BYTES = 16 << 20
_LOCAL_DEDUP_SCHEMA = "doc_id bigint, text_hash bigint, n_chars int, content string, members array<bigint>"


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace (space, and tab through carriage return) from ``text``."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 of the UTF-8 encoded ``content`` as lowercase hex."""
    return sha2(content, 256)


def find_exact_duplicate_groups(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs``.

    Texts are duplicates if they are identical after ``normalize``. Each group keeps the text with the
    most code points, breaking ties by smallest id, nulls last. Null texts are treated as empty, and
    empty texts form a regular group. Repeated rows all count towards ``group_size``, but at most one
    is marked ``kept``. Texts are compared in full, without truncation. Empty input gives empty output.
    Other columns are ignored regardless of name.
    """
    ranked_df = _rank_representatives(docs, normalize, digest, salts)
    groups_df = ranked_df.filter("won_salt").select(
        "salt_group", "keep_id", "group_size"
    )
    return (
        ranked_df.drop("keep_id", "group_size")
        .join(groups_df, "salt_group")
        .select(
            posexplode("members").alias("place", "doc_id"),
            "keep_id",
            "group_size",
            "won",
            "digest",
        )
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (col("won") & (col("place") == 0)).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicate_groups` marks as kept, with all their columns."""
    return select_retained_rows(
        docs, _rank_representatives(docs, normalize, sha256, salts).filter("won")
    )


def _rank_representatives(
    docs: DataFrame,
    normalize: Callable[[Column], Column],
    digest: Callable[[Column], Column],
    salts: int,
) -> DataFrame:
    """Return one row per batch representative. Rows with ``won_salt`` hold the result for their ``salt_group``."""
    normalized_df = select_texts(docs).select(
        "doc_id",
        text_hash(),
        length("text").alias("n_chars"),
        normalize(col("text")).alias("content"),
    )
    # Sorting puts a task's duplicates in the same batch and keeps batch boundaries deterministic on retry.
    normalized_df = normalized_df.sortWithinPartitions(
        xxhash64("content"), "doc_id", "text_hash"
    )
    batch_deduped_df = normalized_df.mapInArrow(
        _deduplicate_batches, _LOCAL_DEDUP_SCHEMA
    ).withColumns(
        {
            "digest": digest(col("content")),
            "salt": pmod(xxhash64("doc_id", spark_partition_id()), salts),
        }
    )

    sort_keys = [desc("n_chars"), asc_nulls_last("doc_id"), "text_hash"]
    salt_window = Window.partitionBy("digest", "salt", "content").orderBy(*sort_keys)
    content_rank = dense_rank().over(
        Window.partitionBy("digest", "salt").orderBy("content")
    )
    salted_df = (
        batch_deduped_df.repartition("digest", "salt")
        .withColumns(
            {
                "won_salt": row_number().over(salt_window) == 1,
                "size": _sum_over_partition(size("members"), salt_window),
            }
        )
        .withColumn(
            "salt_group", struct("digest", "salt", content_rank.alias("variant"))
        )
    )

    # Known duplicates keep their salt to avoid skew; they only pass through the final step.
    final_input_df = salted_df.withColumns(
        {
            "salt": when(~col("won_salt"), col("salt")),
            "content": when(col("won_salt"), col("content")),
        }
    )
    ranked_df = final_input_df.repartition("digest", "salt").withColumns(
        {
            "won": col("won_salt") & (row_number().over(salt_window) == 1),
            "keep_id": first("doc_id").over(salt_window),
            "group_size": _sum_over_partition(col("size"), salt_window),
        }
    )
    return materialize_as_table(ranked_df.drop("content", "n_chars", "salt", "size"))


def _sum_over_partition(value: Column, window: Window) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the top-ranked row per content in each batch. ``members`` lists the group's ids, that row's first."""
    sort_keys = {
        "group": "ascending",
        "n_chars": "descending",
        "doc_id": "ascending",
        "text_hash": "ascending",
    }
    for batch in split_batches(batches, "content", _BATCH_BYTES):
        group_ids = batch["content"].dictionary_encode().indices
        order = pc.sort_indices(
            batch.append_column("group", group_ids), list(sort_keys.items())
        ).to_numpy()
        group_starts = np.flatnonzero(is_run_start(group_ids.to_numpy()[order]))
        members = to_list_array(
            batch["doc_id"].take(order), np.append(group_starts, len(order))
        )
        yield batch.take(order[group_starts]).append_column("members", members)
