"""Shared classifier helpers for selecting training examples and converting logits to scores."""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lit, log2, pmod, xxhash64


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def clean_binary_labels(labels_df: DataFrame) -> DataFrame:
    """Return the distinct ``(doc_id, label)`` rows with a non-null id and a label of 0 or 1."""
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_df.select(
        col("doc_id").cast("bigint"), col("label").cast("int")
    ).distinct()


def bounded_sample(
    df: DataFrame, limit: int, weight: Column | None = None
) -> DataFrame:
    """Return a uniform sample whose total ``weight`` (row count by default) is at most ``limit``.

    Rows are sampled by a hash of ``doc_id``, so the result is deterministic across runs and task retries.
    Hashes are grouped into log-scale buckets about 1% wide, and only the bucket totals are collected.
    """
    hash_bucket = floor(64 * log2(pmod(xxhash64("doc_id"), 2**52) + 1))
    bucket_totals = sorted(
        df.groupBy(hash_bucket)
        .agg(F.sum(lit(1) if weight is None else weight))
        .collect()
    )
    running_totals = accumulate(total for _, total in bucket_totals)
    return df.filter(
        hash_bucket
        <= max(
            (
                bucket
                for (bucket, _), total in zip(bucket_totals, running_totals)
                if total <= limit
            ),
            default=-1,
        )
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class, or zero if ``labels`` is empty."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
