"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Each feature is an n-gram's sublinear term frequency times the log ratio of its frequency in toxic and
non-toxic texts (Wang and Manning, 2012). The ratios emphasize discriminative n-grams, and the regression
corrects for correlated features that naive Bayes double-counts, such as the overlapping n-grams of one insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, log, log1p

from chatweir.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_code_points,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batches,
)
from chatweir.llm.corpus import select_texts, sanitized_text
from chatweir.llm.labelled import clean_binary_labels, bounded_sample, sigmoid
from chatweir.llm.logistic import fit_logistic
from chatweir.session import scratch_tables

NGRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 22

# Select a feature if its absolute log ratio reaches MIN_RATIO and it passes a likelihood-ratio test at the 0.1% level.
# Otherwise, noise from the thousands of n-grams in a long text would outweigh the discriminative ones.
MIN_RATIO, MIN_EVIDENCE = 1.0, 10.83

_BATCH_BYTES = 256 << 10
# The row index and feature hash are packed into one 32-bit key.
_BATCH_ROWS = 1 << (32 - FEATURE_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the discriminative n-grams, with their log-count ratios and regression weights."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_entries: int = 4_000_000,
    l2: float = 1.0,
) -> ToxicityModel:
    """Train a model on the full text of the ``docs`` that have a ``(doc_id, label)`` row in ``labels``.

    Spark counts n-grams over a uniform sample of at most ``max_examples`` labelled documents,
    deduplicated by text and label. The regression is fitted with L2 penalty ``l2`` on a subsample
    limited to ``max_entries`` non-zero features in total.

    Null labels are ignored. If either class has no examples, the model learns only the class prior.
    """
    with scratch_tables(docs.sparkSession) as store:
        sampled_labels = bounded_sample(clean_binary_labels(labels), max_examples)
        labelled = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
        examples = store(
            labelled.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
        )
        features, ratios = _log_count_ratios(store(_count_features_by_class(examples)))
        rows = store(_scaled_features(examples, features, ratios))
        rows = bounded_sample(rows, max_entries, F.size("columns")).toArrow()

    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    columns, values = (rows[name].combine_chunks() for name in ("columns", "values"))
    entries = tuple(
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    return ToxicityModel(
        features,
        ratios,
        *fit_logistic(entries, rows["label"].to_numpy(), len(features), l2),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row, where the score is the probability that the untruncated text is toxic.

    Null text is treated as empty and scored from the model's bias alone. Identical texts get the same score.
    Duplicate rows and rows with a null id are also scored. No shuffle is needed. Empty input gives empty output.
    Other columns are ignored, regardless of name.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.filter(_score_column(model) < threshold)


def ngram_counts(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature hash and ``1 + log(count)`` of each distinct n-gram in each text.

    Texts are lowercased and padded with a space at each end. If given, ``feature_mask`` selects the features to count.
    """
    space, separator = (pa.scalar(value, texts.type) for value in (" ", ""))
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    code_points = code_points.astype(np.uint64)
    rows = offsets_to_row_indices(offsets, np.uint32) << FEATURE_BITS
    hashes = code_points * GOLDEN_GAMMA
    packed_keys = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_GAMMA
        if size in NGRAM_SIZES:
            features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
            is_valid = rows[: len(hashes)] == rows[size - 1 :]
            if feature_mask is not None:
                is_valid &= feature_mask[features]
            packed_keys.append(
                rows[: len(hashes)][is_valid] | features[is_valid].astype(np.uint32)
            )
    keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1), 1 + np.log(counts)


def _score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_mask = _build_feature_mask(model.features)
        for texts in chunks:
            margins = [np.empty(0)]
            for batch in split_batches(
                [pa.record_batch({"text": texts})], "text", _BATCH_BYTES, _BATCH_ROWS
            ):
                rows, columns, values = _entries(
                    batch["text"], feature_mask, model.features, model.ratios
                )
                margins.append(
                    np.bincount(rows, values * model.weights[columns], len(batch))
                )
            yield pa.array(sigmoid(np.concatenate(margins) + model.bias))

    return toxicity(sanitized_text())


def _entries(
    texts: pa.Array, feature_mask: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the feature matrix in COO format, length-normalized because chance matches grow as sqrt(length)."""
    rows, hashes, counts = ngram_counts(texts, feature_mask)
    columns = np.searchsorted(features, hashes)
    scales = np.sqrt(1000 / (100 + pc.utf8_length(texts).to_numpy()))
    return rows, columns, counts * ratios[columns] * scales[rows]


def _build_feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << FEATURE_BITS, bool)
    mask[features] = True
    return mask


def _count_features_by_class(examples: DataFrame) -> DataFrame:
    """Sum each feature's sublinear counts per class, using integer thousandths so sums are order-independent."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 << FEATURE_BITS, np.int64)
        for batch in split_batches(batches, "text", _BATCH_BYTES, _BATCH_ROWS):
            rows, features, counts = ngram_counts(batch["text"])
            flat_indices = batch["label"].to_numpy()[rows] << FEATURE_BITS | features
            np.add.at(totals, flat_indices, (1000 * counts).astype(np.int64))
        clean, toxic = totals.reshape(2, -1)
        seen = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"feature": seen, "clean": clean[seen], "toxic": toxic[seen]}
        )

    partial = examples.select("text", "label").mapInArrow(
        count_partition, "feature bigint, clean bigint, toxic bigint"
    )
    return partial.groupBy("feature").agg(
        *[(F.sum(name) / 1000).alias(name) for name in ("clean", "toxic")]
    )


def _log_count_ratios(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative features and their ratios. The hash space bounds the result size for any corpus."""
    totals = counts.agg(
        *[
            F.sum(col(name).cast("decimal(30, 3)")).cast("double")
            for name in ("clean", "toxic")
        ]
    )
    totals = totals.first()
    if not all(totals):
        return np.empty(0, np.int64), np.empty(0)
    classes = [
        (col(name), total / sum(totals))
        for name, total in zip(("clean", "toxic"), totals)
    ]
    # Smooth with one pseudocount, split in proportion to the classes, so an unseen feature has a log ratio of zero.
    clean, toxic = (log1p(count / share) for count, share in classes)
    feature_total = col("clean") + col("toxic")
    g_stat = 2 * sum(
        count * coalesce(log(count / (feature_total * share)), lit(0.0))
        for count, share in classes
    )
    selected = counts.filter(
        (g_stat >= MIN_EVIDENCE) & (F.abs(toxic - clean) >= MIN_RATIO)
    )
    selected = (
        selected.select("feature", (toxic - clean).alias("ratio"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()


def _scaled_features(
    examples: DataFrame, features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Encode each example as a sparse row of ``columns`` (indices into ``features``) and ``values``."""

    def to_sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask = _build_feature_mask(features)
        for batch in split_batches(batches, "text", _BATCH_BYTES, _BATCH_ROWS):
            rows, columns, values = _entries(
                batch["text"], feature_mask, features, ratios
            )
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            downcast = {
                "columns": columns.astype(np.int32),
                "values": values.astype(np.float32),
            }
            sparse = {
                name: to_list_array(array, offsets) for name, array in downcast.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"]} | sparse
            )

    return examples.mapInArrow(
        to_sparse_rows,
        "doc_id bigint, label int, columns array<int>, values array<float>",
    )
