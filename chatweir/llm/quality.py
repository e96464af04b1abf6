"""Classify document quality with gradient-boosted trees over full-text statistics.

Texts are read once. Their statistics (under 100 bytes per document) are reused for training and scoring.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatweir.llm.arrays import to_list_array, split_batches
from chatweir.llm.boosting import Boosting, Forest
from chatweir.llm.corpus import select_texts
from chatweir.llm.labelled import clean_binary_labels, bounded_sample
from chatweir.llm.text_statistics import STATISTICS, compute_text_statistics
from chatweir.session import materialize_as_table

MAX_EXAMPLES = 100_000

_BATCH_BYTES = 2 << 20


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Return ``(doc_id, score)`` for every row of ``docs``, where ``score`` is the probability of label 1.

    The model is trained on at most ``max_examples`` documents that have a ``(doc_id, label)`` row in
    ``labels``. Scores depend only on the text, which can be any length, so identical texts get the same
    score. Duplicate rows and rows with a null id are also scored. Null text is treated as empty. Null
    labels are ignored, and if there are no labels every score is 0.5. Empty input gives empty output.
    Other columns are ignored, regardless of their names.
    """
    statistics = materialize_as_table(compute_document_statistics(docs))
    return score_statistics(
        statistics, fit_forest(statistics, labels, max_examples, boosting)
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a ``statistics`` array in :data:`STATISTICS` order."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            features = compute_text_statistics(batch["text"])
            feature_vectors = to_list_array(
                features.ravel(), np.arange(len(features) + 1) * len(STATISTICS)
            )
            yield batch.select(["doc_id"]).append_column("statistics", feature_vectors)

    return select_texts(docs).mapInArrow(
        extract_features, "doc_id bigint, statistics array<float>"
    )


def fit_forest(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: Boosting = Boosting(),
) -> Forest:
    """Fit the trees on a uniform sample of at most ``max_examples`` labelled rows of ``statistics``."""
    examples = bounded_sample(
        statistics.join(clean_binary_labels(labels), "doc_id"), max_examples
    )
    examples = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    return boosting.fit(
        _to_feature_matrix(examples["statistics"].combine_chunks()),
        examples["label"].to_numpy(),
    )


def score_statistics(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Return ``(doc_id, score)`` predictions from a fitted ``forest``, without a shuffle."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": forest.predict(_to_feature_matrix(batch["statistics"])),
                }
            )

    return statistics.mapInArrow(score_batches, "doc_id bigint, score double")


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
