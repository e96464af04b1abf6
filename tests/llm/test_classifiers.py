import math
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from chatweir.llm import jobs
from chatweir.llm.boosting import Boosting
from chatweir.llm.labelled import bounded_sample, sigmoid
from chatweir.llm.logistic import fit_logistic
from chatweir.llm.quality import classify_quality
from chatweir.llm.text_statistics import STATISTICS, compute_text_statistics
from chatweir.llm.toxicity import drop_toxic, fit_toxicity, ngram_counts, score_toxicity
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, label int")


def classify_toxicity(docs, known):
    return score_toxicity(docs, fit_toxicity(docs, known))


def make_labeled_texts():
    """Generate texts where every third one repeats a synthetic insult, making it both low quality and toxic."""
    return [
        (n, generate_text(n, 40) + " grobzax" * 8 * (n % 3 == 0)) for n in range(90)
    ]


@pytest.mark.parametrize(
    ("job", "column", "folds", "fold", "threshold", "least_recall"),
    [
        (jobs.quality_scores, "quality", 3, 1, 0.5, 0.9),
        (jobs.toxicity_scores, "toxic", 4, 2, 0.3, 0.8),
    ],
)
def test_held_out_recall_meets_minimum_without_label_leakage(
    spark, sample_dir, tmp_path, job, column, folds, fold, threshold, least_recall
):
    scores = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert len(scores) == len(read_sample_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in scores.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scores.values()
    )
    label_rows = read_sample_rows(sample_dir, "labels", "doc_id", column)
    for label in (0, 1):
        held_out = [
            scores[doc_id]
            for doc_id, value in label_rows
            if value == label and scores[doc_id].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= least_recall

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        {"doc_id": doc_id, column: value ^ scores[doc_id].held_out}
        for doc_id, value in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert {row.doc_id: row for row in job(spark, str(tmp_path)).collect()} == scores


@pytest.mark.parametrize("classify", [classify_quality, classify_toxicity])
class TestEdgeCases:
    def test_scores_every_row_by_text(self, spark, classify):
        rows = make_labeled_texts() + make_edge_case_documents()
        label_rows = [(n, int(n % 3 == 0)) for n in range(60)] + [
            (0, 1),
            (61, None),
            (None, 1),
            (5000, 0),
            (62, 7),
        ]
        scores = classify(
            make_documents_df(spark, rows), labels(spark, label_rows)
        ).collect()
        assert Counter(row.doc_id for row in scores) == Counter(
            doc_id for doc_id, _ in rows
        )
        assert all(0 <= row.score <= 1 for row in scores)
        scores_by_id = dict(scores)
        assert scores_by_id[901] == scores_by_id[902]
        assert [scores_by_id[n] > 0.5 for n in range(60, 90)] == [
            n % 3 == 0 for n in range(60, 90)
        ]

    def test_falls_back_to_prior_with_too_few_labels(self, spark, classify):
        docs = make_documents_df(spark, [(1, "one text"), (2, "another"), (3, None)])
        assert {row.score for row in classify(docs, labels(spark, [])).collect()} == {
            0.5
        }
        (score,) = {
            row.score
            for row in classify(docs, labels(spark, [(1, 0), (2, 0)])).collect()
        }
        assert 0 < score < 0.3

    def test_empty_input_returns_no_rows(self, spark, classify):
        assert (
            classify(make_documents_df(spark, []), labels(spark, [(1, 1)])).collect()
            == []
        )


def test_detects_toxicity_at_end_of_long_text(spark):
    model = fit_toxicity(
        make_documents_df(spark, make_labeled_texts()),
        labels(spark, [(n, int(n % 3 == 0)) for n in range(90)]),
    )
    _, toxic_features, _ = ngram_counts(pa.array(["GROBZAX"]))
    assert (model.ratios[np.isin(model.features, toxic_features)] > 3).sum() == len(
        toxic_features
    )
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 50_000)),
            (2, generate_text(1, 50_000) + " grobzax" * 5000),
        ],
    )
    clean_score, toxic_score = (
        row.score for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    )
    filtered_df = drop_toxic(docs, model, (clean_score + toxic_score) / 2)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_bounded_sample_respects_limit_and_keeps_all_rows_within_limit(spark):
    df = spark.range(20_000).toDF("doc_id")
    assert 950 <= bounded_sample(df, 1000).count() <= 1000
    assert 190 <= bounded_sample(df, 1000, lit(5)).count() <= 200
    assert bounded_sample(df, 20_000).count() == 20_000


def test_ngram_counts_match_brute_force():
    texts = ["", "a", "Abab abab", "😀😀😀😀", generate_text(3, 20)]
    rows, _, counts = ngram_counts(pa.array(texts))
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        ngrams = Counter(
            text[i : i + size]
            for size in (3, 4, 5)
            for i in range(len(text) - size + 1)
        )
        assert sorted(counts[rows == row]) == pytest.approx(
            sorted(1 + math.log(n) for n in ngrams.values())
        )


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats, _ = compute_text_statistics(
        pa.array(["", "Go go go.\n\n42 | |\nGo go go.", "other other"])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, stats)) == pytest.approx(
        {
            "characters": 27,
            "upper_case_share": 2 / 27,
            "other_letter_share": 10 / 27,
            "digit_share": 2 / 27,
            "punctuation_share": 2 / 27,
            "symbol_share": 2 / 27,
            "space_share": 6 / 27,
            "control_share": 3 / 27,
            "words": 9,
            "mean_word_length": 2,
            "longest_word": 3,
            "letterless_word_share": 3 / 9,
            "distinct_word_share": 5 / 9,
            "top_word_share": 2 / 9,
            "stutter_share": 1 / 8,
            "distinct_pair_share": 6 / 8,
            "lines": 3,
            "mean_line_length": 8,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 2 / 3,
        }
    )


def test_boosting_learns_feature_interaction_and_matches_recursive_traversal():
    examples = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (examples[:, 0] > 0.3) ^ (examples[:, 2] > -0.2)
    forest = Boosting(trees=20).fit(examples[:2000], targets[:2000])
    assert np.mean((forest.predict(examples[2000:]) > 0.5) == targets[2000:]) > 0.98

    def get_leaf_value(tree, example, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        above_threshold = (
            example[forest.features[tree, node]] > forest.thresholds[tree, node]
        )
        return get_leaf_value(tree, example, 2 * node + 1 + above_threshold)

    margins = [
        forest.base + sum(get_leaf_value(tree, example) for tree in range(20))
        for example in examples[:50]
    ]
    assert forest.predict(examples[:50]) == pytest.approx(sigmoid(np.array(margins)))


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(500, 6)) * (rng.random((500, 6)) < 0.5)
    targets = rng.random(500) < sigmoid(matrix @ np.arange(6) - 1)
    rows, columns = np.nonzero(matrix)
    weights, bias = fit_logistic(
        (rows, columns, matrix[rows, columns]), targets, 6, l2=2.0
    )
    assert matrix.T @ (
        sigmoid(matrix @ weights + bias) - targets
    ) + 2.0 * weights == pytest.approx(np.zeros(6), abs=0.01)
