from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text

# The insult and the password are synthetic test data.
INJECTED_DOCUMENTS = {
    100: generate_text(100, 60) + " grobzax" * 6,
    101: generate_text(101, 200),
    102: generate_text(101, 200) + "\n",
    103: generate_text(103, 200),
    104: generate_text(103, 200) + " appendix",
    105: "my password=correct-horse-battery is safe",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_text(n, 60) + " grobzax" * 6 * (n % 5 == 0) for n in range(100)
    } | INJECTED_DOCUMENTS
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "n_chars": len(text)}
        for n, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "documents.parquet")
    labels = pa.table(
        {"doc_id": range(100), "toxic": [int(n % 5 == 0) for n in range(100)]}
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_chains_stages_and_resumes_from_saved_outputs(
    spark, corpus_dir, tmp_path, monkeypatch
):
    pieces = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = set(range(106))
    dropped_ids_by_stage = {
        "toxicity": range(0, 101, 5),
        "exact_dedup": [101],
        "jaccard_join": [104],
        "secret_scan": [],
    }
    for name, dropped_ids in dropped_ids_by_stage.items():
        result = spark.read.parquet(f"{tmp_path}/{name}")
        expected_ids -= set(dropped_ids)
        assert result.schema == docs.schema
        assert sorted(row.doc_id for row in result.collect()) == sorted(expected_ids)
    assert result.subtract(docs).collect() == [(105, "my [SECRET] is safe", "en", 19)]
    assert {piece.doc_id for piece in pieces} == expected_ids

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect() == pieces


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name):
    dropped_ids = {"exact_dedup": [901, 902, 906, None], "jaccard_join": [906]}.get(
        name, []
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_documents_df(spark, make_edge_case_documents())
    result = stage(spark, docs, corpus_dir)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.columns == docs.columns
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        n for n, _ in make_edge_case_documents()
    ) - Counter(dropped_ids)
    assert stage(spark, make_documents_df(spark, []), corpus_dir).collect() == []
