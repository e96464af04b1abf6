import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, left, lit

from chatweir.llm.exact_dedup import (
    _rank_representatives,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    sha256,
    without_white_space,
)
from tests.llm.corpora import make_documents_df, make_edge_case_documents

DUPLICATE_DOCUMENTS = [
    (3, "a b"),
    (1, "ab"),
    (2, "a\nb"),
    (None, " ab"),
    (4, "a\u00a0b"),
    (5, "AB"),
    (7, "😀 x"),
    (6, "😀x"),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        members.sort()
        for rank, (_, _, doc_id) in enumerate(members):
            yield doc_id, members[0][2], len(members), rank == 0, hashlib.sha256(
                content.encode()
            ).hexdigest()


@pytest.mark.parametrize("salts", [1, 256])
def test_duplicate_groups_match_brute_force_on_edge_cases(spark, salts):
    rows = (
        DUPLICATE_DOCUMENTS
        + make_edge_case_documents()
        + [(n, f"text {n % 7}" + " " * (n % 3)) for n in range(10, 200)]
    )
    result = find_exact_duplicate_groups(
        make_documents_df(spark, rows).repartition(5), salts=salts
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected_groups(rows))


def test_hash_collisions_do_not_merge_different_texts(spark):
    rows = [(n, f"text {n % 9}") for n in range(100)]
    result = find_exact_duplicate_groups(
        make_documents_df(spark, rows),
        digest=lambda content: left(content, lit(1)),
        salts=2,
    )
    assert sorted(row[:4] for row in result.collect()) == sorted(
        row[:4] for row in expected_groups(rows)
    )


def test_hot_key_yields_one_representative_per_partition(spark):
    docs = spark.range(9000, numPartitions=3).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    representatives = _rank_representatives(
        docs, without_white_space, sha256, 256
    ).collect()
    assert len(representatives) == 3
    assert [(row.keep_id, row.group_size) for row in representatives if row.won] == [
        (0, 9000)
    ]


def test_drop_exact_duplicates_keeps_top_ranked_rows_and_all_columns(spark):
    docs = make_documents_df(spark, DUPLICATE_DOCUMENTS + make_edge_case_documents())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [2, 4, 5, 7, 903, 904, 905, 906, 907, 907, None, -5]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicate_groups(make_documents_df(spark, [])).collect() == []
