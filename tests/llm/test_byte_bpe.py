import base64
import hashlib
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chatweir.llm import jobs
from chatweir.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    read_sample_rows,
    table,
    tokenizer_file,
)

RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(tokenizer_file(RANKS))


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, tokenizer_file(RANKS).read_bytes().splitlines())
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_digests_job_matches_tiktoken(spark, sample_dir, library):
    def compute_digests(doc_id, text):
        ids = library(text)
        serialized_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (serialized_ids, text)
            ),
        )

    expected = [
        compute_digests(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted(
        map(tuple, jobs.token_digests(spark, sample_dir).collect())
    ) == sorted(expected)


def test_edge_cases_round_trip_without_shuffle(spark, vocabulary, library):
    rows = [
        *make_edge_case_documents(),
        (1, "<|endoftext|> it's  we'LL\n\n x \x1c\x85\u2028 "),
    ]
    result = decode_documents(
        encode_documents(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert "Exchange" not in get_query_plan(result)
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in result.collect()
    ) == Counter(
        (doc_id, tuple(library(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_encoding_matches_tiktoken_for_all_length_buckets_and_oversized_pieces(
    vocabulary, library
):
    letters = generate_text(1, 20_000).replace(" ", "")
    texts = [
        source[:length]
        for source in (letters, "a" * 50_000, "ha" * 700)
        for length in (*range(70), 257, 1024, 1025)
    ]
    texts += [letters, "=" * 50_000, " " * 3000, "한" * 2000]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from("the 's\n12")
        )
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1, max_size=30),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    texts = [text, text * (1100 // len(text))]
    assert ByteBpe(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_unknown_ids_decode_to_null(spark):
    rows = [
        (1, [104, 255]),
        (2, [104, 256]),
        (3, [-1]),
        (4, [None]),
        (5, None),
        (6, []),
    ]
    result = decode_documents(
        table(spark, rows, "doc_id bigint, ids array<int>"), ByteBpe(BYTE_RANKS)
    )
    assert [row.decoded for row in result.orderBy("doc_id").collect()] == [
        b"h\xff",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
