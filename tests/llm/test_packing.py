import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatweir.llm import jobs, tokenizing
from chatweir.llm.differencing import pack_windows, partition
from chatweir.llm.packing import assemble_sequences, split_and_pack, pack_documents
from chatweir.llm.tokenizing import TokenizerFile
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    read_sample_rows,
    tokenizer_file,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def load_encoder(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_packing_job_packs_each_token_once_with_low_padding(spark, sample_dir):
    encode = load_encoder(WORD_TOKENIZER)
    pieces = jobs.packing_plan(spark, sample_dir).orderBy("doc_id", "start").collect()
    ids_by_doc = {
        n: np.array([*encode(text), 2], "<u4")
        for n, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    packed_counts = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.975 * 4096


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_packing_edge_cases_across_pools_is_independent_of_partitioning(
    spark, name, by_word
):
    rows = make_edge_case_documents() + [
        (n, generate_text(n % 40, 3 + n % 40)) for n in range(300)
    ]
    docs = make_documents_df(spark, rows)
    tokenizer = TokenizerFile.read(tokenizer_file(name), by_word)
    packed_df = pack_documents(docs, tokenizer, 2, capacity=256, pool_bytes=50_000)
    assert get_query_plan(packed_df).count("Exchange") == 1
    pieces = packed_df.collect()
    assert max(sequence_lengths(pieces)) <= 256
    encode = load_encoder(name)
    assert Counter(
        (piece.doc_id, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, pos, token)
        for doc_id, text in rows
        for pos, token in enumerate([*encode(text), 2])
    )
    repacked_df = pack_documents(
        docs.repartition(7), tokenizer, 2, capacity=256, pool_bytes=50_000
    )
    assert Counter(repacked_df.drop("ids").collect()) == Counter(
        piece[:-1] for piece in pieces
    )


def test_assembled_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*values):
        return np.array(values, "<u4").tobytes()

    pieces = [
        (1, 1, 2, serialize_ids(6, 7)),
        (1, 0, 1, serialize_ids(5)),
        (2, 0, 2, serialize_ids(8, 9)),
    ]
    pieces = spark.createDataFrame(
        pieces, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    sequences = (
        assemble_sequences(pieces, pad_id=300, capacity=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert sequences == [
        (1, 3, serialize_ids(5, 6, 7, *[300] * 5)),
        (2, 2, serialize_ids(8, 9)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_training_pieces(make_documents_df(spark, [])).collect() == []


def test_per_word_tokenization_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 30)
    encode_by_word = TokenizerFile.read(
        tokenizer_file(WORD_TOKENIZER), by_word=True
    ).load()
    encode_full_text = load_encoder(WORD_TOKENIZER)
    fragments = st.characters(exclude_categories=["Cs"]) | st.sampled_from(
        [*" \n\x0b\xa0\u0301Σ'sa1", "<|endoftext|>"]
    )

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.lists(fragments).map("".join)))
    def assert_encodings_match(texts):
        assert encode_by_word(pa.array(texts, pa.string())).to_pylist() == list(
            map(encode_full_text, texts)
        )

    assert_encodings_match()


def test_differencing_matches_hand_computed_values():
    # For two bins, differencing (8-7, 6-5, 4-1, 3-1) leaves an imbalance of 2; greedy assignment leaves 4.
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(partition(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(partition(sizes, 3), sizes)) == [8, 11, 11]
    assert pack_windows(sizes, 16).max() + 1 == 2
    assert pack_windows(sizes, 15).max() + 1 == 3


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 40), st.integers(1, 6), st.integers(0, 2**32))
def test_differencing_matches_reference_karmarkar_karp(num_items, num_bins, seed):
    sizes = np.random.default_rng(seed).integers(1, 2**30, num_items)
    partial_loads = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partial_loads) > 1:
        partial_loads.sort(key=lambda loads: loads[-1] - loads[0])
        partial_loads.append(
            sorted(
                a + b
                for a, b in zip(partial_loads.pop(), reversed(partial_loads.pop()))
            )
        )
    assert (
        sorted(np.bincount(partition(sizes, num_bins), sizes, num_bins))
        == partial_loads[0]
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 9000), min_size=1, max_size=4), st.integers(1, 100))
def test_padding_is_bounded_for_arbitrary_document_lengths(lengths, num_copies):
    doc_tokens = np.array(lengths * num_copies)
    rows, _, sizes, windows = split_and_pack(doc_tokens, 4096, 0.02)
    assert np.array_equal(np.bincount(rows, sizes), doc_tokens)
    assert np.bincount(windows, sizes).max() <= 4096
    assert 0.98 * (windows.max() + 1) <= math.ceil(doc_tokens.sum() / 4096)
