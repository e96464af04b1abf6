import re
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chatweir.llm import jobs, substring_dedup
from chatweir.llm.arrays import to_byte_buffer
from chatweir.llm.chunking import find_chunk_starts, compute_gear_hashes
from chatweir.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import settings as session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def split_into_chunks(*texts):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    return [
        data[a:b].tobytes().decode()
        for a, b in pairwise([*find_chunk_starts(data, offsets, 16), len(data)])
    ]


def common_word_prefix(text, original):
    """Return the prefix of ``text`` whose words match the leading words of ``original``."""
    num_words = len(commonprefix([text[:2000].split(), original[:192].split()]))
    return re.match(rb"(\s*\S++){%d}" % num_words, text)[0]


def deduplicate_sequentially(rows):
    first_occurrences = {}
    for doc_id, text in sorted(rows):
        content, offset, chunk_records = text.encode(), 0, []
        for chunk in map(str.encode, split_into_chunks(text)):
            chunk_records.append((offset, len(chunk), first_occurrences.get(chunk)))
            first_occurrences.setdefault(chunk, (doc_id, content, offset))
            offset += len(chunk)

        duplicate_mask = np.zeros(len(content), bool)
        for is_duplicate, run in groupby(
            chunk_records, lambda chunk: chunk[2] is not None
        ):
            run = list(run)
            if not is_duplicate or sum(length for _, length, _ in run) < 48:
                continue
            anchors = [
                chunk
                for pair in pairwise(run)
                if pair[0][2][0] == pair[1][2][0]
                for chunk in pair
            ]
            anchors = anchors or [max(run, key=lambda chunk: chunk[2][0])]
            start, _, (_, original, original_offset) = anchors[0]
            start -= len(
                common_word_prefix(
                    content[:start][::-1], original[:original_offset][::-1]
                )
            )
            offset, length, (_, original, original_offset) = anchors[-1]
            suffix = content[offset + length :]
            if shared_prefix := common_word_prefix(
                suffix, original[original_offset + length :]
            ):
                suffix = suffix[len(shared_prefix) :].lstrip()
            duplicate_mask[start : len(content) - len(suffix)] = True

        boundaries = [0, *(np.flatnonzero(np.diff(duplicate_mask)) + 1), len(content)]
        parts = [
            (duplicate_mask[a:b].any(), content[a:b]) for a, b in pairwise(boundaries)
        ]
        retained_parts = [
            part
            for is_duplicate, part in parts
            if not is_duplicate or (len(part.split()) < 50 and len(part) < 600)
        ]
        yield doc_id, b"".join(retained_parts).decode()


def find_repeated_windows(rows, width=50):
    """Yield a character mask per text marking previously seen ``width``-word windows, found by brute force."""
    seen = set()
    for _, text in sorted(rows):
        words = list(re.finditer(r"\S+", text, re.ASCII))
        duplicate_mask = np.zeros(len(text), bool)
        for first, last in zip(words, words[width - 1 :]):
            window = text[first.start() : last.end()]
            duplicate_mask[first.start() : last.end()] |= window in seen
            seen.add(window)
        yield duplicate_mask


def test_job_matches_sequential_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = jobs.deduplicated_passages(spark, sample_dir).orderBy("doc_id").collect()
    assert [row[:2] for row in result] == list(deduplicate_sequentially(rows))
    for row, (_, text) in zip(result, sorted(rows)):
        boundaries = [
            0,
            *(boundary for span in row.removed for boundary in span),
            len(text),
        ]
        assert (
            "".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
            == row.text
        )
        assert len(text) - len(row.text) == row.removed_chars <= row.repeated_chars


def test_job_has_high_recall_and_precision_against_brute_force(spark, sample_dir):
    expected_masks = list(
        find_repeated_windows(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    )
    result = jobs.deduplicated_passages(spark, sample_dir).orderBy("doc_id").collect()
    assert all(row.removed for row, mask in zip(result, expected_masks) if mask.any())
    true_positives = sum(
        mask[start:end].sum()
        for row, mask in zip(result, expected_masks)
        for start, end in row.removed
    )
    assert true_positives > 0.98 * sum(mask.sum() for mask in expected_masks)
    assert true_positives > 0.95 * sum(row.removed_chars for row in result)


def test_removes_50_word_duplicates_exactly_and_keeps_49_word_duplicates(spark):
    passages = [generate_text(2000 + n, 49 + n % 2) for n in range(200)]
    originals = [(n, f"first {passages[n]} once") for n in range(200)]
    duplicates = [
        (1000 + n, f"{generate_text(n, n % 13)} before {passages[n]} after")
        for n in range(200)
    ]
    result = (
        remove_repeated_passages(make_documents_df(spark, originals + duplicates))
        .orderBy("doc_id")
        .collect()
    )
    deduplicated = [
        (doc_id, text.replace(f"{passages[doc_id % 1000]} ", "", doc_id % 2))
        for doc_id, text in duplicates
    ]
    assert [row[:2] for row in result] == originals + deduplicated


def test_trims_repeated_word_runs_at_any_offset(spark):
    rows = [
        (n, f"{generate_text(n, n)} {'again ' * 80}{generate_text(100 + n, 5)}")
        for n in range(1, 20)
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert all(row.text.count("again") < 25 for row in result)


def test_long_near_duplicate_keeps_only_differing_words(spark):
    passages = [generate_text(n, 60) for n in range(2000)]
    rows = [(1, " old ".join(passages)), (2, " new ".join(passages))]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in result] == [rows[0], (2, "new " * 1999)]


def test_removes_passage_from_every_duplicate_row(spark):
    rows = [(1, generate_text(1, 60))] * 2 + [
        (2, f"own {generate_text(1, 60)} words")
    ] * 3
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert Counter(row[:2] for row in result) == {rows[0]: 2, (2, "own words"): 3}


def test_removes_passages_at_any_offset_and_keeps_short_phrases(spark):
    phrase = generate_text(0, 12)
    passages = [generate_text(1000 + n, 51) for n in range(50)]
    rows = [
        (
            n,
            f"{generate_text(n, n % 17 + 1)} {passages[n % 50]} {generate_text(500 + n, 9)} {phrase}",
        )
        for n in range(1, 301)
    ]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in result[:50]] == rows[:50]
    assert all(row.repeated_chars >= 150 for row in result)
    assert all(
        len(row.removed) == 1 and row.text.endswith(phrase) for row in result[50:]
    )


def test_handles_edge_cases(spark):
    passage = generate_text(1, 80)
    rows = [
        *make_edge_case_documents(),
        (None, passage),
        (2, passage),
        (1, passage),
        (3, "한" * 50_000),
        (4, generate_text(2, 90) * 3),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    expected_unchanged = Counter(
        (doc_id, text or "") for doc_id, text in rows if doc_id not in (2, 3, 4)
    )
    assert Counter(row[:2] for row in result if not row.removed) == expected_unchanged
    lengths = {row.doc_id: len(row.text) for row in result if row.removed}
    assert (
        lengths[2] == 0
        and lengths[3] < 200
        and lengths[4] < 1.3 * len(generate_text(2, 90))
    )


def test_scans_input_once_for_chunking_and_once_for_removal(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(
        spark, [(n, f"own{n} {generate_text(1, 60)}") for n in range(10)]
    ).select("doc_id", "text")
    with session_settings(spark, NO_BROADCASTS):
        result = remove_repeated_passages(
            docs.mapInArrow(count_rows, docs.schema)
        ).collect()
    assert sum(bool(row.removed) for row in result) == 9
    assert rows_read.value == 2 * 10


def test_preserves_edge_case_texts_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_ANSWERS_PER_TASK", 20)
    passage = generate_text(1, 60)
    unchanged_rows = [*make_edge_case_documents(), (None, passage), (1, passage)]
    duplicates = [(n, f"own {passage} words") for n in (2, *range(2, 30))]
    with session_settings(spark, NO_BROADCASTS):
        result = remove_repeated_passages(
            make_documents_df(spark, unchanged_rows + duplicates)
        ).collect()
    expected = [(doc_id, text or "") for doc_id, text in unchanged_rows] + [
        (doc_id, "own words") for doc_id, _ in duplicates
    ]
    assert Counter(row[:2] for row in result) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    state, expected = 0, []
    for byte in data:
        state = (2 * state + int(compute_gear_hashes(np.array([byte]))[0])) % 2**16
        expected.append(state)
    assert compute_gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(3, 2000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]}x{text[5000:]}")
    assert 24 < len(text) / len(before) < 40
    assert len(set(after) - set(before)) <= 3
    assert all(chunk.endswith(" ") for chunk in before[:-1])


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.builds(
            lambda fragment, repeats: fragment * repeats,
            st.text("ab é한😀\n", max_size=40),
            st.integers(1, 99),
        )
    )
)
def test_chunks_are_size_bounded_valid_utf8_and_independent_of_batching(texts):
    batch_chunks = split_into_chunks(*texts)
    assert "".join(batch_chunks) == "".join(texts)
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert all(len(chunk.encode()) <= 131 for chunk in batch_chunks)
