"""Language-independent text statistics for separating prose from menus, spam and noise, computed per batch."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatweir.llm.arrays import (
    to_code_points,
    mix64,
    is_run_start,
    offsets_to_row_indices,
    split_words,
)

# Unicode general category prefixes for each kind of character.
CHARACTER_KINDS = {
    "upper_case": ("Lu",),
    "other_letter": ("L", "M"),
    "digit": ("N",),
    "punctuation": ("P",),
    "symbol": ("S",),
    "space": ("Z",),
    "control": ("C",),
}
SENTENCE_ENDS = '.!?"。！？'
STATISTICS = (
    "characters",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "words",
    "mean_word_length",
    "longest_word",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "lines",
    "mean_line_length",
    "distinct_line_share",
    "finished_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per text, without truncation. An empty text yields all zeros."""
    stats = (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    kinds = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        category = unicodedata.category(chr(code_point))
        kinds[code_point] = [
            category.startswith(prefixes) for prefixes in CHARACTER_KINDS.values()
        ].index(True)
    flat_indices = (
        offsets_to_row_indices(offsets) * len(CHARACTER_KINDS) + kinds[code_points]
    )
    counts = np.bincount(
        flat_indices, minlength=len(texts) * len(CHARACTER_KINDS)
    ).reshape(len(texts), -1)
    shares = {
        f"{kind}_share": _ratio(count, np.diff(offsets))
        for kind, count in zip(CHARACTER_KINDS, counts.T)
    }
    return {"characters": np.diff(offsets)} | shares


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    vocabulary = words.dictionary_encode()
    codes = vocabulary.indices.to_numpy()
    rows = offsets_to_row_indices(offsets)
    counts = np.diff(offsets)
    lengths = pc.utf8_length(vocabulary.dictionary).to_numpy()[codes]
    has_letter = pc.match_substring_regex(vocabulary.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )[codes]

    distinct_keys, frequencies = np.unique(rows << 32 | codes, return_counts=True)
    pair_idx = np.flatnonzero(rows[1:] == rows[:-1])
    first = codes[pair_idx].astype(np.uint64)
    second = codes[pair_idx + 1].astype(np.uint64)
    pair_rows = rows[pair_idx]
    pairs = np.sort(
        pair_rows << 40 | (mix64(first << 32 | second) >> 24).view(np.int64)
    )
    return {
        "words": counts,
        "mean_word_length": _ratio(np.bincount(rows, lengths, len(texts)), counts),
        "longest_word": _max_per_row(rows, lengths, len(texts)),
        "letterless_word_share": _ratio(
            np.bincount(rows[~has_letter], minlength=len(texts)), counts
        ),
        "distinct_word_share": _ratio(
            np.bincount(distinct_keys >> 32, minlength=len(texts)), counts
        ),
        "top_word_share": _ratio(
            _max_per_row(distinct_keys >> 32, frequencies, len(texts)), counts
        ),
        "stutter_share": _ratio(
            np.bincount(pair_rows[first == second], minlength=len(texts)), counts - 1
        ),
        "distinct_pair_share": _ratio(
            np.bincount(pairs[is_run_start(pairs)] >> 40, minlength=len(texts)),
            counts - 1,
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    non_empty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_empty)
    rows = offsets_to_row_indices(line_lists.offsets.to_numpy())[non_empty]
    counts = np.bincount(rows, minlength=len(texts))
    distinct_keys = np.unique(rows << 32 | lines.dictionary_encode().indices.to_numpy())
    last_chars = pc.utf8_slice_codeunits(lines, -1)
    ends_sentence = pc.is_in(last_chars, pa.array(list(SENTENCE_ENDS))).to_numpy(
        zero_copy_only=False
    )
    return {
        "lines": counts,
        "mean_line_length": _ratio(
            np.bincount(rows, pc.utf8_length(lines).to_numpy(), len(texts)), counts
        ),
        "distinct_line_share": _ratio(
            np.bincount(distinct_keys >> 32, minlength=len(texts)), counts
        ),
        "finished_line_share": _ratio(
            np.bincount(rows[ends_sentence], minlength=len(texts)), counts
        ),
    }


def _ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _max_per_row(rows: np.ndarray, values: np.ndarray, row_count: int) -> np.ndarray:
    maxima = np.zeros(row_count, values.dtype)
    np.maximum.at(maxima, rows, values)
    return maxima
