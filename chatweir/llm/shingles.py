"""Build word shingle sets within a task, and prefix-filter signatures for set similarity joins."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatweir.llm.arrays import (
    GOLDEN_GAMMA,
    hash_values,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    split_words,
)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, as sorted 64-bit tokens with offsets.

    ASCII letters are lowercased. A text with fewer words produces a single shingle containing all of them.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary_encode()
    word_counts = np.diff(offsets)
    padding = np.maximum(shingle_size - word_counts, 0)
    word_hashes = hash_values(vocabulary.dictionary)[vocabulary.indices.to_numpy()]
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)

    window_hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        window_hashes = mix64(window_hashes + word_hashes[i : i + len(window_hashes)])
    sizes = np.where(word_counts > 0, word_counts + padding - shingle_size + 1, 0)
    tokens = window_hashes[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], sizes)
    ]

    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    distinct_mask = is_run_start(tokens)
    distinct_mask[offsets[:-1][sizes > 0]] = True
    return tokens[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter under which any two sets with Jaccard similarity >= ``threshold`` share a signature.

    Tokens are sorted by ascending document frequency and divided into frequency classes. Tokens up to
    ``class_limits[0]`` form single-token signatures, those up to ``class_limits[1]`` form two-token
    signatures, and so on (Wang et al., 2016, "Local similarity search for unstructured text").

    To share no signature with a set, another set must be missing all but k - 1 of its tokens in a class
    of k-token combinations. The prefix is extended until that exceeds the number of tokens a similar set
    can be missing. To keep the number of combinations linear, each class is hash-partitioned into groups
    that are treated as separate classes. Both sets must use the same partitioning, so it depends on the
    smaller set's tier (its size rounded down to a power of two). A set generates signatures for every
    tier in which it can have a match.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def spare(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return how many tokens of a set of this ``size`` can be missing from a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def sign(
        self, tokens: np.ndarray, doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the signatures of one set of sorted ``tokens`` with document frequencies ``doc_freqs``.

        For each signature, also return how many of the set's tokens are missing from another set if this
        is the first signature they share. Tokens unique to one document count as missing and produce no
        signatures.
        """
        size = len(tokens)
        shared_indices = np.flatnonzero(doc_freqs > 1)
        shared_indices = shared_indices[
            np.argsort(doc_freqs[shared_indices], kind="stable")
        ]
        widths = 1 + np.searchsorted(self.class_limits, doc_freqs[shared_indices])
        entries = []
        for tier in range(
            (size - self.spare(size)).bit_length() - 1, size.bit_length()
        ):
            salted_tokens = mix64(
                tokens[shared_indices] + np.uint64(tier * int(GOLDEN_GAMMA) % 2**64)
            )
            entries += self._prefix(
                salted_tokens.tolist(), widths.tolist(), size, self._groups(tier)
            )
        signatures, missing_counts = np.array(entries, np.uint64).reshape(-1, 2).T
        return signatures, missing_counts

    def _prefix(
        self, tokens: list[int], widths: list[int], size: int, num_groups: int
    ) -> Iterator[tuple[int, int]]:
        num_missing = size - len(tokens)
        max_missing = self.spare(size)
        tokens_by_group = defaultdict(list)
        for token, width in zip(tokens, widths if num_groups else [1] * len(tokens)):
            if num_missing > max_missing:
                return
            group_tokens = tokens_by_group[width, token % max(num_groups, 1)]
            for combination in combinations(group_tokens, width - 1):
                yield (token + sum(combination)) % 2**64, num_missing
            num_missing += len(group_tokens) >= width - 1
            group_tokens.append(token)

    def _groups(self, tier: int) -> int:
        """Return the number of groups per class, capped so every set in the tier can complete its prefix.

        Zero means the sets are too small for combinations and use only single-token signatures.
        """
        min_size = 2**tier
        overhead_per_group = sum(range(len(self.class_limits) + 1))
        max_groups = (min_size - self.spare(min_size) - 1) // max(overhead_per_group, 1)
        return min(math.ceil((self.spare(min_size) + 1) * 2 / 3), max_groups)
