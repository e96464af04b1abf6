"""Byte-level BPE: texts to token ids and back, by a vocabulary of ranks.

A text is split into pieces by a pattern. A task merges each distinct piece of a batch once
(:mod:`chatweir.llm.merging`), and nothing is shuffled. The ids are those that tiktoken gives without
special tokens, as far as both know the characters' Unicode categories.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from chatweir.llm.arrays import (
    to_list_array,
    to_byte_buffer,
    lengths_to_offsets,
    split_batches,
)
from chatweir.llm.corpus import select_texts
from chatweir.llm.merging import PairTable, merge_pieces

# The split pattern of GPT-2: contractions, then words, numbers and other signs with one space before them.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 1 << 20
_BATCH_IDS = 1 << 20


class ByteBpe:
    """A vocabulary, prepared for tasks. The ``ranks`` of its tokens are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([value]) for value in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = pattern
        self.byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        self.pairs = PairTable(ranks)
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_id.get, range(self.pairs.none + 1)), pa.binary())

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Read a local ``.tiktoken`` file, whose lines hold a token in base 64 and its rank."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        split = regex.compile(self.pattern).findall
        pieces = pa.array(
            map(split, texts.to_numpy(zero_copy_only=False)),
            pa.list_(pa.binary()),
            size=len(texts),
        )
        distinct = pieces.flatten().dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return to_list_array(
            ids.flatten(), ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; null where the list or an id is null or not in the vocabulary."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            np.where((flat < 0) | (flat > self.pairs.none), self.pairs.none, flat)
        )
        lists = to_list_array(
            tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(lists, b""), None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """A piece that is a token stays whole, even if no merges lead to it. The others start as bytes."""
        whole = pc.index_in(pieces, self.tokens)
        is_token = whole.is_valid().to_numpy(zero_copy_only=False)
        data, offsets = to_byte_buffer(pieces.filter(~is_token))
        merged, offsets = merge_pieces(self.byte_ids[data], offsets, self.pairs)
        lengths = np.ones(len(pieces), np.int64)
        lengths[~is_token] = np.diff(offsets)
        from_token = np.repeat(is_token, lengths)
        ids = np.empty(len(from_token), np.int32)
        ids[from_token], ids[~from_token] = whole.drop_null().to_numpy(), merged
        return to_list_array(ids, lengths_to_offsets(lengths))


def encode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """``(doc_id, ids)`` for every row, repeated ones and those without an id included.

    Texts of any length are encoded whole; null and empty ones have no ids. Of two equal pairs in a
    piece, the left one merges first. Other columns are ignored, whatever their names. No rows give no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            yield batch.select(["doc_id"]).append_column(
                "ids", vocabulary.encode(batch["text"])
            )

    return select_texts(docs).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """``(doc_id, ids, decoded)``: the bytes that each row's ``ids`` stand for.

    They need not be valid UTF-8, since ids may have been cut anywhere. They are null if the list or
    one of its ids is null or unknown.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _BATCH_IDS):
            yield batch.append_column("decoded", vocabulary.decode(batch["ids"]))

    rows = encoded.selectExpr("cast(doc_id as bigint)", "cast(ids as array<int>)")
    return rows.mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")
