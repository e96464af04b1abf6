"""Deduplicate passages by splitting texts into content-defined chunks and keeping each first occurrence.

1. Match chunks by their 64-bit digests. Digests are pre-aggregated within each task, and the join back
   to the chunks is salted to avoid skew from digests that many documents share.
2. Group consecutive duplicate chunks into runs.
3. Extend both ends of each run while its words match those around the first occurrence, since a
   passage rarely starts or ends on a chunk boundary.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chatweir.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    hash_values,
    mix64,
    split_batches,
)
from chatweir.llm.chunking import find_chunk_starts
from chatweir.llm.corpus import block_count, let, text_hash, select_texts
from chatweir.operators.joins import join_salted
from chatweir.session import materialize_as_table, scratch_tables

Span = tuple[int, int]

_BATCH_BYTES = 1 << 20
# The salts used by a digest are stored as a bitmask in a single long.
_NUM_SALTS = 64
# Each task holds its (digest, salt) lookup rows in a hash table, at about 100 bytes per row.
_ANSWERS_PER_TASK = 250_000
# In multiples of the chunker radius: the minimum run length to rule out chance matches, and the maximum extension per end.
_MIN_RUN, _REACH = 3, 12

_WORD_PATTERN = re.compile(rb"(\S+)\s*")
_TEXT_KEYS = ["doc_id", "version"]
_CHUNK_SCHEMA = "doc_id bigint, version int, start int, length int, digest bigint, seen_above boolean"
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "removed_chars": pa.int64(),
        "repeated_chars": pa.int64(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, chunk_bytes: int = 32, min_words: int = 50, min_bytes: int = 600
) -> DataFrame:
    """Return ``(doc_id, text, removed, removed_chars, repeated_chars)`` per row, with duplicate passages removed.

    Chunks are about ``chunk_bytes`` long. A chunk is a duplicate if it occurs in a document with a smaller
    id, or earlier in the same text. An extended run of duplicates is removed if it has at least
    ``min_words`` or, for scripts without spaces, ``min_bytes``, so common phrases are kept. ``removed``
    lists those passages as end-exclusive code point offsets into the original text. ``repeated_chars``
    counts all shared passages of at least half that length, including retained first occurrences.

    Texts are never truncated, and a null text is returned as empty. Rows with the same id are not
    compared with each other, and duplicate rows produce identical output. Rows with a null id are
    excluded from matching and keep their text. Other columns are ignored, regardless of their names.
    Empty input gives empty output.
    """
    texts = select_texts(docs).withColumn("version", F.hash(text_hash()))
    radius = max(chunk_bytes // 2, 1)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _chunk_batch(batch, radius)
            for batch in split_batches(batches, "text", _BATCH_BYTES)
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "content", _BATCH_BYTES):
            rows = [
                _remove_duplicate_spans(**row, min_words=min_words, min_bytes=min_bytes)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)

    with scratch_tables(docs.sparkSession) as materialize:
        chunks = materialize(
            texts.where("doc_id is not null").mapInArrow(chunk_batches, _CHUNK_SCHEMA)
        )
        duplicate_digests = materialize(_find_duplicate_digests(chunks))
        num_partitions = _estimate_partition_count(duplicate_digests)
        duplicate_chunks = materialize(
            _find_duplicate_chunks(chunks, duplicate_digests, num_partitions)
        )
        boundaries = materialize_as_table(
            _find_run_boundaries(duplicate_chunks, _MIN_RUN * radius, num_partitions)
        )
        context_ranges = materialize_as_table(
            _places(boundaries, duplicate_chunks, _REACH * radius)
        )

    # Keep both joins with the texts in one query plan so they reuse a single scan and shuffle.
    contents = texts.select(*_TEXT_KEYS, col("text").cast("binary").alias("content"))
    with_context = join_salted(
        boundaries,
        _extract_contexts(contents, context_ranges),
        ["digest", "leftwards"],
        "doc_id",
        "left",
    )
    boundary = struct("start", "end", "first", "leftwards", "context")
    boundaries_by_text = with_context.groupBy(*_TEXT_KEYS).agg(
        collect_list(boundary).alias("ends")
    )
    return (
        contents.join(boundaries_by_text, _TEXT_KEYS, "left")
        .drop("version")
        .mapInArrow(deduplicate_batches, from_arrow_schema(_RESULT_SCHEMA))
    )


def _chunk_batch(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(batch["text"])
    starts = find_chunk_starts(data, offsets, radius)
    chunk_offsets = np.append(starts, len(data))
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    digest = hash_values(to_binary_array(data, chunk_offsets))
    seen_in_text = np.ones(len(starts), bool)
    seen_in_text[
        np.unique(digest ^ mix64(row_indices.astype(np.uint64)), return_index=True)[1]
    ] = False
    columns = {
        "doc_id": batch["doc_id"].take(row_indices),
        "version": batch["version"].take(row_indices),
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "length": np.diff(chunk_offsets).astype(np.int32),
        "digest": digest.view(np.int64),
        "seen_above": seen_in_text,
    }
    return pa.record_batch(columns)


def _with_salt(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("salt", pmod(F.hash("doc_id"), _NUM_SALTS))


def _find_duplicate_digests(chunks: DataFrame) -> DataFrame:
    """Return each duplicated ``digest`` with its smallest doc id (``first_id``) and a bitmask of its ``salts``."""
    salt_mask = bit_or(expr("shiftleft(1L, salt)")).alias("salts")
    aggregations = (
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        salt_mask,
    )
    return (
        _with_salt(chunks)
        .groupBy("digest")
        .agg(*aggregations)
        .where("copies > 1")
        .drop("copies")
    )


def _estimate_partition_count(duplicate_digests: DataFrame) -> int:
    """Estimate the partition count for duplicate chunks, which compress too well for Spark to size by bytes."""
    num_lookup_rows = duplicate_digests.agg(F.sum(bit_count("salts"))).first()[0] or 0
    min_partitions = int(
        duplicate_digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(min_partitions, block_count(num_lookup_rows, _ANSWERS_PER_TASK))


def _find_duplicate_chunks(
    chunks: DataFrame, duplicate_digests: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the ``chunks`` with a duplicated digest, adding ``first_id`` and a ``first`` occurrence flag.

    A shuffle hash join avoids sorting the chunks. Lookup rows are unique by digest and salt, so they
    are distributed evenly across partitions.
    """
    join_keys = ["digest", "salt"]
    digest_lookup = (
        duplicate_digests.withColumn(
            "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        )
        .where(bit_get("salts", "salt") == 1)
        .repartition(num_partitions, *join_keys)
    )
    is_first = (col("doc_id") == col("first_id")) & ~col("seen_above")
    matched_chunks = (
        _with_salt(chunks)
        .repartition(num_partitions, *join_keys)
        .join(digest_lookup.hint("shuffle_hash"), join_keys)
    )
    return matched_chunks.select(
        *_TEXT_KEYS, "start", "length", "digest", "first_id", is_first.alias("first")
    )


def _find_run_boundaries(
    duplicate_chunks: DataFrame, min_bytes: int, num_partitions: int
) -> DataFrame:
    """Return two rows per run, each with its ``start``, ``end`` and one boundary chunk's ``digest``.

    ``leftwards`` marks the left boundary. A boundary chunk may be a common phrase unrelated to the
    passage, so each run is trimmed to where two consecutive chunks come from the same document, falling
    back to the chunk with the largest ``first_id``. Extending the run later recovers any trimmed text
    that does belong to the passage.
    """
    end = col("start") + col("length")
    bytes_skipped = end - F.sum("length").over(
        Window.partitionBy(*_TEXT_KEYS, "first").orderBy("start")
    )
    chunks = sort_array(
        collect_list(struct("start", end.alias("end"), "first_id", "digest"))
    )
    runs = (
        duplicate_chunks.repartition(num_partitions, *_TEXT_KEYS)
        .distinct()
        .withColumn("run", bytes_skipped)
        .groupBy(*_TEXT_KEYS, "first", "run")
        .agg(F.sum("length").alias("length"), chunks.alias("chunks"))
        .where(col("length") >= min_bytes)
    )

    def get_boundary_chunk(direction: int) -> Column:
        paired_chunks = F.filter(
            "chunks",
            lambda chunk, i: chunk["first_id"]
            == get("chunks", i + direction)["first_id"],
        )
        fallback_position = array_position(
            "chunks.first_id", array_max("chunks.first_id")
        ).cast("int")
        return coalesce(
            try_element_at(paired_chunks, lit(direction)),
            element_at("chunks", fallback_position),
        )

    runs = runs.withColumns(
        {"head": get_boundary_chunk(1), "tail": get_boundary_chunk(-1)}
    )
    boundaries = stack(
        lit(2), lit(True), "head.digest", lit(False), "tail.digest"
    ).alias("leftwards", "digest")
    return runs.select(*_TEXT_KEYS, "first", "head.start", "tail.end", boundaries)


def _places(
    boundaries: DataFrame, duplicate_chunks: DataFrame, reach: int
) -> DataFrame:
    """Return the context ranges (``places``) needed from each text to extend duplicate runs.

    Each range covers up to ``reach`` bytes adjacent to a boundary chunk's first occurrence.
    """
    context_keys = (
        boundaries.where("not first").select("digest", "leftwards").distinct()
    )
    start = when(col("leftwards"), col("start") - reach).otherwise(
        col("start") + col("length")
    )
    byte_range = struct(
        "digest",
        "leftwards",
        greatest(start, lit(0)).alias("start"),
        (start + reach).alias("end"),
    )
    return (
        duplicate_chunks.where("first")
        .join(context_keys, "digest")
        .groupBy(*_TEXT_KEYS)
        .agg(collect_set(byte_range).alias("places"))
    )


def _extract_contexts(contents: DataFrame, context_ranges: DataFrame) -> DataFrame:
    """Return the ``context`` bytes adjacent to a chunk's first occurrence, once per ``(digest, leftwards)``."""

    def add_context(content: Column, byte_range: Column) -> Column:
        return byte_range.withField(
            "context",
            substring(
                content,
                byte_range["start"] + 1,
                byte_range["end"] - byte_range["start"],
            ),
        )

    # Each read of a binary column copies it, so read the text once for all of its ranges.
    contexts = let(
        col("content"),
        lambda content: transform(
            "places", lambda byte_range: add_context(content, byte_range)
        ),
    )
    # An inner join would filter out texts with a null id before the shuffle, preventing exchange reuse.
    context_rows = contents.join(context_ranges, _TEXT_KEYS, "left").select(
        inline(contexts)
    )
    return context_rows.groupBy("digest", "leftwards").agg(
        F.min("context").alias("context")
    )


def _remove_duplicate_spans(
    doc_id: int | None,
    content: bytes,
    ends: list[dict] | None,
    min_words: int,
    min_bytes: int,
) -> dict:
    def find_passages(spans: Iterable[Span], threshold_scale: float) -> list[Span]:
        return [
            (start, end)
            for start, end in _merge_spans(spans)
            if end - start >= threshold_scale * min_bytes
            or len(content[start:end].split()) >= threshold_scale * min_words
        ]

    reversed_content = content[::-1] if ends else b""
    duplicate_spans = [
        _extend_span(run, content, reversed_content)
        for run in ends or ()
        if not run["first"]
    ]
    first_spans = [(run["start"], run["end"]) for run in ends or () if run["first"]]

    retained_segments = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in find_passages(duplicate_spans, 1):
        retained_segments.append(content[byte_offset:start])
        start_char = char_offset + len(retained_segments[-1].decode())
        byte_offset = end
        char_offset = start_char + len(content[start:end].decode())
        removed_spans.append((start_char, char_offset))
    return {
        "doc_id": doc_id,
        "text": b"".join([*retained_segments, content[byte_offset:]]),
        "removed": removed_spans,
        "removed_chars": sum(end - start for start, end in removed_spans),
        "repeated_chars": sum(
            len(content[start:end].decode())
            for start, end in find_passages(duplicate_spans + first_spans, 0.5)
        ),
    }


def _extend_span(run: dict, content: bytes, reversed_content: bytes) -> Span:
    """Return the span of ``run``, extended at one end over words that match the first occurrence's context."""
    start, end = run["start"], run["end"]
    if run["leftwards"]:
        word = _last_common_word(
            reversed_content, len(content) - start, run["context"][::-1]
        )
        return len(content) - word.end(1) if word else start, end
    word = _last_common_word(content, end, run["context"])
    return start, word.end() if word else end


def _last_common_word(content: bytes, offset: int, context: bytes) -> re.Match | None:
    last_match = None
    for word, context_word in zip(
        _WORD_PATTERN.finditer(content, offset), context.split()
    ):
        if word[1] != context_word:
            break
        last_match = word
    return last_match


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort ``spans`` and merge any that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
