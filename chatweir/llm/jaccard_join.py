"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents that share a prefix signature (:class:`~chatweir.llm.shingles.PrefixScheme`) form a bucket
of candidates, and each candidate pair is verified on the full shingle sets. Shingles are compared by
64-bit hash. Three steps avoid all-pairs comparison within a large group of duplicates:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Bucket members are compared with at most three hub documents, which connects most near-duplicates.
3. Only members still in different components are paired, using a tiled join spread across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    struct,
    xxhash64,
)

from chatweir.llm.arrays import split_batches
from chatweir.llm.corpus import select_retained_rows, select_texts
from chatweir.llm.prefix_index import compute_signatures
from chatweir.llm.shingles import PrefixScheme, build_shingle_sets
from chatweir.operators.graphs import connected_components
from chatweir.operators.joins import (
    TILE_ROWS,
    join_in_tiles,
    join_salted,
    with_group_totals,
)
from chatweir.session import materialize_as_table, scratch_tables

Materializer = Callable[[DataFrame], DataFrame]

_VERIFY_BYTES = 2 << 20


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace and ASCII-lowercased, and are never truncated. A text with too
    few words becomes a single shingle. Null or blank texts have an empty set and never match; rows
    with a null id never match either. Rows that share an id form one graph node with the edges of
    all its texts. Columns other than ``doc_id`` and ``text`` do not affect matching, regardless of
    name. Empty input gives empty output.

    The other settings affect only the execution plan: ``class_limits`` are the document frequencies above
    which signatures combine shingles in pairs, triples and so on; ``block_bytes`` is the amount of text a
    task shingles at a time; ``tile_rows`` is the minimum side length of the tiles a bucket is split into.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (32, 4096)
    block_bytes: int = 4 << 20
    tile_rows: int = TILE_ROWS

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` per row, labeling connected components by smallest id."""
        return self._classes(docs).drop("text_hash")

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Keep component representatives and null-id rows, with all columns. Repeated rows are deduplicated."""
        return select_retained_rows(
            docs,
            self._classes(docs).filter(col("doc_id").eqNullSafe(col("component_id"))),
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and the documents with identical sets.

        The first DataFrame is ``(left_id, right_id, similarity)``, smaller id on the left, with each set
        identified by its smallest id. The second is ``(doc_id, representative_id)`` for the remaining ids.
        Unlike :meth:`classes`, output size and cost are quadratic in the size of a near-duplicate group.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            sets_df, duplicates_df = _deduplicate_sets(
                materialize(self._signed(docs)), materialize
            )
            pairs_df = self._verified(
                self._open_pairs(self._entries(sets_df), materialize), sets_df
            )
            pair_keys = least("hub_id", "doc_id").alias("left_id"), greatest(
                "hub_id", "doc_id"
            ).alias("right_id")
            pairs_df = pairs_df.groupBy(*pair_keys).agg(
                F.max("similarity").alias("similarity")
            )
            return materialize_as_table(pairs_df), materialize_as_table(
                duplicates_df.distinct()
            )

    def _classes(self, docs: DataFrame) -> DataFrame:
        with scratch_tables(docs.sparkSession) as materialize:
            signatures_df = materialize(self._signed(docs))
            sets_df, duplicates_df = _deduplicate_sets(signatures_df, materialize)

            hub_pairs_df = materialize(_generate_hub_candidates(self._entries(sets_df)))
            hub_components_df = connected_components(
                self._verified(hub_pairs_df, sets_df)
                .drop("similarity")
                .union(duplicates_df)
            )

            sets_df = _update_component_labels(sets_df, hub_components_df)
            cross_edges_df = self._verified(
                self._open_pairs(self._entries(sets_df), materialize),
                sets_df,
                by="label",
            )
            merged_components_df = connected_components(
                cross_edges_df.drop("similarity")
            )

            labeled_df = _update_component_labels(
                signatures_df.select(
                    "doc_id", "text_hash", "size", col("doc_id").alias("label")
                ),
                hub_components_df,
            )
            labeled_df = join_salted(
                labeled_df,
                merged_components_df.toDF("label", "merged"),
                ["label"],
                "doc_id",
                "left",
            )
            component_id = coalesce("merged", "label").alias("component_id")
            labeled_df = labeled_df.select(
                "doc_id", "text_hash", col("size").alias("n_shingles"), component_id
            )
            return materialize_as_table(labeled_df)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _signed(self, docs: DataFrame) -> DataFrame:
        scheme = PrefixScheme(self._ratio, self.class_limits)
        return compute_signatures(
            select_texts(docs), self.shingle_words, scheme, self.block_bytes
        )

    def _entries(self, sets_df: DataFrame) -> DataFrame:
        """Return one row per signature. ``reach`` is the maximum size of a match that first overlaps on it."""
        numerator, denominator = self._ratio.as_integer_ratio()
        max_match_size = expr(
            f"(size - lacking) * {numerator + denominator} div {numerator} - size"
        )
        entries_df = sets_df.select("doc_id", "label", "size", inline("signatures"))
        return entries_df.withColumn("reach", max_match_size)

    def _open_pairs(
        self, entries_df: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the candidate pairs ``(hub_id, doc_id)`` whose component labels differ.

        At least one side of such a pair is outside the bucket's largest component. Joining only those
        minority rows to the bucket avoids a self-join of the largest component.
        """
        size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        label_stats_df = entries_df.groupBy("signature", "label").agg(
            count("*").alias("members"), *size_bounds
        )
        buckets_df = label_stats_df.groupBy("signature").agg(
            count("*").alias("classes"),
            F.max(struct("members", "label"))["label"].alias("majority"),
            struct(*size_bounds).alias("best"),
        )
        candidates_df = join_salted(
            entries_df, buckets_df.filter("classes > 1"), ["signature"], "doc_id"
        ).filter(_passes_length_position_filter("best"))
        candidates_df = materialize(
            candidates_df.select(
                *entries_df.columns, (col("label") != col("majority")).alias("stray")
            )
        )

        minority_df = candidates_df.filter("stray").select(
            "signature", struct("doc_id", "label", "size", "reach").alias("hub")
        )
        is_canonical_pair = ~col("stray") | (col("hub.doc_id") < col("doc_id"))
        return materialize(
            join_in_tiles(minority_df, candidates_df, "signature", self.tile_rows)
            .filter(
                (col("hub.label") != col("label"))
                & is_canonical_pair
                & _passes_length_position_filter("hub")
            )
            .select(col("hub.doc_id").alias("hub_id"), "doc_id")
            .distinct()
        )

    def _verified(
        self, pairs_df: DataFrame, sets_df: DataFrame, by: str = "doc_id"
    ) -> DataFrame:
        """Return the pairs that meet the threshold and their ``similarity``. Column ``by`` identifies each side."""
        shingle_words, (numerator, denominator) = (
            self.shingle_words,
            self._ratio.as_integer_ratio(),
        )

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", _VERIFY_BYTES):
                intersection_sizes, union_sizes = _compute_overlap_sizes(
                    batch["hub_text"], batch["text"], shingle_words
                )
                pair_ids = batch.select(["hub_name", "name"]).rename_columns(
                    ["hub_id", "doc_id"]
                )
                is_match = denominator * intersection_sizes >= numerator * union_sizes
                yield pair_ids.append_column(
                    "similarity", intersection_sizes / union_sizes
                ).filter(is_match)

        texts_df = sets_df.select("doc_id", col(by).alias("name"), "text")
        with_hub_df = join_salted(
            pairs_df,
            texts_df.toDF("hub_id", "hub_name", "hub_text"),
            ["hub_id"],
            "doc_id",
        )
        return with_hub_df.join(texts_df, "doc_id").mapInArrow(
            verify_batches, "hub_id bigint, doc_id bigint, similarity double"
        )


def _deduplicate_sets(
    signatures_df: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return set representatives, with their own id as ``label``, and ``(doc_id, representative_id)`` for the rest."""
    representative_id = F.min("doc_id").alias("representative_id")
    assigned_df = materialize(
        with_group_totals(
            signatures_df.drop("text_hash"),
            ["fingerprint"],
            [representative_id],
            "doc_id",
        )
    )
    is_representative = col("doc_id") == col("representative_id")
    sets_df = assigned_df.filter(is_representative).withColumn("label", col("doc_id"))
    return sets_df, assigned_df.filter(~is_representative).select(
        "doc_id", "representative_id"
    )


def _generate_hub_candidates(entries_df: DataFrame) -> DataFrame:
    """Return the candidate pairs ``(hub_id, doc_id)`` between each bucket's hubs and its members.

    The best hub for near-duplicates is the least modified one. A longer or shorter text with the same core
    can tie with it, so both the largest and the smallest of the least modified members are used.
    The third hub is sampled by hash, so it is likely to come from any group that dominates the bucket.
    """
    member = struct("doc_id", "size", "reach").alias("member")
    id_hash = xxhash64("doc_id")
    orderings = [
        ("lacking", -col("size"), id_hash),
        ("lacking", "size", id_hash),
        (id_hash,),
    ]
    hubs = array_distinct(
        array(*[F.min(struct(*sort_keys, member))["member"] for sort_keys in orderings])
    )
    with_hub_df = with_group_totals(
        entries_df, ["signature"], [hubs.alias("hubs")], "doc_id"
    )
    with_hub_df = with_hub_df.withColumn("hub", explode("hubs"))
    hub_pairs_df = with_hub_df.filter(
        (col("hub.doc_id") != col("doc_id")) & _passes_length_position_filter("hub")
    )
    return hub_pairs_df.select(col("hub.doc_id").alias("hub_id"), "doc_id").distinct()


def _passes_length_position_filter(other_col: str) -> Column:
    """Check the length and positional filters: neither set's size may exceed the other's ``reach``."""
    return (col("size") <= col(f"{other_col}.reach")) & (
        col(f"{other_col}.size") <= col("reach")
    )


def _update_component_labels(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(components_df.toDF("doc_id", "component"), "doc_id", "left")
    return joined_df.withColumn("label", coalesce("component", "label")).drop(
        "component"
    )


def _compute_overlap_sizes(
    left: pa.Array, right: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for each pair of texts."""
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    shingles, offsets = build_shingle_sets(texts.dictionary, shingle_words)
    sets = np.split(shingles, offsets[1:-1])
    pairs = texts.indices.to_numpy().reshape(2, -1)
    intersection_sizes = np.array(
        [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in pairs.T.tolist()
        ]
    )
    return intersection_sizes, np.diff(offsets)[pairs].sum(axis=0) - intersection_sizes
