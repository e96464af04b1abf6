"""Jobs that run each operator with production settings on a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from chatweir.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from chatweir.llm.corpus import read_corpus_table
from chatweir.llm.exact_dedup import find_exact_duplicate_groups
from chatweir.llm.jaccard_join import JaccardJoin
from chatweir.llm.labelled import in_fold
from chatweir.llm.packing import pack_documents
from chatweir.llm.quality import classify_quality
from chatweir.llm.secret_scan import scan_secrets
from chatweir.llm.substring_dedup import remove_repeated_passages
from chatweir.llm.threshold_search import top_k_search
from chatweir.llm.tokenizing import TokenizerFile
from chatweir.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from chatweir.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from chatweir.session import repartition_if_needed

# URL filter rules for the crawl: (action, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Per classifier: (number of folds, holdout fold), and the minimum score for a positive prediction.
QUALITY_FOLD, QUALITY_THRESHOLD = (3, 1), 0.5
TOXICITY_FOLD, TOXICITY_THRESHOLD = (4, 2), 0.3
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the crawl rules, including rules matching its aliases."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. One third is ``held_out`` from training for evaluation."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    scores_df = classify_quality(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _scores_to_predictions(scores_df, QUALITY_FOLD, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity. One quarter is ``held_out`` from training for evaluation."""
    scores_df = score_toxicity(
        repartition_if_needed(read_corpus_table(spark, data_dir, "documents")),
        train_toxicity_model(spark, data_dir),
    )
    return _scores_to_predictions(scores_df, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product, excluding self, for each vector whose id is divisible by 50."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_search(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning digests of both results for validating another tokenizer."""
    tokenizer = ByteBpe.from_file(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    encoded_df = encode_documents(
        repartition_if_needed(read_corpus_table(spark, data_dir, "documents")),
        tokenizer,
    )
    return decode_documents(encoded_df, tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list them as ``kind:start:end``, without their values."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that already appear in an earlier document."""
    return remove_repeated_passages(
        repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and the checksum of its token ids."""
    return build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labeled documents in ``data_dir``, excluding the holdout fold."""
    labels_df = _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels_df)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences with the production tokenizer. Each piece has its ``ids`` and their CRC-32."""
    tokenizer = TokenizerFile.read(
        _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), by_word=True
    )
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_fold: tuple[int, int]
) -> DataFrame:
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*holdout_fold)
    )
    return labels_df.select("doc_id", col(label_col).alias("label"))


def _scores_to_predictions(
    scores_df: DataFrame, holdout_fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id",
        in_fold(*holdout_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _resolve_tokenizer_path(directory: str | None, filename: str) -> Path:
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
