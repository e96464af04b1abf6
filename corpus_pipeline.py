"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages but the last preserve the input columns, regardless of
their names. Every stage processes full document texts and returns an empty DataFrame for empty input.

    python corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chatweir.llm import jobs
from chatweir.llm.corpus import read_corpus_table
from chatweir.llm.exact_dedup import drop_exact_duplicates
from chatweir.llm.jaccard_join import JaccardJoin
from chatweir.llm.secret_scan import redact_secrets
from chatweir.llm.toxicity import drop_toxic
from chatweir.session import build_session, resolve_output_folder
from chatweir.sources.files import Location
from chatweir.sources.outputs import write_dataset


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Each row is scored independently, using only its text. Null text is treated as an empty string.
    """
    return drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (smallest id on ties).

    Identical rows collapse to one. Null, empty and blank texts form a single duplicate group.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked by the Jaccard similarity of their five-word shingles, with a threshold of 0.8.
    Rows with no words or a null id are kept without clustering. Identical rows collapse to one.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one_per_class(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences. Null text yields only the EOS token."""
    return jobs.build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under the stage's name and read back by the next stage.
    Rerunning with the same ``output_dir`` resumes from the first incomplete stage.
    """
    output_root = resolve_output_folder(spark, output_dir)
    resuming = True
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        resuming = (
            resuming
            and Location(spark, f"{output_root}/{stage_name}/_SUCCESS").exists()
        )
        if resuming:
            docs = spark.read.parquet(f"{output_root}/{stage_name}")
        else:
            docs = write_dataset(stage_fn(spark, docs, sf_dir), output_root, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="DATA", help="the folder that holds documents and labels"
    )
    parser.add_argument(
        "output_dir", metavar="OUT", help="the folder for the stages' results"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), **vars(options))
