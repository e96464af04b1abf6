"""Helpers for generating and loading small test corpora."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "block content digest fingerprint host ids key kept label place pool row rule salt score size spans start "
    "text_hash version _salt odd.name"
).split()


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlumé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering null, blank, duplicate and very long texts, null IDs and non-BMP characters."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "word"),
        (905, "😀 astral\u00a0plane 한국어 \x00 İstanbul ΟΔΟΣ e\u0301"),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (907, generate_text(907, 30)),
        (907, generate_text(908, 35)),
        (None, generate_text(909, 30)),
        (None, None),
        (-5, generate_text(910, 60_000)),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from ``rows`` in up to three partitions, with extra columns from ``CLASHING_NAMES``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CLASHING_NAMES
        if name not in arrow_schema.names
    ]
    return (
        spark.createDataFrame(arrow_table, schema)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_query_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
