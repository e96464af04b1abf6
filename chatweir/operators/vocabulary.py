"""Term statistics for chat words and emotes: frequent terms per day and distinctive terms per channel."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    ln,
)

from chatweir.functions.text import tokenize
from chatweir.functions.times import local_date
from chatweir.operators.activity import TOP_N
from chatweir.operators.joins import join_skewed
from chatweir.operators.ordering import top_per_group
from chatweir.session import materialize

# Counters per daily sketch. Keeps the estimation error below 0.03% of the day's total term count.
_MAX_TRACKED_TERMS = 10_000


def find_distinctive_terms(chat: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return each channel's top terms by TF-IDF, treating all of its messages as one document."""
    term_counts = materialize(
        chat.dropna(subset="channel_name")
        .select("channel_name", explode(tokenize("msg")).alias("term"))
        .groupBy("channel_name", "term")
        .agg(count("*").alias("term_count"))
    )
    total_channels = term_counts.select(count_distinct("channel_name")).scalar()
    document_frequencies = term_counts.groupBy("term").agg(
        count("*").alias("channel_count")
    )
    tf_idf = col("term_count") * ln(total_channels / col("channel_count"))
    scored_terms = join_skewed(term_counts, document_frequencies, "term").withColumn(
        "score", tf_idf
    )
    top_terms = top_per_group(
        scored_terms, ["channel_name"], [F.round("score", 6).desc(), "term"], top
    )
    return top_terms.select(
        "channel_name", "place", "term", "term_count", "channel_count", "score"
    )


def estimate_frequent_terms(chat: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate which terms reach ``min_share`` of a local date's term count, using a frequent-items sketch.

    Only one fixed-size sketch per task and date is shuffled, not the full vocabulary. The cutoff is
    90% of ``min_share`` so that estimation error does not cause false negatives.
    """
    cutoff = 0.9 * min_share
    sketch = call_function(
        "approx_top_k", col("term"), lit(math.ceil(1 / cutoff)), lit(_MAX_TRACKED_TERMS)
    )
    return (
        chat.dropna(subset="ts")
        .select(
            local_date("ts").alias("local_date"), explode(tokenize("msg")).alias("term")
        )
        .groupBy("local_date")
        .agg(sketch.alias("common"), count("*").alias("day_term_total"))
        .select(
            "local_date",
            inline("common").alias("term", "estimated_count"),
            "day_term_total",
        )
        .filter(col("estimated_count") >= cutoff * col("day_term_total"))
    )
