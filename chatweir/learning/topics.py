"""Topic modelling with probabilistic latent semantic analysis (PLSA), treating each channel-day as a document.

No terms are dropped, and the model is a distributed table, so no single machine holds the vocabulary.
Terms are counted once per sender and day so that spam does not form a topic, and are down-weighted by
document frequency so that small talk does not either. Random initialization often merges two subjects
into one topic, so the model is initialized from a clustering of the documents.

Term occurrences far outnumber documents and terms, so they are packed into blocks once. Each EM
iteration sends every block the model rows it needs and aggregates the partial results, so
per-occurrence topic assignments are never stored or shuffled.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    signum,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from chatweir.functions.text import tokenize
from chatweir.functions.times import local_date
from chatweir.learning import topic_blocks
from chatweir.operators.ordering import top_per_group
from chatweir.session import materialize_as_table, scratch_tables
from chatweir.sources.landed import create_empty_df

OCCURRENCES_PER_BLOCK = 500_000

_DOCUMENT_KEYS = ["channel_name", "local_date"]
# Each model row is either a document (null term) or a term (null channel and date).
_MEMBER_KEYS = [*_DOCUMENT_KEYS, "term"]
_TOPIC_MIX_SCHEMA = "channel_name string, local_date date, topic_no int, topic_share double, topic_terms array<string>"
_NUM_TOP_TERMS = 10
_CLUSTERS_PER_TOPIC = 4
_POINTS_PER_TASK = 5_000
# Counting distinct senders shuffles several times the input size, so documents are processed one chunk at a time.
_PORTIONS = 4

_Materializer = Callable[[DataFrame], DataFrame]

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(topic_blocks)


def compute_topic_mixes(
    chat: DataFrame,
    topics: int = 10,
    passes: int = 5,
    seed: int = 7,
    block_uses: int = OCCURRENCES_PER_BLOCK,
) -> DataFrame:
    """Compute the topic distribution per channel and local date, with each topic's most distinctive terms.

    Channel-days with no terms are omitted. Each task holds about ``block_uses`` document-term pairs at a time.
    """
    spark = chat.sparkSession
    with scratch_tables(spark) as materialize, ExitStack() as step_scope:
        blocks = _build_blocks(chat, block_uses, materialize)
        if blocks.isEmpty():
            return create_empty_df(spark, _TOPIC_MIX_SCHEMA)
        materialize_init = step_scope.enter_context(scratch_tables(spark))
        members = _build_member_index(blocks, materialize_init)
        clusters = _clusters(
            materialize_init(_project_documents(blocks, members)), topics, seed
        )
        model, topic_totals = (
            _initialize_model(members, clusters, topics),
            [1.0] * topics,
        )
        # The first iteration uses only the cluster assignments. Each one drops the previous step's scratch tables.
        for _ in range(1 + passes):
            with step_scope.pop_all():
                model = step_scope.enter_context(scratch_tables(spark))(
                    _update_model(blocks, model, topic_totals)
                )
            doc_topics = model.filter(col("term").isNull())
            topic_totals = list(doc_topics.agg(*_sum_topic_weights(topics)).first())

        total_weight = sum(col("parts")[n] for n in range(topics))
        topic_shares = array(*[col("parts")[n] / total_weight for n in range(topics)])
        top_terms = _get_top_terms(
            model.dropna(subset="term").withColumnRenamed("parts", "usage"),
            topic_totals,
        )
        return materialize_as_table(
            doc_topics.select(
                *_DOCUMENT_KEYS,
                posexplode(topic_shares).alias("topic_no", "topic_share"),
            )
            .join(broadcast(top_terms), "topic_no")
            .select(*_DOCUMENT_KEYS, "topic_no", "topic_share", "topic_terms")
        )


def _build_blocks(
    chat: DataFrame, block_uses: int, materialize: _Materializer
) -> DataFrame:
    """Range-partition the term occurrences and pack each partition into one row.

    This co-locates a channel's days, which share vocabulary. A large document may be split across blocks.
    """
    spark = chat.sparkSession
    messages = chat.dropna(subset=["channel_name", "ts"]).withColumn(
        "local_date", local_date("ts")
    )
    chunk_id = pmod(xxhash64(*_DOCUMENT_KEYS), _PORTIONS)
    with scratch_tables(spark) as materialize_chunk:
        occurrences = reduce(
            DataFrame.union,
            [
                materialize_chunk(_compute_term_weights(messages.filter(chunk_id == n)))
                for n in range(_PORTIONS)
            ],
        )
        num_blocks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(occurrences.count() / block_uses),
        )
        partitioned = occurrences.repartitionByRange(
            num_blocks, *_MEMBER_KEYS
        ).withColumn("block", spark_partition_id())
        return materialize(
            partitioned.mapInArrow(topic_blocks.pack, topic_blocks.BLOCK_SCHEMA)
        )


def _compute_term_weights(messages: DataFrame) -> DataFrame:
    return (
        messages.select(
            *_DOCUMENT_KEYS,
            xxhash64("nickname").alias("sender"),
            explode(tokenize("msg")).alias("term"),
        )
        .groupBy(_MEMBER_KEYS)
        .agg(log2(1 + count_distinct("sender")).alias("weight"))
    )


def _build_member_index(blocks: DataFrame, materialize: _Materializer) -> DataFrame:
    """Return every document and term with its block positions (``places``), and each term's IDF factor (``telling``)."""
    members = materialize(
        blocks.select("block", posexplode("members").alias("slot", "member"))
        .select("block", "slot", "member.*")
        .groupBy(_MEMBER_KEYS)
        .agg(_places(), F.sum("uses").alias("uses"))
    )
    document_count = members.filter(col("term").isNull()).count()
    # Modified IDF: a term in only one document, or in all, has no co-occurrence signal and gets the minimum weight.
    idf = 0.1 + (1 - 1 / col("uses")) * log2(document_count / col("uses"))
    return members.withColumn("telling", when(col("term").isNotNull(), idf)).drop(
        "uses"
    )


def _initialize_model(
    members: DataFrame, clusters: DataFrame, topics: int
) -> DataFrame:
    """Initialize the topic weights (``parts``): biased toward the cluster's topic for documents, uniform for terms."""
    doc_weights = array(
        *[(col("topic_no") == n).cast("double") + 0.1 / topics for n in range(topics)]
    )
    documents = (
        members.join(clusters.hint("merge"), _DOCUMENT_KEYS)
        .withColumn("parts", doc_weights)
        .drop("topic_no")
    )
    return documents.unionByName(
        members.dropna(subset="term").withColumn("parts", lit([1.0] * topics))
    )


def _update_model(
    blocks: DataFrame, model: DataFrame, topic_totals: list[float]
) -> DataFrame:
    """Run one EM iteration: split occurrence weights across topics using ``model``, then sum per document and term."""
    members = model.select(*_MEMBER_KEYS, inline("places"), "telling", "parts")
    schema = members.schema.simpleString()
    return (
        _apply_per_block(
            blocks,
            members,
            lambda block, block_members: topic_blocks.update_block_topic_weights(
                block, block_members, topic_totals
            ),
            schema,
        )
        .groupBy(_MEMBER_KEYS)
        .agg(
            _places(),
            F.max("telling").alias("telling"),
            array(*_sum_topic_weights(len(topic_totals))).alias("parts"),
        )
    )


def _apply_per_block(
    blocks: DataFrame, members: DataFrame, func: Callable, columns: str
) -> DataFrame:
    return (
        blocks.drop("members")
        .groupBy("block")
        .cogroup(members.groupBy("block"))
        .applyInArrow(func, columns)
    )


def _places() -> Column:
    return collect_list(struct("block", "slot")).alias("places")


def _sum_topic_weights(topics: int) -> list[Column]:
    return [F.sum(col("parts")[n]) for n in range(topics)]


def _project_documents(blocks: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each document's ``features`` as an L2-normalized random projection of its term weights."""
    term_hash = xxhash64("term")
    signed_idf = signum(term_hash) * col("telling")
    axis = pmod(term_hash, topic_blocks.SKETCH_WIDTH)
    members = members.select(
        *_DOCUMENT_KEYS,
        inline("places"),
        signed_idf.alias("telling"),
        axis.alias("axis"),
    )
    points = (
        _apply_per_block(
            blocks, members, topic_blocks.project, topic_blocks.CELL_SCHEMA
        )
        .groupBy(_DOCUMENT_KEYS)
        .agg(flatten(collect_list("cells")).alias("cells"))
        .mapInArrow(topic_blocks.densify, topic_blocks.SKETCH_SCHEMA)
        .select(*_DOCUMENT_KEYS, array_to_vector(col("sketch")).alias("raw"))
    )
    return (
        Normalizer(inputCol="raw", outputCol="features").transform(points).drop("raw")
    )


def _clusters(points: DataFrame, topics: int, seed: int) -> DataFrame:
    """Assign each document an initial ``topic_no`` using k-means."""
    # K-means initialization samples by partition and row position, so a seed is only reproducible if both are fixed.
    num_partitions = math.ceil(points.count() / _POINTS_PER_TASK)
    ordered = points.repartition(num_partitions, *_DOCUMENT_KEYS).sortWithinPartitions(
        _DOCUMENT_KEYS
    )
    model = KMeans(k=_CLUSTERS_PER_TOPIC * topics, seed=seed, maxIter=10).fit(ordered)
    cluster_to_topic = _merge_clusters(
        np.array(model.clusterCenters()), model.summary.clusterSizes, topics
    )
    return model.transform(points).select(
        *_DOCUMENT_KEYS, lit(cluster_to_topic)[col("prediction")].alias("topic_no")
    )


def _merge_clusters(
    centroids: np.ndarray, sizes: list[int], num_groups: int
) -> list[int]:
    """Merge clusters into at most ``num_groups`` groups using Ward linkage, and return each cluster's group."""
    weights = np.maximum(sizes[: len(centroids)], 1)
    groups = np.arange(len(centroids))

    def merge_cost(pair: tuple[int, int]) -> float:
        masks = [groups == group for group in pair]
        left, right = (
            np.average(centroids[mask], axis=0, weights=weights[mask]) for mask in masks
        )
        return np.sum((left - right) ** 2) / sum(
            1 / weights[mask].sum() for mask in masks
        )

    while len(set(groups)) > num_groups:
        target, source = min(combinations(np.unique(groups), 2), key=merge_cost)
        groups[groups == source] = target
    return np.unique(groups, return_inverse=True)[1].tolist()


def _get_top_terms(term_topics: DataFrame, topic_totals: list[float]) -> DataFrame:
    """Return the terms that contribute most to each topic's KL divergence from the overall term distribution."""
    p_term = aggregate("usage", lit(0.0), lambda acc, x: acc + x) / sum(topic_totals)
    scored = term_topics.select(
        "term", p_term.alias("overall"), posexplode("usage").alias("topic_no", "part")
    )
    p_term_given_topic = col("part") / lit(topic_totals)[col("topic_no")]
    order_by = [
        (p_term_given_topic * log(p_term_given_topic / col("overall"))).desc(),
        "term",
    ]
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    top_terms = top_per_group(scored, ["topic_no"], order_by, _NUM_TOP_TERMS)
    return top_terms.groupBy("topic_no").agg(sorted_terms.alias("topic_terms"))
