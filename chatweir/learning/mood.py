"""Message mood classification using naive Bayes on binary term features, trained on manual labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    when,
)

from chatweir.functions.text import is_blank, tokenize
from chatweir.functions.times import CHART_WINDOW, window_index, window_start_timestamp

# No terms are dropped. Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**17
_SMOOTHING = 0.1


def labelled_messages(chat: DataFrame, labels: DataFrame) -> DataFrame:
    """Join deduplicated labels to messages and return ``ts``, ``msg`` and ``true_mood``, dropping rows with nulls."""
    distinct_labels = labels.dropna().distinct().toDF("id", "true_mood")
    return (
        chat.select("id", "ts", "msg").dropna().join(distinct_labels, "id").drop("id")
    )


def train_mood_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit the classifier in one pass over the labelled messages. Return ``None`` if there are no labels."""
    label_indexer = StringIndexer(inputCol="true_mood", outputCol="label").fit(train_df)
    if not label_indexer.labels:
        return None
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    classifier = NaiveBayes(
        smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="mood", labels=label_indexer.labels
    )
    return Pipeline(stages=[hashing_tf, classifier, label_decoder]).fit(
        _with_words(label_indexer.transform(train_df))
    )


def predict_mood(messages: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``mood`` column predicted from ``msg``. It is null if ``msg`` is null or ``model`` is ``None``."""
    if model is None:
        return messages.withColumn("mood", lit(None).cast("string"))
    mood = when(col("msg").isNotNull(), col("mood")).alias("mood")
    return model.transform(_with_words(messages)).select(*messages.columns, mood)


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the predictions and of a majority-class baseline."""
    per_mood = predictions.groupBy("true_mood").agg(
        count("*").alias("labels"),
        count_if(col("mood") == col("true_mood")).alias("right"),
    )
    return per_mood.agg(
        coalesce(F.sum("labels"), lit(0)).alias("test_labels"),
        (F.sum("right") / F.sum("labels")).alias("accuracy"),
        (F.max("labels") / F.sum("labels")).alias("commonest_share"),
    )


def mood_shares(messages: DataFrame, window_seconds: int = CHART_WINDOW) -> DataFrame:
    """Compute each mood's share of messages per channel and window."""
    window_start = window_start_timestamp(
        window_index("ts", window_seconds), window_seconds
    ).alias("window_start")
    total = F.sum("message_count").over(
        Window.partitionBy("channel_name", "window_start")
    )
    return (
        messages.dropna(subset=["channel_name", "ts", "mood"])
        .groupBy("channel_name", window_start, "mood")
        .agg(count("*").alias("message_count"))
        .withColumn("mood_share", col("message_count") / total)
    )


def _with_words(messages: DataFrame) -> DataFrame:
    text = when(is_blank(col("msg")), "(blank)").otherwise(col("msg"))
    # Laughing and crying are typed as character runs of arbitrary length, so collapse each run to two characters.
    collapsed = regexp_replace(text, r"(.)\1{2,}+", "$1$1")
    return messages.withColumn("words", tokenize(collapsed))
