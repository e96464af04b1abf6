"""Jobs that train machine learning models on chat data.

Predictive models are trained on data before ``train_until`` and evaluated on later data against a
simple baseline. The metrics are logged and written alongside the job's other output.
"""

import logging
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatweir.functions.times import resolve_as_of
from chatweir.learning import forecast, mood, segments, topics
from chatweir.learning.recommendations import Recommender
from chatweir.session import materialize, resolve_output_folder, repartition_if_needed
from chatweir.sources.chat_table import read_chat
from chatweir.sources.landed import read_table
from chatweir.sources.outputs import write_dataset

log = logging.getLogger(__name__)

TRAIN_UNTIL = datetime(2025, 3, 26, tzinfo=UTC)


def chat_mood_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save a mood model, classify every message, and write each channel's mood shares over time."""
    folder = resolve_output_folder(spark, output_dir)
    chat = read_chat(spark, data_dir)
    labelled = materialize(
        mood.labelled_messages(chat, read_table(spark, data_dir, "mood_labels"))
    )
    in_training_set = col("ts") < resolve_as_of(train_until)

    model = mood.train_mood_model(labelled.filter(in_training_set))
    if model is not None:
        model.write().overwrite().save(f"{folder}/mood_model")
        model = PipelineModel.load(f"{folder}/mood_model")
    _report_metrics(
        mood.evaluate_accuracy(
            mood.predict_mood(labelled.filter(~in_training_set), model)
        ),
        folder,
        "mood_accuracy",
    )

    predictions = mood.predict_mood(repartition_if_needed(chat), model).select(
        "id", "channel_name", "ts", "mood"
    )
    moods = write_dataset(predictions, folder, "message_moods")
    write_dataset(mood.mood_shares(moods), folder, "mood_shares")
    return moods


def chatter_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster chatters into five segments and write each segment's size and centroid."""
    segmented_profiles = segments.with_segments(
        segments.chatter_profiles(read_chat(spark, data_dir))
    )
    write_dataset(
        segments.segment_centres(segmented_profiles),
        resolve_output_folder(spark, output_dir),
        "segment_centres",
    )
    return segmented_profiles


def chat_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Predict each active channel's message count for the next five minutes."""
    forecasts = forecast.forecast_volume(read_chat(spark, data_dir), train_until)
    _report_metrics(
        forecast.forecast_errors(forecasts),
        resolve_output_folder(spark, output_dir),
        "forecast_errors",
    )
    return forecasts


def channel_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Recommend five channels per chatter, excluding those they have already chatted in."""
    folder = resolve_output_folder(spark, output_dir)
    chat = read_chat(spark, data_dir)
    in_training_set = col("ts") < resolve_as_of(train_until)
    recommender = Recommender(chat.filter(in_training_set))
    recommendations = write_dataset(recommender.recommend(), folder, "recommendations")
    _report_metrics(
        recommender.hit_rates(recommendations, chat.filter(~in_training_set)),
        folder,
        "hit_rates",
    )
    return recommendations


def chat_topics(spark: SparkSession, data_dir: str, topic_count: int = 10) -> DataFrame:
    """Fit a topic model to the chat and return the topic distribution per channel and day."""
    return topics.compute_topic_mixes(
        repartition_if_needed(read_chat(spark, data_dir)), topic_count
    )


def _report_metrics(metrics: DataFrame, folder: str, name: str) -> None:
    log.info("%s: %s", name, write_dataset(metrics, folder, name).first().asDict())
