"""Dashboard queries, run individually or as a batch over all logged requests."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chatweir.functions.times import local_date_bounds, resolve_as_of
from chatweir.operators import charts, search, suggestions
from chatweir.session import materialize, resolve_output_folder, repartition_if_needed
from chatweir.sources.chat_table import read_chat
from chatweir.sources.landed import read_table
from chatweir.sources.outputs import write_dataset

_WORD_INDEX = "word_index"


def recent_counts(
    spark: SparkSession, data_dir: str, channel: str, as_of: datetime | None = None
) -> DataFrame:
    """Return a channel's message counts for the last five complete windows before ``as_of`` (default: now)."""
    as_of = resolve_as_of(as_of)
    return charts.recent_counts(
        read_chat(spark, data_dir, charts.chart_span(as_of)), channel, as_of
    )


def channel_history(spark: SparkSession, data_dir: str, channel: str) -> DataFrame:
    """Return a channel's full chat history with local timestamps."""
    return search.displayed(
        search.channel_history(read_chat(spark, data_dir), channel), "id"
    )


def nickname_search(
    spark: SparkSession,
    data_dir: str,
    channel: str,
    nickname: str,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return all messages sent by a nickname in a channel."""
    matches = search.nickname_search(
        read_chat(spark, data_dir), channel, nickname, ignore_accents
    )
    return search.displayed(matches, "id")


def message_search(
    spark: SparkSession,
    data_dir: str,
    channel: str,
    keyword: str,
    literal: bool = False,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return a channel's latest 100 messages containing a keyword. SQL wildcards apply unless ``literal`` is set."""
    matches = search.message_search(
        read_chat(spark, data_dir), channel, keyword, literal, ignore_accents
    )
    return search.displayed(matches, "id")


def search_dates(
    spark: SparkSession, data_dir: str, keyword: str, first_day: date, last_day: date
) -> DataFrame:
    """Search all channels for messages containing a literal keyword within a local date range."""
    chat = read_chat(spark, data_dir, local_date_bounds(first_day, last_day))
    matches = search.date_range_search(chat, keyword, first_day, last_day)
    return search.displayed(matches, "id", "channel_name")


def batch_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts for every chart request, using each request's channel and as-of time."""
    return charts.answer_count_requests(
        _read_requests(spark, data_dir), read_chat(spark, data_dir)
    )


def batch_nickname_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for every nickname search request."""
    matches = search.answer_nickname_requests(
        _read_requests(spark, data_dir), read_chat(spark, data_dir)
    )
    return search.displayed(matches, "request_id", "id")


def batch_message_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 matches for every keyword search request."""
    matches = search.answer_message_requests(
        _read_requests(spark, data_dir),
        repartition_if_needed(read_chat(spark, data_dir)),
    )
    return search.displayed(matches, "request_id", "id")


def channel_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three similar known names for each unknown channel name that users requested."""
    return suggestions.suggest_names(
        _read_requests(spark, data_dir), read_chat(spark, data_dir)
    )


def message_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inverted word index, sorted by channel and term to enable data skipping on lookups."""
    index = materialize(
        search.word_index(repartition_if_needed(read_chat(spark, data_dir)))
    ).orderBy("channel_name", "term")
    return write_dataset(index, resolve_output_folder(spark, output_dir), _WORD_INDEX)


def indexed_word_search(
    spark: SparkSession, data_dir: str, index_dir: str, channel: str, term: str
) -> DataFrame:
    """Return a channel's latest 100 messages containing a term, using the index in ``index_dir``."""
    index = spark.read.parquet(f"{index_dir}/{_WORD_INDEX}")
    return search.displayed(
        search.indexed_search(index, read_chat(spark, data_dir), channel, term), "id"
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_requests")
