"""Five-minute message volume forecasts per channel, using ridge regression on log-transformed recent counts."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
    size,
    unix_seconds,
)

from chatweir.functions.times import (
    CHART_WINDOW,
    MINUTE,
    window_index_at,
    window_index,
    window_start_timestamp,
)
from chatweir.session import materialize_with_aggregates

_FEATURE_COLUMNS = [
    "message_count",
    "busy_seconds",
    "late_seconds",
    "quiet_tail",
    "previous_count",
    "past_half_hour",
]
# Ridge penalty strength as an equivalent number of examples, so it weakens as the training set grows.
_PRIOR_EXAMPLES = 5


def build_window_features(chat: DataFrame) -> DataFrame:
    """Compute end-of-window features and the ``next_count`` target for each channel and non-empty window.

    The number of active seconds measures sustained activity better than the message count, which spam inflates.
    """
    second_in_window = pmod("second", CHART_WINDOW)

    def rolling_count(start: int, end: int) -> Column:
        window_spec = (
            Window.partitionBy("channel_name").orderBy("slot").rangeBetween(start, end)
        )
        return coalesce(F.sum("message_count").over(window_spec), lit(0))

    active_seconds = collect_set(second_in_window)
    return (
        chat.dropna(subset=["channel_name", "ts"])
        .withColumn("second", unix_seconds("ts"))
        .groupBy("channel_name", window_index("ts", CHART_WINDOW).alias("slot"))
        .agg(
            count("*").alias("message_count"),
            size(active_seconds).alias("busy_seconds"),
            size(
                F.filter(
                    active_seconds, lambda second: second >= CHART_WINDOW - 2 * MINUTE
                )
            ).alias("late_seconds"),
            (CHART_WINDOW - F.max(second_in_window)).alias("quiet_tail"),
        )
        .withColumns(
            {
                "previous_count": rolling_count(-1, -1),
                "past_half_hour": rolling_count(-6, -1),
                "next_count": rolling_count(1, 1),
            }
        )
    )


def forecast_volume(chat: DataFrame, train_until: datetime) -> DataFrame:
    """Train on chat before ``train_until`` and predict the next count for each later, completed window.

    The target is the log change from the last count, so predictions stay near that count when data is scarce.
    """
    window_idx = col("slot")
    cutoff_idx = window_index_at(train_until, CHART_WINDOW)
    is_train = window_idx + 1 < cutoff_idx
    features, num_examples = materialize_with_aggregates(
        build_window_features(chat), count_if(is_train)
    )
    log_count = log1p("message_count")
    model_cols = {
        "features": array_to_vector(array(*[log1p(name) for name in _FEATURE_COLUMNS])),
        "label": log1p("next_count") - log_count,
    }
    # Add a synthetic all-zero example (an inactive channel stays inactive), so the training set is never empty.
    zero_row = chat.sparkSession.range(1).select(
        *[lit(0).alias(name) for name in (*_FEATURE_COLUMNS, "next_count")]
    )
    train_df = features.filter(is_train).select(
        *zero_row.columns, lit(1.0).alias("weight")
    )
    train_df = train_df.union(
        zero_row.withColumn("weight", lit(1 / (num_examples + 1)))
    )
    regression = LinearRegression(
        regParam=_PRIOR_EXAMPLES / (num_examples + 1),
        solver="normal",
        weightCol="weight",
    )
    predictions = regression.fit(train_df.withColumns(model_cols)).transform(
        features.withColumns(model_cols)
    )
    return predictions.filter(
        (window_idx >= cutoff_idx)
        & (window_idx < features.select(F.max(window_idx)).scalar())
    ).select(
        "channel_name",
        window_start_timestamp(window_idx, CHART_WINDOW).alias("window_start"),
        "message_count",
        "next_count",
        greatest(expm1(log_count + col("prediction")), lit(0.0)).alias(
            "predicted_count"
        ),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean squared log error of the forecasts and of a last-count baseline."""

    def mean_squared_log_error(prediction_col: str) -> Column:
        return avg((log1p(prediction_col) - log1p("next_count")) ** 2)

    return forecasts.agg(
        count("*").alias("forecasts"),
        mean_squared_log_error("predicted_count").alias("mean_error"),
        mean_squared_log_error("message_count").alias("last_count_error"),
    )
