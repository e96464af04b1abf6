"""Channel name history. Stored chat identifies channels only by name, and names can move between channels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from chatweir.functions.times import HOUR, MINUTE, window_index
from chatweir.operators.graphs import connected_components
from chatweir.operators.joins import join_lookup, join_skewed, with_group_totals
from chatweir.operators.listings import parse_responses
from chatweir.operators.ordering import (
    last_per_group,
    with_previous,
    with_running_total,
)
from chatweir.session import materialize

_LOOKUP_ORDER = ["fetched_at", "lookup_id"]


def extract_channel_names(lookups: DataFrame) -> DataFrame:
    """Return the successful lookups with their parsed ``channel_name``."""
    responses = parse_responses(lookups, "struct<channelName: string>")
    names = responses.select(
        "channel_id", *_LOOKUP_ORDER, col("content.channelName").alias("channel_name")
    )
    return names.dropna(subset="channel_name")


def get_latest_channel_names(lookups: DataFrame) -> DataFrame:
    """Return each channel's name from its latest successful lookup."""
    latest = last_per_group(
        extract_channel_names(lookups), ["channel_id"], _LOOKUP_ORDER
    )
    return latest.select("channel_id", "channel_name")


def with_channel_name_as_of_receipt(
    items: DataFrame, channel_names: DataFrame
) -> DataFrame:
    """Add the ``lookup_id``, ``fetched_at`` and ``channel_name`` valid when each item was received.

    Uses the channel's latest lookup in ``channel_names`` as of that time, falling back to its first one.
    The columns are null for channels with no lookups. An item is only compared with lookups valid in its hour.
    """
    next_at = lead("fetched_at").over(
        Window.partitionBy("channel_id").orderBy(_LOOKUP_ORDER)
    )
    is_first = (
        row_number().over(Window.partitionBy("channel_id").orderBy(_LOOKUP_ORDER)) == 1
    )
    intervals = channel_names.distinct().withColumns(
        {"since": when(~is_first, col("fetched_at")), "until": next_at}
    )

    hourly = items.withColumn("hour", window_index("received_at", HOUR))
    hour = col("hour")
    in_hour = hour.between(
        *[coalesce(window_index(bound, HOUR), hour) for bound in ("since", "until")]
    )
    intervals = (
        hourly.select("channel_id", "hour")
        .distinct()
        .join(intervals, "channel_id")
        .filter(in_hour)
    )
    in_interval = expr(
        "(since IS NULL OR received_at >= since) AND (until IS NULL OR received_at < until)"
    )
    return join_lookup(
        hourly, intervals, ["channel_id", "hour"], "left", in_interval, "frame_id"
    ).drop("hour", "since", "until")


def build_name_periods(lookups: DataFrame) -> DataFrame:
    """Build the validity periods ``[valid_from, valid_to)`` of each channel's names; the latest is open-ended.

    ``period_no`` is unique across channels and decreases by one from each period to the next.
    """
    lagged = with_previous(
        extract_channel_names(lookups).distinct(),
        "channel_id",
        _LOOKUP_ORDER,
        ["channel_name"],
    )
    name_changes = lagged.filter(
        ~col("channel_name").eqNullSafe(col("previous.channel_name"))
    )
    newest_first = [desc(name) for name in _LOOKUP_ORDER]
    periods = with_previous(
        name_changes.drop("previous", "row_no"),
        "channel_id",
        newest_first,
        ["fetched_at"],
    )
    return periods.select(
        "channel_id",
        col("row_no").alias("period_no"),
        "channel_name",
        col("fetched_at").alias("valid_from"),
        col("previous.fetched_at").alias("valid_to"),
    )


def build_name_history(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from :func:`build_name_periods`, with a 1-based ``version_no`` per channel."""
    oldest_period_no = F.max("period_no").alias("oldest")
    periods = with_group_totals(
        build_name_periods(lookups),
        ["channel_id"],
        [oldest_period_no],
        salt_by="period_no",
    )
    version = (col("oldest") - col("period_no") + 1).cast("int").alias("version_no")
    return periods.select(
        "channel_id", version, "channel_name", "valid_from", "valid_to"
    )


def with_channel_ids(chat: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the number of channels using each message's channel name at the time, and the id if unambiguous.

    This is a binned range join: each name's timeline is split into as many equal-width bins as it has
    segments. A message is only compared with the segments in its bin, not the name's full history.
    """
    segments = materialize(_build_name_timelines(periods))
    start = unix_seconds("valid_from")
    bin_specs = segments.groupBy("channel_name").agg(
        F.min(start).alias("origin"),
        ((F.max(start) - F.min(start) + 1) / count("*")).alias("width"),
        (count("*") - 1).alias("last_cell"),
    )

    def bin_index(ts_col: str) -> Column:
        return least(
            floor((unix_seconds(ts_col) - col("origin")) / col("width")), "last_cell"
        )

    spanned_bins = explode(
        sequence(bin_index("valid_from"), bin_index("valid_to"))
    ).alias("cell")
    binned_segments = join_skewed(segments, bin_specs, "channel_name").select(
        *segments.columns, spanned_bins
    )
    binned_chat = join_lookup(
        chat, bin_specs, ["channel_name"], "left", salt_by="id"
    ).withColumn("cell", bin_index("ts"))
    ts, end = col("ts"), col("valid_to")
    in_segment = (ts >= col("valid_from")) & (end.isNull() | (ts < end))
    matched = join_lookup(
        binned_chat,
        binned_segments,
        ["channel_name", "cell"],
        "left",
        in_segment,
        salt_by="id",
    )
    return matched.select(*chat.columns, "channel_id", "candidate_count").fillna(
        0, "candidate_count"
    )


def _build_name_timelines(periods: DataFrame) -> DataFrame:
    """Split each name's history into disjoint segments in which the set of channels using it is constant.

    A sweep line over the period boundaries counts the open periods and XORs their ``period_no`` values.
    When exactly one period is open, the XOR equals its ``period_no``.
    """
    periods = materialize(periods)
    boundary_events = array(
        struct(col("valid_from").alias("at"), lit(1).alias("open")),
        struct(col("valid_to").alias("at"), lit(-1).alias("open")),
    )
    aggregations = {"open": F.sum, "period_no": bit_xor}
    deltas = (
        periods.select("channel_name", "period_no", inline(boundary_events))
        .dropna(subset="at")
        .groupBy("channel_name", "at")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()])
    )
    running_totals = with_running_total(
        deltas, "channel_name", "at", window_index("at", MINUTE), aggregations
    )
    segments = with_previous(
        running_totals, "channel_name", [desc("at")], ["at"]
    ).filter(col("open") > 0)
    return segments.join(
        periods.select("period_no", "channel_id"), "period_no", "left"
    ).select(
        "channel_name",
        col("at").alias("valid_from"),
        col("previous.at").alias("valid_to"),
        when(col("open") == 1, col("channel_id")).alias("channel_id"),
        col("open").cast("int").alias("candidate_count"),
    )


def find_identity_groups(pairs: DataFrame) -> DataFrame:
    """Group the ids in ``(channel_id, channel_name)`` pairs that are transitively linked by shared names."""
    # Linking each channel to the smallest id sharing its name connects them all without a pairwise join.
    hub = F.min("channel_id").alias("hub")
    edges = materialize(
        with_group_totals(
            pairs.dropna().distinct(), ["channel_name"], [hub], salt_by="channel_id"
        )
    )
    components = connected_components(edges.select("channel_id", "hub")).toDF(
        "channel_id", "group_id"
    )
    members = materialize(
        edges.groupBy("channel_id")
        .agg(count_if(col("hub") == col("channel_id")).alias("names_led"))
        .join(components, "channel_id", "left")
        .withColumn("group_id", coalesce("group_id", "channel_id"))
    )
    size_aggs = [count("*").alias("id_count"), F.sum("names_led").alias("name_count")]
    grouped = with_group_totals(members, ["group_id"], size_aggs, salt_by="channel_id")
    return grouped.select("channel_id", "group_id", "id_count", "name_count")
