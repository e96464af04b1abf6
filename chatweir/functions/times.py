"""Date and time expressions. All use epoch values, so they are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    from_utc_timestamp,
    lit,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
)

LOCAL_ZONE = "Asia/Seoul"

MINUTE = 60
HOUR = 3600
DAY = 86400

# Window durations, in seconds, for the dashboard charts and the chat index.
CHART_WINDOW = 5 * MINUTE
INDEX_WINDOW = 10


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Convert ``as_of`` to UTC. Naive datetimes are treated as UTC, and ``None`` means the current time."""
    if as_of is None:
        return datetime.now(UTC)
    return as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)


def window_index_at(as_of: datetime | None, window_seconds: int) -> int:
    """Return the index of the epoch-aligned tumbling window that contains ``as_of``."""
    return int(resolve_as_of(as_of).timestamp() // window_seconds)


def window_start_datetime(window_idx: int, window_seconds: int) -> datetime:
    """Return the start of window ``window_idx`` as a UTC datetime."""
    return datetime.fromtimestamp(window_idx * window_seconds, UTC)


def window_index(ts: Column | str, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains ``ts``."""
    return floor(unix_seconds(ts) / window_seconds)


def window_start_timestamp(window_idx: Column, window_seconds: int) -> Column:
    """Return the start of window ``window_idx`` as a timestamp column."""
    return timestamp_seconds(window_idx * window_seconds)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to ``ts``."""
    return timestamp_micros(unix_micros(ts) + seconds * 1_000_000)


def round_to_second(ts: Column | str) -> Column:
    """Round ``ts`` half-up to the nearest second, matching how the chat table stores it."""
    return timestamp_seconds(floor((unix_millis(ts) + 500) / 1000))


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return date_from_unix_date(window_index(ts, DAY).cast("int"))


def to_local_timestamp(ts: Column | str) -> Column:
    """Shift ``ts`` so that it shows the local wall-clock time when rendered in UTC."""
    return from_utc_timestamp(ts, LOCAL_ZONE)


def local_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in the audience's time zone, ``LOCAL_ZONE``."""
    return utc_date(to_local_timestamp(ts))


def local_date_bounds(start_date: date, end_date: date) -> tuple[datetime, datetime]:
    """Return the half-open datetime range covering local dates ``start_date`` through ``end_date``."""
    midnight = time(tzinfo=ZoneInfo(LOCAL_ZONE))
    return datetime.combine(start_date, midnight), datetime.combine(
        end_date + timedelta(days=1), midnight
    )


def explode_week_end_dates(day: Column) -> Column:
    """Explode ``day`` into the end dates of the seven trailing 7-day windows that contain it."""
    return explode(array(*[date_add(day, offset) for offset in range(7)]))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to the second."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")


def format_local_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in local time."""
    return format_utc_timestamp(to_local_timestamp(ts))


def format_chart_label(ts: Column | str) -> Column:
    """Format ``ts`` as ``MM-dd HH:mm`` in local time."""
    return substring(format_local_timestamp(ts), -14, 11)
