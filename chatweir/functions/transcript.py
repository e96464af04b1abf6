"""Line formatting for the collectors' text logs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit

from chatweir.functions.times import format_utc_timestamp

# Log line format strings, and the placeholder for a null nickname or message.
_CHANNEL_FORMAT = "[%s]"
_MESSAGE_FORMAT = "[%s][%s] %s : %s"
_NULL_PLACEHOLDER = "None"


def format_log_line(with_channel: bool = True) -> Column:
    """Format a collected message as ``[channel][time][type] nickname : msg``, with the time in UTC."""
    text_cols = [coalesce(name, lit(_NULL_PLACEHOLDER)) for name in ("nickname", "msg")]
    values = [format_utc_timestamp("sent_at"), "chat_type", *text_cols]
    if with_channel:
        return format_string(_CHANNEL_FORMAT + _MESSAGE_FORMAT, "channel_name", *values)
    return format_string(_MESSAGE_FORMAT, *values)
