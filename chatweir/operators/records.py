"""Serialization of the topic's chat records: UTF-8 JSON objects with four nullable string fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    struct,
    to_json,
    try_validate_utf8,
)

from chatweir.functions.times import round_to_second
from chatweir.operators.documents import with_parsed_json

# Maps message columns to JSON keys, in serialization order.
RECORD_KEYS = {
    "channel_name": "channelName",
    "chat_type": "chat_type",
    "nickname": "nickname",
    "msg": "msg",
}
CONTENT = list(RECORD_KEYS)

_RECORD = f"struct<{', '.join(f'{key}: string' for key in RECORD_KEYS.values())}>"


def encode_records(
    messages: DataFrame,
    partition: Column,
    offset: Column,
    published_at: Column,
    headers: dict[str, Column],
) -> DataFrame:
    """Serialize ``messages`` into topic envelopes, keeping null fields and leaving Unicode unescaped."""
    record = struct(*[col(column).alias(key) for column, key in RECORD_KEYS.items()])
    header_exprs = [
        expr
        for key, value in headers.items()
        for expr in (lit(key), value.cast("string"))
    ]
    return messages.select(
        offset.alias("topic_offset"),
        partition.cast("bigint").alias("topic_partition"),
        published_at.alias("published_at"),
        to_json(record, {"ignoreNullFields": "false"}).cast("binary").alias("payload"),
        create_map(*header_exprs).alias("headers"),
    )


def decode_records(envelopes: DataFrame) -> DataFrame:
    """Replace each envelope's payload with the deserialized fields, ``readable``, ``ts`` and ``id``.

    A payload that is not a valid UTF-8 JSON object yields a row with null fields, so every offset is
    accounted for. The id is the partition followed by the offset zero-padded to 19 digits, which makes
    it unique and stable across replays.
    """
    text = try_validate_utf8(col("payload").cast("string"))
    fields = {column: col("_record")[key] for column, key in RECORD_KEYS.items()}
    record_id = F.expr("topic_partition * 10000000000000000000 + topic_offset").cast(
        "decimal(38, 0)"
    )
    metadata = {
        "readable": col("_record").isNotNull(),
        "ts": round_to_second("published_at"),
        "id": record_id,
    }
    parsed = with_parsed_json(envelopes, "_record", text, _RECORD)
    return parsed.withColumns(fields | metadata).drop("_record", "payload")
