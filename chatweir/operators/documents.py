"""Strict JSON parsing for raw text that may be truncated, have trailing content or not match the schema."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated so that it cannot collide with the input text.
_END_MARKER = uuid.uuid4().hex


def with_parsed_json(
    df: DataFrame, output_column: str, text: Column, schema: str
) -> DataFrame:
    """Add ``text`` parsed as ``schema``, or null if it is invalid JSON or has the wrong top-level type.

    A nested value of the wrong type becomes null without affecting other values. A field of type
    ``variant`` is null only if its key is absent.
    """
    # Spark's parser ignores anything after the first value. Wrap the text in an array with an end
    # marker, which only parses as the second element if the entire document is valid.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))
    is_valid = try_variant_get(output_column, "$[1]", "string") == _END_MARKER
    # Use explode because a plain projection would be inlined into every filter on it, re-parsing the text.
    for expr in (
        wrapped,
        when(is_valid, try_variant_get(output_column, "$[0]", schema)),
    ):
        df = df.withColumn(output_column, explode(array(expr)))
    return df
