"""Column expressions for tokenization, character n-grams and wildcard message search."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    collate,
    concat,
    format_string,
    length,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    when,
)

_TERM_PATTERN = r"[^ \t\r\n]+"
SPECIAL_CHARACTERS = r"[%_\\]"


def normalize_text(text: Column | str, ignore_accents: bool = False) -> Column:
    """Normalize ``text`` for case-insensitive and, optionally, accent-insensitive comparison."""
    return collate(text, "UNICODE_CI_AI") if ignore_accents else lower(text)


def tokenize(text: Column | str) -> Column:
    """Lowercase ``text`` and split it on spaces, tabs and line breaks, keeping duplicate tokens."""
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def is_blank(text: Column) -> Column:
    """Return true where ``text`` is null or contains no tokens."""
    return text.isNull() | ~text.rlike(_TERM_PATTERN)


def char_ngrams(text: Column, width: int) -> Column:
    """Extract all overlapping n-grams of ``width`` code points from ``text``."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))"), 1)


def keyword_regex(keyword: Column) -> Column:
    """Convert the ``LIKE`` pattern ``%keyword%`` to a regular expression.

    ``%`` matches any sequence of characters and ``_`` matches one. A backslash can escape any character,
    which Spark's built-in ``LIKE`` does not allow. The segment after each ``%`` is an atomic group, so
    a keyword with many wildcards cannot cause catastrophic backtracking on a long message.
    """

    def token_to_regex(token: Column) -> Column:
        literal = format_string(r"\x{%x}", F.ascii(substring(token, -1, 1)))
        return when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(literal)

    tokens = regexp_extract_all(
        concat(lit("%"), keyword, lit("%")), lit(r"(?s)\\?."), 0
    )
    return concat(
        lit(r"(?s)\A(?>"),
        array_join(transform(tokens, token_to_regex), ""),
        lit(r"\z)"),
    )


def longest_literal(keyword: Column) -> Column:
    """Return the longest substring of ``keyword`` with no wildcard or backslash. Every match contains it."""
    literals = split(keyword, SPECIAL_CHARACTERS)
    by_length = transform(
        literals, lambda literal: struct(length(literal), literal.alias("piece"))
    )
    return array_max(by_length)["piece"]
