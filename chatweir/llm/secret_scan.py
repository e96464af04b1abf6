"""Detect and redact secrets using only Spark's built-in functions.

Three base patterns match secrets with a recognizable format. Any other long run of key characters is
a candidate, and is reported as a ``random`` secret unless the tests in :mod:`chatweir.llm.randomness`
reject it. A first pass over the corpus computes the rejection thresholds, and a second applies them
to each row. Only the candidates are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    explode_outer,
    floor,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from chatweir.llm.corpus import let, select_texts, sanitized_text
from chatweir.llm.randomness import (
    compute_rejection_thresholds,
    length_bucket,
    p_value_bin,
)

SECRET_KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERY_RATE = 0.02
MIN_RANDOM_LENGTH = 20

# Base patterns: an assignment to a credential-like name, an access key id and a run of lowercase hex digits.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_MIN_ASSIGNED_LENGTH = 12
_CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_RANDOM_LENGTH},}}"

LengthFunction = Callable[[Column], Column]


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of the secrets in its text.

    Spans are ``(kind, start, end)`` structs, sorted by start and then in :data:`SECRET_KINDS` order.
    Offsets are zero-based code points, and ``end`` is exclusive. Spans of one kind are the leftmost
    non-overlapping matches. Different kinds may overlap, but no ``random`` span is contained in a base span.

    Texts are never truncated, and a null or empty text has no spans. Every row is returned, including
    duplicates and rows with a null id. Each distinct candidate counts as one hypothesis for the
    ``false_discovery_rate``. Other columns are ignored, regardless of their names. Empty input gives
    empty output.
    """
    thresholds = _build_threshold_map(docs, false_discovery_rate)
    return select_texts(docs).select(
        "doc_id", _find_secret_spans(col("text"), thresholds, length).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    length_column: str = "n_chars",
) -> DataFrame:
    """Replace the :func:`scan_secrets` spans in ``text`` with ``placeholder``, keeping all rows and columns.

    Overlapping or adjacent spans get a single placeholder. If ``length_column`` exists, it is recomputed
    from the redacted text. Rows without secrets are returned unchanged, including any nulls.
    """
    spans = _find_secret_spans(
        sanitized_text(), _build_threshold_map(docs, false_discovery_rate), octet_length
    )

    def redact_text(spans: Column) -> Column:
        replaced = let(
            sanitized_text().cast("binary"),
            lambda content: _replace(content, spans, placeholder),
        )
        return when(size(spans) > 0, replaced)

    row = col("row")
    redacted_text = col("redacted")
    updated_row = row.withField("text", redacted_text)
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            length_column,
            length(redacted_text).cast(docs.schema[length_column].dataType),
        )
    with_redactions = docs.select(
        struct("*").alias("row"), let(spans, redact_text).alias("redacted")
    )
    return with_redactions.select(
        when(redacted_text.isNull(), row).otherwise(updated_row).alias("row")
    ).select("row.*")


def _build_threshold_map(docs: DataFrame, false_discovery_rate: float) -> Column:
    """Return the corpus's rejection thresholds as a map column keyed by length bucket."""
    candidates = docs.select(
        explode_outer(
            regexp_extract_all(sanitized_text(), lit(_CANDIDATE_PATTERN), 0)
        ).alias("token")
    )
    thresholds = compute_rejection_thresholds(
        candidates.dropna().distinct(), false_discovery_rate
    )
    return create_map(
        *[lit(number) for pair in thresholds.items() for number in pair]
    ).cast("map<bigint, bigint>")


def _find_secret_spans(
    text: Column, thresholds: Column, length_fn: LengthFunction
) -> Column:
    """Return the sorted secret spans in ``text``, with offsets in the units of ``length_fn``."""

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        return coalesce(
            p_value_bin(match) < thresholds[length_bucket(match)], lit(True)
        )

    def find_spans(text: Column) -> Column:
        all_spans = concat(
            _find_pattern_spans(
                text, length_fn, "assign", _ASSIGNMENT_PATTERN, has_min_value_length
            ),
            _find_pattern_spans(text, length_fn, "access", _ACCESS_KEY_PATTERN),
            _find_pattern_spans(text, length_fn, "hex", _HEX_PATTERN),
            _find_pattern_spans(
                text, length_fn, "random", _CANDIDATE_PATTERN, is_random
            ),
        )
        return let(sort_array(all_spans), _drop_covered_spans)

    def with_kind_name(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(let(text, find_spans), with_kind_name)


def _find_pattern_spans(
    text: Column,
    length_fn: LengthFunction,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda _: lit(True),
) -> Column:
    """Return the spans of the ``pattern`` matches that satisfy ``predicate``.

    End offsets are the cumulative lengths of the matches and the gaps before them.
    """

    def to_span(match: Column, end: Column) -> Column:
        fields = (
            (end - length_fn(match)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("kind"),
            end.alias("end"),
        )
        return when(predicate(match), struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            ),
            lambda a, b: a + b,
        )
        spans = F.filter(
            zip_with(matches, ends, to_span), lambda span: span.isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array. Uses stride doubling, since appending would be quadratic."""

    def step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda total, i: when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(values) + 1))), values, step)

    return let(values, scan)


def _preceding_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span (-1 for the first), followed by the overall maximum."""
    return _prefix_scan(array_prepend(spans["end"], -1), greatest)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop ``random`` spans that are fully covered by a base span. ``spans`` must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != SECRET_KINDS.index("random"))
            | (span["end"] > max_ends[i]),
        )

    return let(_preceding_max_ends(spans), filter_spans)


def _replace(content: Column, spans: Column, placeholder: str) -> Column:
    """Replace ``spans`` in UTF-8 ``content``. Uses byte offsets, since slicing by code point requires a scan."""

    def slice_content(start: Column, end: Column) -> Column:
        start = greatest(start, lit(0))
        return substring(content, start + 1, end - start).cast("string")

    def join_segments(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = slice_content(max_ends[i], span["start"])
            return when(span["start"] > max_ends[i], concat(prefix, lit(placeholder)))

        suffix = slice_content(element_at(max_ends, -1), length(content))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(_preceding_max_ends(spans), join_segments)
