"""Statistical tests of whether a string is uniformly random, implemented as column expressions.

The string's encoding is inferred first, and each test runs against that encoding's alphabet. Randomly
generated keys pass the tests; words, identifiers and paths fail them.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    cbrt,
    coalesce,
    col,
    desc,
    exp,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    pi,
    position,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from chatweir.llm.corpus import let

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# The (regex, alphabet) of each encoding, from the smallest alphabet to the largest. The smaller ones
# require both digits and letters; otherwise every long word would be classified as base 36.
ENCODINGS = {
    "hex": (r"^(?=.*\d)(?=.*[a-f])[0-9a-f]+$", _DIGITS + _LOWER[:6]),
    "upper hex": (r"^(?=.*\d)(?=.*[A-F])[0-9A-F]+$", _DIGITS + _UPPER[:6]),
    "base 32": (r"^(?=.*\d)(?=.*[A-Z])[2-7A-Z]+$", _DIGITS[2:8] + _UPPER),
    "base 36": (r"^(?=.*\d)(?=.*[a-z])[0-9a-z]+$", _DIGITS + _LOWER),
    "upper base 36": (r"^(?=.*\d)(?=.*[A-Z])[0-9A-Z]+$", _DIGITS + _UPPER),
    "base 62": (r"^[0-9A-Za-z]+$", _DIGITS + _UPPER + _LOWER),
    "base 64": (r"^", "+/" + _DIGITS + _UPPER + _LOWER),
}

# P-values are binned on a log2 scale, with _STEPS bins per bit, down to a minimum of 2**-_BITS.
_STEPS, _BITS = 8, 40


def randomness_p_value(token: Column) -> Column:
    """Return the p-value of ``token`` against uniformly random strings of the same encoding and length.

    The token must consist of two or more standard or URL-safe base 64 characters. The smallest of the
    four tests' p-values is adjusted with the Šidák correction.
    """

    def run_tests(token: Column, alphabet: Column) -> Column:
        def combine_p_values(symbols: Column) -> Column:
            size = length(alphabet)
            symbol_p_values = [
                test(symbols, size)
                for test in (symbol_uniformity, runs, serial_correlation)
            ]
            return (
                1
                - (
                    1
                    - least(class_uniformity_p_value(token, alphabet), *symbol_p_values)
                )
                ** 4
            )

        return let(
            transform(split(token, ""), lambda char: position(char, alphabet) - 1),
            combine_p_values,
        )

    normalized = translate(token, "-_", "+/")
    return let(
        normalized,
        lambda token: let(
            infer_alphabet(token), lambda alphabet: run_tests(token, alphabet)
        ),
    )


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet in :data:`ENCODINGS` whose pattern matches ``token``."""
    return coalesce(
        *[
            when(token.rlike(pattern), alphabet)
            for pattern, alphabet in ENCODINGS.values()
        ]
    )


def symbol_uniformity(symbols: Column, size: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test that all ``size`` alphabet symbols are equally frequent."""

    def find_run_boundaries(sorted_symbols: Column) -> Column:
        indices = sequence(lit(0), F.size(sorted_symbols))
        return F.filter(
            indices,
            lambda i: ~get(sorted_symbols, i).eqNullSafe(get(sorted_symbols, i - 1)),
        )

    sum_of_squares = let(
        let(sort_array(symbols), find_run_boundaries),
        lambda bounds: _sum_adjacent_pairs(bounds, lambda a, b: (b - a) ** 2),
    )
    return _chi_squared_tail(
        sum_of_squares * size / F.size(symbols) - F.size(symbols), size - 1
    )


def class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value over character classes: lowercase, uppercase and other.

    Pooling symbols into classes gives the test enough power to reject short strings.
    """

    def chi_squared_term(exclude_pattern: str) -> Column:
        observed, class_size = (
            length(regexp_replace(text, exclude_pattern, ""))
            for text in (token, alphabet)
        )
        expected = length(token) * (class_size / length(alphabet))
        return try_divide((observed - expected) ** 2, expected)

    terms = array_compact(
        array(
            chi_squared_term("[^a-z]+"),
            chi_squared_term("[^A-Z]+"),
            chi_squared_term("[A-Za-z]+"),
        )
    )
    return let(
        terms, lambda terms: _chi_squared_tail(_array_sum(terms), F.size(terms) - 1)
    )


def runs(symbols: Column, size: Column) -> Column:
    """Return the p-value of the runs test that adjacent symbols switch alphabet halves 50% of the time."""
    transitions = _sum_adjacent_pairs(
        symbols, lambda a, b: ((2 * a < size) != (2 * b < size)).cast("double")
    )
    num_pairs = F.size(symbols) - 1
    return 2 * _normal_tail(F.abs(2 * transitions - num_pairs) / sqrt(num_pairs))


def serial_correlation(symbols: Column, size: Column) -> Column:
    """Return the p-value of a lag-1 autocorrelation test on the symbols' alphabet indices."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    cross_product_sum = _sum_adjacent_pairs(
        symbols, lambda a, b: (a - mean) * (b - mean)
    )
    return 2 * _normal_tail(
        F.abs(cross_product_sum) / (variance * sqrt(F.size(symbols) - 1))
    )


def length_bucket(token: Column) -> Column:
    """Return the token's log-scale length bucket. Each bucket spans a factor of sqrt(2)."""
    return floor(2 * log2(length(token) + 0.5))


def p_value_bin(token: Column) -> Column:
    """Return the token's p-value bin. P-values near one map to bin zero, and smaller ones to higher bins."""
    return floor(-_STEPS * log2(greatest(randomness_p_value(token), lit(2.0**-_BITS))))


def compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return, per length bucket, the lowest :func:`p_value_bin` at which a token is rejected as non-random.

    Applies the Benjamini–Hochberg procedure to the single-column ``tokens``: among rejected tokens,
    the expected fraction that are truly random is at most ``false_discovery_rate``. Statistical power
    grows with length, so each bucket is a separate family of hypotheses. The procedure runs on a
    histogram of all tokens, whose size is independent of the token count.
    """
    token = tokens[0]
    histogram = tokens.groupBy(
        length_bucket(token).alias("class"), p_value_bin(token).alias("level")
    ).count()
    bucket_window = Window.partitionBy("class")
    cumulative_fraction = F.sum("count").over(
        bucket_window.orderBy(desc("level"))
    ) / F.sum("count").over(bucket_window)
    tested_bins = histogram.withColumn(
        "passes",
        2 ** (-col("level") / _STEPS) <= false_discovery_rate * cumulative_fraction,
    )
    return dict(
        tested_bins.filter("passes").groupBy("class").agg(F.min("level")).collect()
    )


def _sum_adjacent_pairs(
    symbols: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = F.size(symbols) - 1
    return _array_sum(
        zip_with(
            F.slice(symbols, 1, num_pairs), F.slice(symbols, 2, num_pairs), pair_fn
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability.

    Uses the Börjesson-Sundberg approximation, which is accurate to 0.3% even far into the tail.
    """

    def tail_probability(z: Column) -> Column:
        upper_tail = (
            exp(-z * z / 2)
            / sqrt(2 * pi())
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, tail_probability)
