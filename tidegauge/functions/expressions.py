"""Shared column expressions that keep parsing and scoring consistent across jobs.

Spark's built-in conversions are too permissive for market data: they accept "1d" and "NaN" as numbers, "2024"
as a date, and JSON with trailing text, and they derive dates in the session time zone. These
expressions are strict, return null for invalid input, and always use UTC.
"""

from math import inf

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidegauge.rules import IndicatorRule

SECONDS_PER_DAY = 86_400

DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
CALENDAR_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < inf, value)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC on a date, regardless of the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. Allows an exponent and surrounding whitespace."""
    return F.when(
        text.rlike(DECIMAL_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string as a date, or return null if it is invalid."""
    return F.when(text.rlike(CALENDAR_DATE_PATTERN), text.try_cast("date"))


def parse_json_document(spark: SparkSession, text: Column) -> Column:
    """Parse exactly one JSON value as a variant, or return null. Duplicate object keys keep the last value.

    Spark's parser ignores anything after the first value. To reject trailing text, the input is wrapped in an array
    with its own hash appended as a sentinel, which is the second element only if the input is one complete value.
    """
    # Spark reads this option at execution time, so it must remain set in the session that runs the plan.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    # Validating inside `filter` parses the text once, whereas `when` would parse it twice.
    validated = F.filter(
        F.array(wrapped),
        lambda items: F.try_variant_get(items, "$[1]", "long") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def quote_json_numbers(json_text: Column) -> Column:
    """Convert JSON numbers to strings prefixed with a form feed marker, which counts as whitespace.

    A variant would serialize 12.0 as 12, so quoting preserves the provider's exact digits in the payload. Strings
    that already start with a form feed are escaped with a second one, so they are never mistaken for numbers.
    """
    next_number_pattern = (
        rf'\G((?:{JSON_STRING_PATTERN}|[^"\d-]++)*+)({JSON_NUMBER_PATTERN})(?!\s*:)'
    )
    escaped = F.regexp_replace(json_text, r'"(?<!\\")(?=\\f|\\u000[cC])', r'"\\f')
    return F.regexp_replace(escaped, next_number_pattern, r'$1"\\f$2"')


def serialize_payload(record: Column) -> Column:
    """Serialize a parsed record as compact JSON with sorted keys, restoring numbers quoted by `quote_json_numbers`."""
    return F.regexp_replace(
        F.to_json(record), rf'(?<!\\)(?:"\\f({JSON_NUMBER_PATTERN})"|(")\\f)', "$1$2"
    )


def extract_json_number(variant: Column) -> Column:
    """Return a JSON number as a double. Quoted numbers and booleans, which a cast would accept, return null."""
    return F.when(
        F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        variant.try_cast("double"),
    )


def band_score(measure: Column, rule: IndicatorRule) -> Column:
    """Return the score of the band containing the unrounded measure, or null if the measure is null or NaN."""
    score_expr = F.when(F.isnan(measure), None)
    for upper_bound, score in zip(rule.edges, rule.scores):
        score_expr = score_expr.when(measure < upper_bound, score)
    return score_expr.when(measure.isNotNull(), rule.scores[-1])


def score_to_signal(score: Column) -> Column:
    """Map a positive, zero or negative score to BULLISH, NEUTRAL or BEARISH."""
    return (
        F.when(score > 0, "BULLISH")
        .when(score == 0, "NEUTRAL")
        .when(score < 0, "BEARISH")
    )


def score_to_bias(score: Column) -> Column:
    """Map the sign of a score to a positive, neutral or negative bias for the asset."""
    return (
        F.when(score > 0, "positive")
        .when(score == 0, "neutral")
        .when(score < 0, "negative")
    )
