"""Strict parsers for numeric, date and timestamp strings.

Each parser returns null for invalid input regardless of ANSI mode, and none depends on the
session time zone. Input is validated with a regex first because Spark's casts are more lenient
than the feed formats: they accept `NaN`, `12d` and `2024-1-5`.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
COMPACT_DATE = "yyyyMMdd"
ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss"
COMPACT_TIME = "yyyyMMddHHmmss"

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_DECIMAL_PATTERN = r" *+[+-]?+(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+"
_NAIVE_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d++)?"
_ISO_TIMESTAMP_PATTERN = rf"^ *({_DATE_PATTERN})(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d++)?)?(Z|[+-]\d\d(?::?\d\d)?)?)? *\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return as_column(text).rlike(rf"^(?:{pattern})\z")


def finite_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double, allowing an exponent and surrounding spaces."""
    number = _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")
    # Modulo infinity preserves finite values and turns overflow into NaN. A comparison would parse the text twice.
    return F.nanvl(number % math.inf, F.lit(None))


def exact_date(text: Column | str, layout: str = ISO_DATE) -> Column:
    """Parse a valid date that exactly matches `layout`, a Spark datetime pattern of numeric fields."""
    validated = _null_unless_matches(text, _format_to_regex(layout))
    return (
        validated.try_cast("date")
        if layout == ISO_DATE
        else F.try_to_date(validated, layout)
    )


def parse_strict_timestamp(text: Column | str, layout: str = ISO_TIME) -> Column:
    """Parse a valid UTC timestamp that exactly matches `layout`, a Spark datetime pattern of numeric fields."""
    validated = _null_unless_matches(text, _format_to_regex(layout))
    return F.try_to_timestamp(F.concat(validated, F.lit("Z")), F.lit(layout + "X"))


def iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC. Allows surrounding spaces and omitted seconds or time."""

    def extract_group(group: int, default: str) -> Column:
        return F.regexp_replace(
            F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), "^$", default
        )

    naive_as_utc = F.concat(text, F.lit("Z"))
    normalized = F.concat(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1),
        F.lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    with_offset = F.when(
        is_full_match(text, _NAIVE_TIMESTAMP_PATTERN), naive_as_utc
    ).when(as_column(text).rlike(_ISO_TIMESTAMP_PATTERN), normalized)
    return with_offset.try_cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    return F.when(is_full_match(text, pattern), as_column(text))


def _format_to_regex(layout: str) -> str:
    escaped = re.escape(layout.replace("'", ""))
    return re.sub(
        "yyyy|[yMdHms]",
        lambda match: _YEAR_PATTERN if match[0] == "yyyy" else r"\d",
        escaped,
    )
