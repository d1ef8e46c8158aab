"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")


def word_count(text_column: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def wide_hash(first: Column, second: Column) -> Column:
    """Concatenate the xxhash64 hashes of two values into a non-null 16-byte hash."""
    return F.unhex(
        F.concat(
            *(F.lpad(F.hex(F.xxhash64(value)), 16, "0") for value in (first, second))
        )
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a surrogate key that distinguishes documents even with null or duplicate ids."""
    return wide_hash(F.col(id_column), utf8(text_column))


def quote_columns(names: Iterable[str]) -> list[Column]:
    """Return quoted column references, so dots and backticks in the names are treated literally."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]
