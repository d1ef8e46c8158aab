"""Extract segments and fields from HL7 v2 messages that use the standard separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.parsing import as_column

HEADER = "MSH"

# HL7 escape codes and the separators they represent.
ESCAPES = {"F": "|", "S": "^", "T": "&", "R": "~", "E": "\\"}


def starts_with_header(text: Column | str) -> Column:
    """Check whether a message or segment starts with `MSH|`. Only such messages can be parsed."""
    return as_column(text).startswith(f"{HEADER}|")


def segments(message: Column | str) -> Column:
    """Split a message into non-empty segments, accepting CR, LF or CRLF line endings."""
    return F.array_remove(
        F.split(F.replace(message, F.lit("\r"), F.lit("\n")), "\n"), ""
    )


def first_segment(message: Column | str, segment_type: str) -> Column:
    """Return the first segment of the given type in a parseable message, or an empty string if there is none."""
    return F.regexp_extract(message, _segment_pattern(segment_type), 1)


def all_segments(message: Column | str, segment_type: str) -> Column:
    """Return all segments of the given non-header type in a parseable message, in order."""
    return F.regexp_extract_all(message, F.lit(_segment_pattern(segment_type)), 1)


def split_fields(segment: Column | str) -> Column:
    """Split a segment on `|`. The first element is the segment type."""
    return F.split(segment, r"\|")


def fields(segment: Column | str) -> Column:
    """Return a segment's fields, where element n (1-based) is field n. MSH-1 is the separator itself."""
    parts = split_fields(segment)
    field_values = F.slice(parts, 2, F.size(parts))
    return F.when(
        starts_with_header(segment), F.concat(F.array(F.lit("|")), field_values)
    ).otherwise(field_values)


def field_count(segment: Column | str) -> Column:
    """Return the length of `fields` without splitting the segment."""
    separator_count = F.octet_length(segment) - F.octet_length(
        F.replace(segment, F.lit("|"))
    )
    return separator_count + starts_with_header(segment).cast("int")


def value(segment_parts: Column | str, field: int, component: int = 1) -> Column:
    """Return one unescaped component of a field's first repetition, or null if it is empty or missing."""
    repetition = F.substring_index(F.get(segment_parts, field), "~", 1)
    if component == 1:
        text = F.substring_index(repetition, "^", 1)
    else:
        text = F.get(F.split(repetition, r"\^"), component - 1)
    return F.when(text.contains("\\"), _unescape(text)).when(text != "", text)


def header_value(header_parts: Column | str, field: int, component: int = 1) -> Column:
    """Like `value`, but for the MSH header, where the first separator counts as field 1."""
    return value(header_parts, field - 1, component)


def _segment_pattern(segment_type: str) -> str:
    start = "^" if segment_type == HEADER else r"[\r\n]"
    return rf"{start}({segment_type}(?![^|\r\n])[^\r\n]*+)"


def _unescape(text: Column) -> Column:
    # Mark all escape sequences in one left-to-right pass, using a line feed because no segment contains one.
    # Replacing each kind in turn would let the closing backslash of one sequence open the next.
    marked = F.regexp_replace(text, rf"\\([{''.join(ESCAPES)}])\\", "\n$1")
    for escape_code, separator in ESCAPES.items():
        marked = F.replace(marked, F.lit("\n" + escape_code), F.lit(separator))
    return marked
