"""Tests for column expressions. Inputs are synthetic, and many are intentionally malformed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.functions import hl7
from claimflow.functions.measures import percent
from claimflow.functions.parsing import (
    COMPACT_DATE,
    COMPACT_TIME,
    exact_date,
    parse_strict_timestamp,
    finite_number,
    iso_timestamp,
    utc_date,
)
from claimflow.functions.text import standard_code
from tests.builders import day, frame
from tests.compare import collect_rows

parse_timestamp = dt.datetime.fromisoformat


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert an expression's output for each input string, with ANSI mode on and off, in a non-UTC session."""
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )

    def assert_evaluates_to(expression, expected: dict) -> None:
        input_df = frame(
            spark, "text string", [(text,) for text in expected]
        ).repartition(1)
        assert (
            dict(collect_rows(input_df.select("text", expression(F.col("text")))))
            == expected
        )

    return assert_evaluates_to


def test_finite_number_parses_only_finite_decimals(check):
    valid = {
        "12.50": 12.5,
        " -3 ": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.5E2": 150.0,
        "1.7e308": 1.7e308,
        "0": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1,234.50",
        "12d",
        "0x1p3",
        "5\t",
        "5\n",
        "１２",
    ]
    check(finite_number, valid | dict.fromkeys(invalid))


def test_exact_date_requires_valid_date_in_exact_format(check):
    invalid = [
        None,
        "2023-02-29",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00:00",
        "20240105",
    ]
    check(exact_date, {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid))


def test_exact_date_supports_custom_formats(check):
    compact_cases = {"20240229": day("2024-02-29")} | dict.fromkeys(
        ["20230229", "2024-02-29", "202402290", "00000101"]
    )
    check(lambda text: exact_date(text, COMPACT_DATE), compact_cases)
    check(
        lambda text: exact_date(text, "dd.MM.yyyy"),
        {"01.03.2025": day("2025-03-01"), "01/03/2025": None},
    )


def test_iso_timestamp_defaults_to_utc(check):
    valid = {
        "2025-03-10T08:00:00.123456": parse_timestamp("2025-03-10T08:00:00.123456"),
        " 2025-03-10 08:00 ": parse_timestamp("2025-03-10T08:00"),
        "2025-03-10T08:00:00Z": parse_timestamp("2025-03-10T08:00"),
        "2025-03-10T23:30:00-04:00": parse_timestamp("2025-03-11T03:30"),
        "2025-03-10": parse_timestamp("2025-03-10"),
    }
    invalid = [
        None,
        "0000-00-00T00:00:00",
        "2025-03-10T25:00:00",
        "08:00:00",
        "2025",
        "now",
    ]
    check(iso_timestamp, valid | dict.fromkeys(invalid))


def test_compact_timestamps_parse_as_utc_and_preserve_date(check):
    timestamp_cases = {
        "20250310235959": parse_timestamp("2025-03-10T23:59:59")
    } | dict.fromkeys(["20250310240000", "202503102359"])
    check(lambda text: parse_strict_timestamp(text, COMPACT_TIME), timestamp_cases)
    date_cases = {
        "20250310235959": day("2025-03-10"),
        "19691231235959": day("1969-12-31"),
    }
    check(lambda text: utc_date(parse_strict_timestamp(text, COMPACT_TIME)), date_cases)


def test_standard_code_trims_spaces_but_not_tabs(check):
    check(standard_code, {" e11.9 ": "E11.9", "i10\t": "I10\t", None: None})


def test_percentages_round_half_up_exactly(spark):
    counts_df = frame(spark, "part int, whole int", [(23, 160), (1, 3), (0, 0)])
    assert collect_rows(counts_df.select(percent("part", "whole"))) == [
        (None,),
        (14.38,),
        (33.33,),
    ]


def test_hl7_segments_ignore_line_endings_and_empty_lines(check):
    check(
        hl7.segments,
        {"A\nB": ["A", "B"], "A\r\n\r\nB\r": ["A", "B"], "A\n \n": ["A", " "]},
    )


def test_hl7_header_counts_separator_as_field(check):
    expected_fields = {
        "MSH|^|A": ["|", "^", "A"],
        "PID|1||": ["1", "", ""],
        "MSH": [],
        "MSHX|A": ["A"],
    }
    check(hl7.fields, expected_fields)
    check(
        hl7.field_count,
        {segment: len(values) for segment, values in expected_fields.items()},
    )


def test_hl7_first_segment_matches_exact_segment_type(check):
    expected = {
        "MSH|\rPIDX|1\rPID|2\rPID|3": "PID|2",
        "MSH|\nPID\nPID|2": "PID",
        "MSH|PID|1": "",
    }
    check(lambda text: hl7.first_segment(text, "PID"), expected)


def test_hl7_value_reads_first_repetition(check):
    check(
        lambda text: hl7.value(hl7.split_fields(text), 1, 2),
        {"X|a^b~c^d": "b", "X|a~c^d": None, "X|a^": None, "X": None},
    )


def test_hl7_value_decodes_escape_sequences_left_to_right(check):
    expected = {
        r"X|a\T\b": "a&b",
        r"X|\F\\S\\R\.": "|^~.",
        r"X|\E\T\.": r"\T\.",
        r"X|\X\.": r"\X\.",
    }
    check(lambda text: hl7.value(hl7.split_fields(text), 1), expected)
