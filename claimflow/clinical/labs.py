"""Lab results from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import (
    SECONDS_PER_DAY,
    parse_strict_timestamp,
    finite_number,
)
from claimflow.functions.text import standard_code
from claimflow.operators.dedup import first_per_key
from claimflow.operators.timeline import Timeline
from claimflow.schemas import LAB_LINES
from claimflow.sources.csv_files import malformed_csv_lines, parse_csv_records
from claimflow.storage.scratch import materialize
from claimflow.storage.tables import overwrite_with_quarantine

DELTA_CHECK_DAYS = 90
# A reference range spans about four standard deviations, so this fraction corresponds to three.
DELTA_RANGE_SHARE = 0.75


def parse_lab_results(files: DataFrame) -> DataFrame:
    """Return one typed row per result. A resent result is a correction, so the latest record is kept."""
    latest = first_per_key(
        parse_csv_records(files, LAB_LINES),
        ["result_id"],
        [F.desc("file_id"), F.desc("line_no")],
    )
    typed = latest.withColumns(
        {
            "test_code": standard_code("test_code"),
            "collected_at": parse_strict_timestamp("collected_at"),
        }
        | {
            name: finite_number(name)
            for name in ("result_value", "ref_low", "ref_high")
        }
    )
    value = F.col("result_value")
    is_abnormal = ((value < F.col("ref_low")) | (value > F.col("ref_high"))).eqNullSafe(
        True
    )
    return typed.select(*LAB_LINES.names, is_abnormal.alias("is_abnormal"), "file_id")


def load_lab_results(files: DataFrame, path: str) -> DataFrame:
    """Rebuild the lab table from `files`, quarantine malformed lines, and return the table."""
    return overwrite_with_quarantine(
        parse_lab_results(files), malformed_csv_lines(files, LAB_LINES), path
    )


def find_delta_check_failures(
    labs: DataFrame,
    lookback_days: int = DELTA_CHECK_DAYS,
    range_share: float = DELTA_RANGE_SHARE,
) -> DataFrame:
    """Return results that changed by more than `range_share` of the reference range within `lookback_days`.

    This is a lab delta check: a large change from the patient's previous result often indicates a swapped sample or
    a result filed under the wrong patient. Only timestamped, numeric results of the same test and unit are compared.
    """
    series_keys = ["patient_id", "test_code", "unit"]
    results = materialize(
        labs.dropna(subset=[*series_keys, "collected_at", "result_value"]).drop(
            "comment"
        )
    )
    timeline = Timeline.of(results, series_keys, ["collected_at", "result_id"])
    with_previous = timeline.with_previous(
        "before", F.struct("result_id", "result_value", "collected_at")
    ).rows
    days_apart = (
        F.unix_seconds("collected_at") - F.unix_seconds("before.collected_at")
    ) / SECONDS_PER_DAY
    range_width = F.col("ref_high") - F.col("ref_low")
    delta = F.col("result_value") - F.col("before.result_value")
    return with_previous.where(
        (days_apart <= lookback_days)
        & (range_width > 0)
        & (F.abs(delta) > range_share * range_width)
    ).select(
        "result_id",
        "patient_id",
        "test_code",
        "collected_at",
        "result_value",
        F.col("before.result_id").alias("previous_result_id"),
        F.col("before.result_value").alias("previous_value"),
        days_apart.alias("days_apart"),
    )
