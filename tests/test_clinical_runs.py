"""Tests for incremental loads of the clinical tables. All messages and lab results are synthetic."""

import pytest
from pyspark.sql import functions as F

from claimflow.clinical import incremental
from claimflow.clinical.incremental import ClinicalTables
from claimflow.schemas import DIAGNOSIS_CODES
from claimflow.sources.dataset import read_feed, read_input
from tests.builders import LAB_HEADER, make_files, frame, make_hl7_message
from tests.compare import assert_matches_sql, collect_columns
from tests.faults import stop_at

FULL_LOADS = {
    "visits": "hl7_visits_load",
    "patients": "hl7_patients_load",
    "diagnoses": "hl7_diagnoses_load",
    "labs": "lab_results_load",
}

pytestmark = pytest.mark.slow


def test_out_of_order_and_interrupted_runs_match_full_load(spark, odd_dir, path):
    tables = ClinicalTables(spark, path)
    codes = read_input(spark, odd_dir, "diagnosis_codes")

    def run_load(*buckets):
        feeds = (
            read_feed(spark, odd_dir, name) for name in ("hl7_messages", "lab_files")
        )
        tables.load(
            *(files.where((F.col("file_id") % 3).isin(*buckets)) for files in feeds),
            codes,
        )

    run_load(2)
    with stop_at(incremental.ClinicalTables, "_merge_patients"):
        run_load(1)
    run_load(0, 1, 2)
    for name, full_load in FULL_LOADS.items():
        assert_matches_sql(tables.read(name), full_load, odd_dir)


def test_earlier_delivery_replaces_stored_duplicate_and_changes_are_counted(
    spark, path
):
    tables = ClinicalTables(spark, path)
    codes = frame(spark, DIAGNOSIS_CODES, [])

    def run_load(first_id, message, value):
        lab_csv = f"{LAB_HEADER}\nR1,P1,T1,{value},mg,2,8,,\nbad line"
        files = (
            make_files(spark, message, "junk", first_id=first_id),
            make_files(spark, lab_csv, first_id=value),
        )
        return {
            name: dict(changes) for name, changes in tables.load(*files, codes).items()
        }

    assert run_load(5, make_hl7_message(), 1) == dict.fromkeys(
        FULL_LOADS, {"inserted": 1}
    )
    earlier_message = make_hl7_message().replace("PID|1||P1", "PID|1||P2")
    replacement_counts = {"inserted": 1, "removed": 1}
    assert run_load(1, earlier_message, 2) == dict.fromkeys(
        FULL_LOADS, replacement_counts
    ) | {"labs": {"updated": 1}}
    assert run_load(1, earlier_message, 2) == dict.fromkeys(FULL_LOADS, {})
    assert collect_columns(tables.read("patients"), "patient_id", "message_count") == [
        ("P2", 1)
    ]
    assert collect_columns(tables.read("hl7_quarantine"), "file_id") == [2, 6]
    assert collect_columns(tables.read("lab_quarantine"), "file_id") == [1, 2]
