"""Tests for the patient, visit, diagnosis and lab tables. All patient data is synthetic."""

import datetime as dt

from claimflow.clinical.encounters import (
    parse_validated_diagnoses,
    parse_latest_patient_details,
    load_visits,
    parse_visit_events,
)
from claimflow.clinical.labs import (
    parse_lab_results,
    load_lab_results,
    find_delta_check_failures,
)
from claimflow.clinical.patients import load_patients, extract_patient_contacts
from claimflow.schemas import DIAGNOSIS_CODES
from claimflow.storage.tables import quarantine_path, read_table
from tests.builders import (
    LAB_HEADER,
    RUN_DATE,
    day,
    make_files,
    frame,
    make_hl7_message,
    patient,
    make_patient_resources,
)
from tests.compare import collect_columns, collect_rows

EARLIER_DATE = day("2024-01-01")


def test_latest_export_replaces_entire_patient_record(spark, path):
    exports = [
        patient(run_date=EARLIER_DATE),
        patient(name=[], gender="MALE", birthdate="1980"),
        patient(None),
    ]
    patients_df = load_patients(make_patient_resources(spark, *exports), path)
    details = collect_columns(
        patients_df, "patient_id", "family_name", "gender", "birth_date", "phone"
    )
    assert details == [("P1", None, "male", None, "555")]
    assert collect_columns(read_table(spark, quarantine_path(path)), "id") == [None]


def test_contact_history_retains_superseded_values(spark):
    exports = make_patient_resources(
        spark,
        patient(phone="1", run_date=EARLIER_DATE),
        patient(phone="2"),
        patient("P2", telecom=[]),
    )
    assert collect_columns(
        extract_patient_contacts(exports),
        "patient_id",
        "value",
        "last_seen",
        "is_current",
    ) == [
        ("P1", "1", EARLIER_DATE, False),
        ("P1", "2", RUN_DATE, True),
        ("P2", None, RUN_DATE, True),
    ]


def test_resent_messages_are_deduplicated_unless_key_is_incomplete(spark, path):
    files = make_files(
        spark,
        make_hl7_message(),
        make_hl7_message(),
        make_hl7_message(facility=""),
        make_hl7_message(facility=""),
        make_hl7_message(patient=""),
    )
    assert collect_columns(load_visits(files, path), "file_id", "ward", "bed") == [
        (file_id, "ICU", "B") for file_id in (1, 3, 4)
    ]
    assert collect_columns(read_table(spark, quarantine_path(path)), "file_id") == [5]


def test_invalid_event_time_falls_back_to_sent_time(spark):
    message = make_hl7_message(time="20250301080000").replace(
        "EVN|A01|20250301080000", "EVN|A01|20250230080000"
    )
    assert collect_columns(
        parse_visit_events(make_files(spark, message)), "event_time"
    ) == [dt.datetime(2025, 3, 1, 8)]


def test_patient_details_use_latest_event_not_latest_file(spark):
    files = make_files(
        spark,
        make_hl7_message(time="20250302080000").replace("Example^Ada", "Newname"),
        make_hl7_message(),
        make_hl7_message(),
    )
    details = parse_latest_patient_details(files)
    assert collect_columns(
        details, "file_id", "family_name", "given_name", "message_count"
    ) == [(1, "Newname", None, 2)]


def test_diagnoses_are_validated_against_reference_codes(spark):
    files = make_files(
        spark, make_hl7_message() + "\nDG1|2|| e11.9^Asthma|\nDG1|3||Z99^New|\nDG1"
    )
    diagnoses = parse_validated_diagnoses(
        files, frame(spark, DIAGNOSIS_CODES, [("E11.9", "Diabetes", True)])
    )
    assert collect_columns(
        diagnoses, "diagnosis_no", "diagnosis_code", "code_check"
    ) == [
        (1, "E11.9", "ok"),
        (2, "E11.9", "other_description"),
        (3, "Z99", "unknown_code"),
        (4, None, "unknown_code"),
    ]


def test_corrected_lab_results_replace_earlier_ones(spark, path):
    def make_lab_file(*results):
        lines = (
            f"{result_id},P1, t1 ,{value},mg,2,8,2025-03-01T08:00:00,"
            for result_id, value in results
        )
        return "\n".join([LAB_HEADER, *lines])

    files = make_files(
        spark,
        make_lab_file(("L1", 5), ("L2", 8), ("L3", "<1")),
        make_lab_file(("L1", 1), ("L1", 9), ("L2", "1,5")),
    )
    labs_df = load_lab_results(files, path)
    assert collect_columns(
        labs_df, "result_id", "test_code", "result_value", "is_abnormal", "file_id"
    ) == [
        ("L1", "T1", 9.0, True, 2),
        ("L2", "T1", 8.0, False, 1),
        ("L3", "T1", None, False, 1),
    ]
    first_load = collect_rows(labs_df)
    assert collect_rows(load_lab_results(files, path)) == first_load
    assert collect_columns(
        read_table(spark, quarantine_path(path)), "file_id", "line_no"
    ) == [(2, 4)]


def test_delta_check_flags_change_over_limit_for_same_unit_within_90_days(spark):
    results = [
        ("01-01", 2, "mg"),
        ("01-02", 6.5, "mg"),
        ("01-03", 900, "g"),
        ("01-04", 11.1, "mg"),
        ("09-01", 2, "mg"),
    ]
    lines = (
        f"{date},P1,T1,{value},{unit},2,8,2025-{date}T08:00:00,"
        for date, value, unit in results
    )
    flagged = find_delta_check_failures(
        parse_lab_results(make_files(spark, "\n".join([LAB_HEADER, *lines])))
    )
    assert collect_columns(
        flagged, "result_id", "previous_result_id", "days_apart"
    ) == [("01-04", "01-02", 2.0)]
