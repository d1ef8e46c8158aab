"""End-to-end query tests against hand-calculated results on a small synthetic dataset."""

import datetime as dt

import pytest

from claimflow.registry import QUERIES
from tests import odd_data
from tests.builders import (
    LAB_HEADER,
    RUN_DATE,
    make_claim,
    make_claim_file,
    day,
    make_hl7_message,
    patient,
)
from tests.compare import assert_same_rows

pytestmark = pytest.mark.slow

MARCH = day("2025-03-01")
APRIL = day("2025-04-01")
LATER = day("2025-04-10")
NEWER_TIMESTAMP = "2025-04-10T08:00:00"

# Silver has A (P1 at N1, 100), B (P1 at N1, 300, denied), C (P2 at N2, 200) and D (P3 at N9, 400).
INPUT_TABLES = {
    "raw_claims": [
        make_claim("A"),
        make_claim("A"),
        make_claim("B", billed_amount="50"),
        make_claim(None, billed_amount="-1", service_date="soon"),
        make_claim(
            "B",
            billed_amount="300",
            status="DENIED",
            diagnosis_code=" i10",
            _ingested_at=NEWER_TIMESTAMP,
            ingest_date=LATER,
        ),
        make_claim(
            "C",
            patient_id="P2",
            provider_npi="N2",
            billed_amount="200",
            ingest_date=LATER,
        ),
        make_claim(
            "D",
            patient_id="P3",
            provider_npi="N9",
            billed_amount="400",
            diagnosis_code="Z99",
            ingest_date=LATER,
        ),
    ],
    "claim_files": [
        (
            1,
            "new",
            day("2026-01-01"),
            make_claim_file(
                make_claim("A", _ingested_at=NEWER_TIMESTAMP),
                make_claim("B"),
                make_claim("E"),
            ),
        )
    ],
    "hl7_messages": [
        (1, "P1", RUN_DATE, make_hl7_message()),
        (2, "junk", RUN_DATE, "junk"),
    ],
    "lab_files": [
        (
            1,
            "labs",
            RUN_DATE,
            f"{LAB_HEADER}\nR1,P4,T1,9,mg,2,8,,\nR2,P4,T1,<1,mg,2,8,,",
        )
    ],
    "fhir_patients": [
        patient("P1", " EXAMPLE", gender="male"),
        patient("P2", birthdate="1980"),
    ],
    "providers": [(npi, "Clinic", "General", "West") for npi in ("N1", "N2", "N3")],
    "diagnosis_codes": [("E11.9", "Diabetes", True), ("I10", "Hypertension", True)],
    "procedure_codes": [("X1", "Check-up")],
}

# Query name -> (columns to compare or "*" for all, expected rows).
EXPECTED_RESULTS = {
    "duplicate_rate": (
        "*",
        [(MARCH, 3, 2, 1, 1 / 3), (APRIL, 3, 3, 0, 0.0), (None, 6, 4, 1, 1 / 3)],
    ),
    "batch_validation_profile": (
        "*",
        [(RUN_DATE, 1, 1, 1, False, 2, 0.0), (LATER, 0, 0, 0, True, 3, 33.33)],
    ),
    "layer_reconciliation": (
        "*",
        [(RUN_DATE, 4, 1, 2, 1, 100.0), (LATER, 3, 0, 0, 3, 900.0)],
    ),
    "code_standardisation_report": (
        "*",
        [("diagnosis_code", " i10", "I10", 1, 1, LATER)],
    ),
    "dq_reference_checks": (
        "column_name missing_value claim_count total_billed",
        [
            ("diagnosis_code", "Z99", 1, 400.0),
            ("patient_id", "P3", 1, 400.0),
            ("provider_npi", "N9", 1, 400.0),
        ],
    ),
    "demographic_conflicts": ("*", [("P1", "gender", 1, RUN_DATE)]),
    "provider_price_index": (
        "*",
        [
            ("N1", 2, 400.0, 500.0, 0.8, 1),
            ("N2", 1, 200.0, 250.0, 0.8, 0),
            ("N9", 1, 400.0, 250.0, 1.6, 1),
        ],
    ),
    "provider_peer_ranking": (
        "provider_npi claim_count denial_share peer_count volume_rank denial_rank market_share",
        [
            ("N1", 2, 0.5, 3, 1, 2, 2 / 3),
            ("N2", 1, 0.0, 3, 2, 1, 1 / 3),
            ("N3", 0, None, 3, 3, None, 0.0),
        ],
    ),
    "provider_denial_outliers": (
        "*",
        [
            ("N1", 2, 1, 0.5, 0.816497, False),
            ("N2", 1, 0, 0.25, -0.57735, False),
            ("N9", 1, 0, 0.25, -0.57735, False),
        ],
    ),
    "patient_cost_concentration": (
        "*",
        [
            *((2025, top_pct, 1, 400.0, 400.0, 0.4) for top_pct in (1, 5, 10, 20)),
            (2025, 50, 2, 800.0, 400.0, 0.8),
        ],
    ),
    "unified_patient_view": (
        "*",
        [
            (
                "P1",
                True,
                "male",
                "West",
                2,
                400.0,
                MARCH,
                "Basic",
                1,
                dt.datetime(2025, 3, 1, 8),
                0,
                0,
            ),
            ("P2", True, "female", "West", 1, 200.0, MARCH, "Basic", 0, None, 0, 0),
            ("P3", False, None, None, 1, 400.0, MARCH, "Basic", 0, None, 0, 0),
            ("P4", False, None, None, 0, 0.0, None, None, 0, None, 2, 1),
        ],
    ),
    "comorbidity_pairs": ("*", [("E11.9", "I10", 1, 2, 1, 1.5)]),
    "chronic_prevalence_by_state": (
        "state diagnosis_code patients total_billed population per_1000",
        [("West", "E11.9", 2, 300.0, 2, 1000.0), ("West", "I10", 1, 300.0, 2, 500.0)],
    ),
    "gold_sql_views": (
        "position diagnosis_code claim_count total_billed claim_share",
        [
            (1, "E11.9", 2, 300.0, 0.5),
            (2, "I10", 1, 300.0, 0.25),
            (3, "Z99", 1, 400.0, 0.25),
        ],
    ),
    "silver_merge_if_newer": (
        "claim_id merge_action",
        [
            ("A", "updated"),
            ("B", "skipped"),
            ("C", "untouched"),
            ("D", "untouched"),
            ("E", "inserted"),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return odd_data.write_folder(tmp_path_factory.mktemp("tiny"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, tiny_dir, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert_same_rows(QUERIES[name](spark, tiny_dir).select(columns.split()), expected)


def test_feed_suites_report_failed_rules(spark, tiny_dir):
    failures = (
        QUERIES["dq_feed_suites"](spark, tiny_dir).where("NOT success").drop("success")
    )
    expected = [
        ("fhir_patients", "birth_date_format", 2, 1),
        ("hl7_messages", "readable", 2, 1),
        ("lab_files", "collected_at_readable", 2, 2),
        ("lab_files", "value_readable", 2, 1),
    ]
    assert_same_rows(failures, expected)


def test_top_five_diagnoses_compute_share_over_all_claims(spark, tmp_path):
    claims = [
        make_claim(str(i), diagnosis_code=code)
        for i, code in enumerate([*"GGFEDCB", None])
    ]
    top_diagnoses = QUERIES["gold_sql_views"](
        spark, odd_data.write_folder(tmp_path, {"raw_claims": claims})
    )
    expected = [
        (1, "G", 0.25),
        (2, None, 0.125),
        (3, "B", 0.125),
        (4, "C", 0.125),
        (5, "D", 0.125),
    ]
    assert_same_rows(
        top_diagnoses.select("position", "diagnosis_code", "claim_share"), expected
    )
