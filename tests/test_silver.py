"""Tests for claim cleaning and version history. Claims are synthetic, some with intentionally invalid values."""

import datetime as dt

import pytest

from claimflow.silver import history
from claimflow.silver.claims import (
    SILVER_COLUMNS,
    deduplicate_claims_by_key,
    rejected_rows,
    silver_claims,
    valid_claims,
)
from claimflow.silver.repair import recovered_versions, repair_rows
from claimflow.sources.dataset import read_input
from tests.builders import make_bronze, make_claim, day, make_silver
from tests.compare import assert_same_rows, collect_columns, collect_rows


def make_claim_version(day_of_march: int, **overrides) -> dict:
    ingest_date = dt.date(2025, 3, day_of_march)
    return make_claim(
        **{"_ingested_at": f"{ingest_date}T00:00:00", "ingest_date": ingest_date}
        | overrides
    )


def test_claims_are_typed_standardised_and_masked(spark):
    silver_df = make_silver(
        spark,
        make_claim(
            diagnosis_code=" e11.9 ", patient_name="Ada Example", approved_amount=None
        ),
    )
    row = silver_df.first()
    assert tuple(silver_df.columns) == SILVER_COLUMNS
    assert (row.service_year, row.service_month, row.diagnosis_code) == (
        2025,
        3,
        "E11.9",
    )
    assert (row.approved_amount, row.patient_responsibility) == (None, 100.0)
    assert (row.patient_name, row.patient_dob) == ("REDACTED", "REDACTED")


def test_denied_flag_requires_exact_status_match(spark):
    silver_df = make_silver(
        spark,
        make_claim("A", status="DENIED"),
        make_claim("B", status="denied"),
        make_claim("C", status=" DENIED "),
    )
    assert collect_columns(silver_df, "claim_id", "claim_status", "is_denied") == [
        ("A", "DENIED", 1),
        ("B", "DENIED", 0),
    ]


def test_deduplication_keeps_latest_valid_version(spark):
    versions = [
        make_claim_version(1, billed_amount="1"),
        make_claim_version(2, billed_amount="2"),
        make_claim_version(3, billed_amount="0"),
    ]
    assert collect_columns(
        make_silver(spark, *versions, make_claim(_ingested_at=None)), "billed_amount"
    ) == [2.0]


def test_ties_break_by_highest_billed_amount_then_lowest_values(spark):
    tied_claims = [
        make_claim(billed_amount="5", provider_npi="A"),
        make_claim(provider_npi="C"),
        make_claim(provider_npi="B"),
    ]
    silver_df = make_silver(
        spark, *tied_claims, make_claim(provider_npi="B", insurance_plan=None)
    )
    assert collect_columns(
        silver_df, "billed_amount", "provider_npi", "insurance_plan"
    ) == [(100.0, "B", None)]


@pytest.mark.parametrize("column", SILVER_COLUMNS[1:])
def test_column_pruning_preserves_values(spark, odd_dir, column):
    bronze_df = read_input(spark, odd_dir, "raw_claims")
    columns = ["claim_id", column]
    assert_same_rows(
        silver_claims(bronze_df, columns), silver_claims(bronze_df).select(columns)
    )


def test_rejected_rows_list_all_reasons_and_omit_name_and_dob(spark):
    invalid_claim = make_claim(
        None, billed_amount="NaN", service_date="2025-02-30", status=None
    )
    rejected_df = rejected_rows(
        make_bronze(
            spark,
            make_claim(""),
            make_claim(status="VOID"),
            make_claim(status="VOID"),
            invalid_claim,
        )
    )
    assert collect_columns(rejected_df, "reasons") == ["bad_status"] * 2 + [
        "null_id,bad_billed_amount,bad_service_date,bad_status"
    ]
    assert not {"patient_name", "patient_dob"} & set(rejected_df.columns)


def test_every_row_is_either_valid_or_rejected(spark, odd_dir):
    bronze_df = read_input(spark, odd_dir, "raw_claims")
    assert (
        valid_claims(bronze_df).count() + rejected_rows(bronze_df).count()
        == bronze_df.count()
    )


def test_deduplicate_by_key_keeps_any_status_and_unparsable_dates(spark):
    claims = [
        make_claim(service_date="20250301", status="VOID"),
        make_claim(service_date="20250301"),
        make_claim(),
    ]
    assert collect_columns(
        deduplicate_claims_by_key(make_bronze(spark, *claims)),
        "service_date_text",
        "service_date",
    ) == [
        ("2025-03-01", None),
        ("20250301", day("2025-03-01")),
    ]


def test_only_unambiguous_values_are_repaired(spark):
    bronze_df = make_bronze(
        spark,
        make_claim(
            "A", billed_amount="1,234.50", service_date="20250301", status=" DENIED "
        ),
        make_claim("B", service_date="2025-03-01T00:00:00"),
        make_claim("C", service_date="01/03/2025"),
        make_claim("D", billed_amount="1,234"),
        make_claim("E", service_date="20250301"),
        make_claim("E"),
    )
    assert collect_columns(
        recovered_versions(bronze_df),
        "claim_id",
        "billed_amount",
        "service_date",
        "is_denied",
        "repairs",
    ) == [
        ("A", 1234.5, day("2025-03-01"), 1, "billed_amount,service_date,status"),
        ("B", 100.0, day("2025-03-01"), 0, "service_date"),
    ]


def test_repair_leaves_valid_rows_unchanged(spark, odd_dir):
    bronze_df = read_input(spark, odd_dir, "raw_claims")
    assert_same_rows(
        valid_claims(repair_rows(bronze_df)).where("repairs = ''").drop("repairs"),
        valid_claims(bronze_df),
    )


@pytest.fixture
def appealed(spark):
    status_by_day = {1: "PENDING", 2: "PENDING", 4: "DENIED", 9: "APPROVED"}
    return make_bronze(
        spark,
        *(
            make_claim_version(day_of_march, status=status)
            for day_of_march, status in status_by_day.items()
        ),
    )


def test_version_is_valid_until_tracked_value_changes(appealed):
    assert collect_columns(
        history.claim_versions(appealed),
        "version_no",
        "claim_status",
        "valid_from",
        "valid_to",
    ) == [
        (1, "PENDING", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 4)),
        (2, "DENIED", dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 9)),
        (3, "APPROVED", dt.datetime(2025, 3, 9), None),
    ]


def test_transition_duration_is_measured_from_version_start(appealed):
    assert collect_columns(
        history.status_transitions(appealed), "from_status", "to_status", "avg_days"
    ) == [
        ("DENIED", "APPROVED", 5.0),
        ("PENDING", "DENIED", 3.0),
    ]


def test_merge_audit_counts_partition_moves_and_stale_overwrites(spark):
    versions = [
        make_claim_version(2),
        make_claim_version(3, service_date="2025-02-01"),
        make_claim_version(4, _ingested_at=None),
        make_claim_version(5, status="VOID"),
    ]
    effects = collect_rows(history.daily_merge_effects(make_bronze(spark, *versions)))
    assert [effect[1:] for effect in effects] == [
        (1, 0, 0, 0, 1),
        (0, 1, 1, 0, 1),
        (0, 1, 1, 1, 1),
        (0, 0, 0, 0, 1),
    ]


def test_arrival_lag_uses_first_claim_row_even_if_invalid(spark):
    late_ingest_date = day("2025-05-01")
    bronze_df = make_bronze(
        spark,
        make_claim("A", status="VOID"),
        make_claim("A", ingest_date=late_ingest_date),
        make_claim("B", ingest_date=late_ingest_date),
    )
    assert collect_columns(
        history.arrival_triangle(bronze_df), "lag_months", "claim_count", "completion"
    ) == [(0, 1, 0.5), (2, 1, 1.0)]


def test_restatement_reconciles_monthly_differences(spark):
    before_cutoff = [
        make_claim_version(1, id="moves"),
        make_claim_version(1, id="repriced"),
    ]
    since_cutoff = [
        make_claim_version(5, id="moves", service_date="2025-02-01"),
        make_claim_version(5, id="repriced", billed_amount="70"),
        make_claim_version(6, id="late"),
    ]
    assert collect_rows(
        history.restated_months(
            make_bronze(spark, *before_cutoff, *since_cutoff), day("2025-03-05")
        )
    ) == [
        (day("2025-02-01"), 0, 0.0, 0, 1, 0, 0, 1, 100.0),
        (day("2025-03-01"), 2, 200.0, 1, 0, 1, 1, 2, 170.0),
    ]
