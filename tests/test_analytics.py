"""Edge case tests for the analytics reports."""

import datetime as dt
import math

import pytest

from claimflow.analytics import (
    patients,
    payers,
    pricing,
    providers,
    queries,
    reserves,
    stays,
)
from claimflow.clinical.encounters import parse_visit_events
from claimflow.clinical.patients import get_latest_patients
from claimflow.schemas import DIAGNOSIS_CODES
from tests.builders import (
    make_bronze,
    make_claim,
    day,
    make_files,
    frame,
    make_hl7_message,
    patient,
    make_patient_resources,
    make_silver,
)
from tests.compare import collect_columns, collect_rows

STAY_SCHEMA = "stay_id long, patient_id string, facility string, admitted_at timestamp, discharged_at timestamp, nights int"
LABS = "patient_id string, collected_at timestamp"


def timestamp_at_day(days: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1, tzinfo=dt.UTC) + dt.timedelta(days)


def make_claims_on_dates(spark, *dates):
    return make_silver(
        spark, *(make_claim(f"C{i}", service_date=date) for i, date in enumerate(dates))
    )


def test_stay_closes_only_when_next_event_is_discharge(spark):
    events = [("A03", 1), ("A01", 2), ("A01", 3), ("A08", 4), ("A03", 5), ("A03", 6)]
    visits = parse_visit_events(
        make_files(
            spark,
            *(
                make_hl7_message(event, f"2025030{date}080000")
                for event, date in events
            ),
        )
    )
    stays_df = stays.build_stays(visits)
    assert collect_columns(stays_df, "stay_id", "nights") == [(2, None), (3, 2)]
    census = collect_columns(
        stays.compute_bed_census(stays_df),
        "census_date",
        "occupied_beds",
        "first_nights",
    )
    assert census == [(day("2025-03-03"), 1, 1), (day("2025-03-04"), 1, 0)]


def test_claim_counts_in_every_stay_covering_service_date(spark):
    spans = {1: (0, 2), 2: (2, 2), 3: (9, 10)}
    rows = [
        (
            stay_id,
            "P1",
            f"N{stay_id}",
            timestamp_at_day(start),
            timestamp_at_day(end),
            end - start,
        )
        for stay_id, (start, end) in spans.items()
    ]
    costs = stays.compute_stay_costs(
        frame(spark, STAY_SCHEMA, rows),
        make_claims_on_dates(spark, "2025-03-01", "2025-03-03", "2025-03-04"),
    )
    result = collect_columns(
        costs, "stay_id", "claim_count", "facility_claims", "total_billed"
    )
    assert result == [(1, 2, 2, 200.0), (2, 1, 0, 100.0), (3, 0, 0, 0.0)]


def test_readmission_is_strictly_after_discharge_and_within_30_days(spark):
    readmission_days = {
        "at once": [1],
        "last moment": [31],
        "too late": [31.001],
        "here, then elsewhere": [2, 3, 4],
    }
    rows = []
    for name, days in readmission_days.items():
        rows.append(
            (len(rows), name, name, timestamp_at_day(0), timestamp_at_day(1), 1)
        )
        for offset in days:
            rows.append(
                (
                    len(rows),
                    name,
                    "other" if offset == 4 else name,
                    timestamp_at_day(offset),
                    None,
                    None,
                )
            )
    result = collect_columns(
        stays.compute_readmissions(frame(spark, STAY_SCHEMA, rows)),
        "facility",
        "readmitted",
        "readmitted_elsewhere",
    )
    assert result == [
        ("at once", 0, 0),
        ("here, then elsewhere", 1, 1),
        ("last moment", 1, 0),
        ("too late", 0, 0),
    ]


def test_gap_over_30_days_starts_new_episode(spark):
    episodes = patients.build_care_episodes(
        make_claims_on_dates(
            spark, "2025-01-01", "2025-01-01", "2025-01-31", "2025-03-03"
        )
    )
    assert collect_columns(episodes, "episode_no", "claim_count", "total_billed") == [
        (1, 3, 300.0),
        (2, 1, 100.0),
    ]


def test_recent_lab_result_closes_care_gap(spark):
    visits = [
        (patient_id, date)
        for patient_id in ("P1", "P2")
        for date in ("2023-01-01", "2023-02-01")
    ]
    visits += [("P3", "2023-01-01")] * 2
    silver = make_silver(
        spark,
        *(
            make_claim(str(i), patient_id=patient_id, service_date=date)
            for i, (patient_id, date) in enumerate(visits)
        ),
    )
    labs = frame(
        spark,
        LABS,
        [
            ("P1", timestamp_at_day(0)),
            ("P2", timestamp_at_day(-400)),
            ("P2", timestamp_at_day(400)),
        ],
    )
    codes = frame(spark, DIAGNOSIS_CODES, [("E11.9", "Diabetes", True)])
    gaps = patients.find_care_gaps(silver, labs, codes, day("2026-01-01"))
    assert collect_columns(gaps, "patient_id", "last_lab_date") == [
        ("P2", timestamp_at_day(-400).date())
    ]


def test_months_without_claims_are_not_skipped(spark):
    changes = payers.compute_diagnosis_changes(
        make_claims_on_dates(
            spark, "2024-03-05", "2025-01-05", "2025-03-05", "2025-03-06"
        )
    )
    latest_month = changes.where("month = '2025-03-01'")
    assert collect_columns(
        latest_month, "month_ratio", "year_ratio", "avg_3_months", "ytd_billed"
    ) == [(None, 2.0, 1.0, 300.0)]


def test_rollup_level_distinguishes_null_plan_from_total(spark):
    totals = payers.build_plan_rollup(
        make_silver(spark, make_claim("A"), make_claim("B", insurance_plan=None))
    )
    result = collect_columns(
        totals.where("insurance_plan IS NULL"),
        "level",
        "claim_count",
        "unique_patients",
    )
    assert result == [("all", 2, 1), ("month", 1, 1), ("plan", 1, 1), ("year", 1, 1)]


def test_population_includes_patients_without_claims(spark):
    patients_df = get_latest_patients(
        make_patient_resources(
            spark, patient("P1"), patient("P2"), patient("P3", birthdate="1980")
        )
    )
    utilisation = payers.compute_utilisation(
        make_silver(spark, make_claim("A"), make_claim("B", patient_id="unregistered")),
        patients_df,
    )
    assert collect_columns(utilisation, "age_band", "patients", "claims_per_1000") == [
        ("35-49", 2, 500.0),
        ("unknown", 1, 0.0),
    ]


def test_recent_months_are_projected_from_historical_claim_development(spark):
    arrivals = [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3), (3, 4)]
    rows = (
        make_claim(
            f"{service_month}-{ingest_month}",
            service_date=f"2025-0{service_month}-01",
            ingest_date=dt.date(2025, ingest_month, 9),
        )
        for service_month, ingest_month in arrivals
    )
    estimates = reserves.unreported_claims(make_bronze(spark, *rows), day("2025-04-20"))
    assert collect_columns(estimates, "reported_claims", "unreported_billed") == [
        (1, 200.0),
        (2, 100.0),
        (3, 0.0),
    ]


def test_months_excluded_from_output_contribute_to_development_factors(spark):
    arrivals = [
        ("2025-01-01", 1),
        ("2025-01-02", 3),
        ("2025-03-01", 3),
        ("1970-01-01", 1),
        ("1970-01-02", 2),
    ]
    rows = (
        make_claim(
            service_date,
            service_date=service_date,
            ingest_date=dt.date(2025, ingest_month, 9),
        )
        for service_date, ingest_month in arrivals
    )
    estimates = reserves.unreported_claims(
        make_bronze(spark, *rows), day("2025-04-20"), open_months=1
    )
    assert collect_columns(estimates, "service_month", "unreported_claims") == [
        (day("2025-03-01"), 1.0)
    ]


def test_amount_equal_to_upper_fence_is_not_an_outlier(spark):
    amounts = [10, 10, 10, 15, 15, 20, 20, 50, 51]
    silver = make_silver(
        spark,
        *(
            make_claim(str(i), billed_amount=str(amount))
            for i, amount in enumerate(amounts)
        ),
    )
    assert collect_columns(
        pricing.find_outlier_claims(silver), "billed_amount", "upper_fence"
    ) == [(51.0, 50.0)]


def test_duplicate_services_use_first_ingested_claim_as_original(spark):
    duplicates = [
        make_claim("A"),
        make_claim("B", _ingested_at=None),
        make_claim("C", approved_amount=None, billed_amount="7"),
    ]
    result = providers.find_duplicate_services(
        make_silver(spark, *duplicates, make_claim("D", procedure_code="X2"))
    )
    assert collect_columns(
        result, "claim_id", "original_claim_id", "same_amount", "both_paid"
    ) == [
        ("A", "B", True, True),
        ("C", "B", False, False),
    ]


def test_audit_sample_depends_on_seed_not_row_order(spark):
    claims = [make_claim(f"C{i}") for i in range(20)] + [
        make_claim("D", provider_npi=None)
    ]

    def sample(rows, seed):
        return collect_rows(
            providers.sample_claims_for_audit(
                make_silver(spark, *rows), size=5, seed=seed
            )
        )

    assert sample(claims, 1) == sample(claims[::-1], 1) != sample(claims, 2)
