"""Tests for gold aggregates, their incremental refresh, and the accuracy of approximate aggregates."""

import pytest
from pyspark.sql import functions as F

from claimflow.clinical.patients import get_latest_patients
from claimflow.gold import aggregates, queries
from claimflow.gold.publish import (
    CLAIMS_SUMMARY,
    GOLD_TABLES,
    compute_gold_totals,
    query_gold,
    rebuild_gold,
    refresh_gold,
)
from claimflow.gold.release import anonymize_patients, build_public_trends
from claimflow.silver.load import merge_batch
from claimflow.storage.tables import read_table
from tests.builders import (
    make_claim,
    data_files,
    day,
    patient,
    make_patient_resources,
    make_silver,
)
from tests.compare import (
    assert_same_rows,
    expected_records,
    collect_columns,
    collect_rows,
)

MARCH = day("2025-03-01")


@pytest.fixture
def silver(spark):
    return make_silver(
        spark,
        make_claim("A", status="DENIED", approved_amount="0"),
        make_claim("B", status="denied", approved_amount=None, billed_amount="200"),
        make_claim(
            "C",
            status="denied",
            approved_amount="30",
            billed_amount="300",
            patient_id=None,
        ),
    )


def test_claims_summary_ignores_null_approved_amounts_but_includes_zeros(silver):
    group_key = (MARCH, "E11.9", "Diabetes", "North Clinic", "Basic", "DENIED")
    assert collect_rows(aggregates.build_claims_summary(silver)) == [
        (*group_key, 3, 1, 600.0, 30.0, 15.0, 570.0, 1, 33.33)
    ]


def test_scorecard_trends_and_snapshot_metrics(silver):
    assert collect_rows(aggregates.provider_scorecard(silver)) == [
        ("North Clinic", "N1", 3, 1, 600.0, 200.0, 1, 33.33, 1)
    ]
    assert collect_rows(aggregates.diagnosis_trends(silver)) == [
        (2025, 3, "E11.9", "Diabetes", 3, 1, 600.0, 200.0)
    ]
    assert collect_rows(aggregates.build_month_diagnosis_provider(silver)) == [
        (MARCH, "E11.9", "N1", 3, 600.0, 15.0, 1)
    ]


def test_scorecard_and_trends_are_sorted(spark, odd_dir):
    claim_counts = [
        row.total_claims
        for row in queries.gold_provider_scorecard(spark, odd_dir).collect()
    ]
    assert claim_counts == sorted(claim_counts, reverse=True)
    trend_rows = queries.gold_diagnosis_trends(spark, odd_dir).collect()
    sort_keys = [(row.year, row.month, -row.claim_count) for row in trend_rows]
    assert sort_keys == sorted(sort_keys)


def test_gold_tables_reconcile_and_support_sql_queries(spark, silver, path):
    rebuild_gold(silver.withColumn("service_date", F.lit(day("2020-01-01"))), path)
    rebuild_gold(silver, path)
    assert (
        collect_columns(
            compute_gold_totals(spark, path), "row_count", "claim_count", "total_billed"
        )
        == [(1, 3, 600.0)] * 3
    )
    sql = "SELECT year, total_denials FROM diagnosis_trends JOIN provider_scorecard ON claim_count = total_claims"
    assert collect_rows(query_gold(spark, path, sql)) == [(2025, 1)]


def test_refresh_matches_rebuild_and_rewrites_only_affected_partitions(
    spark, tmp_path, path
):
    gold_path = str(tmp_path / "gold")

    def merge_and_verify(*claims):
        merge_batch(
            make_silver(spark, *claims),
            path,
            on_change=lambda change: refresh_gold(change, gold_path),
        )
        for table in GOLD_TABLES:
            assert_same_rows(
                table.read(spark, gold_path), table.build(read_table(spark, path))
            )

    merge_and_verify(
        make_claim("A", service_date="2025-01-15"),
        make_claim("B", service_date="2025-02-15"),
        make_claim("C"),
    )
    march_files = data_files(f"{CLAIMS_SUMMARY.path(gold_path)}/service_month={MARCH}")
    for _ in range(2):
        merge_and_verify(make_claim("A", service_date="2025-02-15"))
    assert march_files and march_files < data_files(gold_path)


def test_public_trends_pool_or_suppress_small_groups(spark):
    cases = [
        ("03", "I10", "P1"),
        ("03", "I10", "P2"),
        ("03", "K21", "P1"),
        ("03", "J45", "P1"),
        ("03", None, "P3"),
    ]
    cases += [("04", "I10", "P1"), ("04", "K21", "P1")]
    claims = (
        make_claim(
            f"C{i}",
            service_date=f"2025-{month}-01",
            diagnosis_code=code,
            patient_id=patient_id,
        )
        for i, (month, code, patient_id) in enumerate(cases)
    )
    assert collect_rows(
        build_public_trends(make_silver(spark, *claims), min_patients=2)
    ) == [
        (MARCH, None, 3, 2, 300.0, "pooled"),
        (MARCH, "I10", 2, 2, 200.0, "shown"),
        (day("2025-04-01"), None, None, None, None, "withheld"),
    ]


@pytest.mark.slow
def test_anonymization_suppresses_quasi_identifiers_until_k_anonymous(spark):
    overrides = [
        {},
        {},
        {"address": [{"state": "East"}]},
        {"address": None},
        {"gender": "male"},
    ]
    patients_df = make_patient_resources(
        spark, *(patient(str(i), **override) for i, override in enumerate(overrides))
    )
    silver_df = make_silver(
        spark, *(make_claim(str(i), patient_id=str(i)) for i in range(6))
    )
    extract_df = anonymize_patients(
        silver_df, get_latest_patients(patients_df), min_patients=2
    )
    expected = [(1, 0, 1980, "female", None, 4)] * 2 + [
        (1, 0, 1980, "female", "West", 5)
    ] * 2
    assert collect_rows(extract_df) == [(None, None, None, None, None, 0), *expected]


def test_patient_extract_satisfies_k_anonymity_of_11(spark, sample_dir):
    extract_df = queries.anonymous_patient_extract(spark, sample_dir).where(
        "traits_shown > 0"
    )
    assert (
        min(collect_columns(extract_df.groupBy(extract_df.columns).count(), "count"))
        >= 11
    )


@pytest.fixture(scope="module", params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def claims(data_dir):
    return expected_records("bronze_to_silver", data_dir)
