"""Tests for quality rules, the gold quality gate, privacy checks and drift reports. Patients are synthetic; invalid values are intentional."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimflow.clinical.patients import get_latest_patients
from claimflow.gold.publish import PROVIDER_SCORECARD, rebuild_gold
from claimflow.quality import feeds, privacy, queries, rules, shifts
from claimflow.quality.checks import QualityError
from claimflow.quality.gold_suite import check_gold
from claimflow.quality.profile import profile_text_columns
from claimflow.quality.report import (
    layer_scores,
    read_report,
    require_gold_quality,
    validate_layers,
)
from claimflow.quality.suites import Limits, build_failure_alerts, run_suite
from claimflow.schemas import DIAGNOSIS_CODES, PROCEDURE_CODES
from claimflow.sources.dataset import read_input
from claimflow.storage.tables import append_rows
from tests.builders import (
    RUN_DATE,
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
from tests.compare import collect_columns, physical_plan, collect_rows


def failure_counts(results_df):
    return dict(collect_columns(results_df.where(~F.col("success")), "rule", "failed"))


def test_rules_count_evaluated_and_failed_rows(spark):
    df = frame(
        spark,
        "code string, amount double",
        [("A1", 0.0), ("A1", 10.0), ("A1\n", 10.5), (None, None)],
    )
    cases = [
        (rules.not_null("filled", "code"), 4, 1),
        (rules.unique("unique", "code"), 4, 2),
        (rules.matches("shape", "code", r"[A-Z]\d"), 3, 1),
        (rules.in_set("listed", "code", ["B2"]), 3, 3),
        (rules.between("range", "amount", 0, 10), 3, 1),
        (rules.expect("positive", F.col("amount") > 0), 4, 2),
        (rules.total_equals("total", "amount", 20, tolerance=0.05), 4, 0),
        (rules.row_count_between("size", 5, 9), 4, 1),
    ]
    results_df = rules.evaluate(df, [rule for rule, *_ in cases], "test")
    assert collect_columns(results_df, "rule", "evaluated", "failed") == sorted(
        (rule.name, *counts) for rule, *counts in cases
    )


def test_bronze_suite_scans_table_once(spark, odd_dir):
    plan = physical_plan(run_suite(read_input(spark, odd_dir, "raw_claims"), "bronze"))
    assert plan.count("ReadSchema") == 1


def test_silver_suite_detects_violations_in_input(spark):
    silver_df = make_silver(spark, make_claim())
    invalid_df = silver_df.union(
        silver_df.withColumns(
            {"patient_name": F.lit("Ada"), "claim_status": F.lit("VOID")}
        )
    )
    results_df = run_suite(invalid_df, "silver", Limits(min_rows=1))
    assert failure_counts(results_df) == {
        "claim_id_unique": 2,
        "name_redacted": 1,
        "status_in_set": 1,
    }


def test_quality_threshold_is_inclusive_and_bronze_never_blocks_gold(spark, path):
    results_df = validate_layers(
        make_bronze(spark, make_claim(None, status="VOID")),
        make_silver(spark, make_claim()),
        path,
    )
    assert collect_columns(
        layer_scores(results_df), "layer", "score", "failed_rules", "blocks_gold"
    ) == [
        ("bronze", 70.0, "id_not_null,row_count,status_in_set", False),
        ("silver", 90.0, "row_count", False),
    ]
    require_gold_quality(results_df)
    with pytest.raises(QualityError, match=r"scored 90\.0, under 90\.1"):
        require_gold_quality(read_report(spark, path), threshold=90.1)
    with pytest.raises(QualityError, match="no results for silver"):
        require_gold_quality(results_df.where("layer = 'bronze'"))
    assert "16 of 20 rules passed" in Path(path, "report.html").read_text()


def test_failure_alerts_are_built_per_daily_batch(spark):
    bronze_df = make_bronze(
        spark,
        make_claim(),
        make_claim(status="VOID"),
        make_claim(ingest_date=day("2025-03-11")),
    )
    assert collect_rows(build_failure_alerts(bronze_df, Limits(min_rows=2))) == [
        (RUN_DATE, "status_in_set", "bronze", 2, 2, 1),
        (day("2025-03-11"), "row_count", "bronze", 1, 1, 1),
    ]


def test_gold_suite_detects_stale_tables_and_duplicate_rows(spark, path):
    silver_df = make_silver(spark, make_claim())
    rebuild_gold(silver_df, path)
    stale_failures = failure_counts(
        check_gold(make_silver(spark, make_claim(billed_amount="101")), path)
    )
    assert {rule.split(".")[1] for rule in stale_failures} == {"billed_matches_silver"}

    append_rows(PROVIDER_SCORECARD.build(silver_df), PROVIDER_SCORECARD.path(path))
    assert failure_counts(check_gold(silver_df, path)) == {
        "provider_scorecard.key_unique": 2,
        "provider_scorecard.claims_match_silver": 1,
        "provider_scorecard.billed_matches_silver": 1,
    }


def test_privacy_checks_reject_unmasked_silver_and_identifiers_in_gold(spark):
    silver_df = make_silver(spark, make_claim())
    privacy.require_masked(silver_df)
    with pytest.raises(QualityError, match="patient_dob in 1 rows"):
        privacy.require_masked(silver_df.withColumn("patient_dob", F.lit("1980-01-02")))
    with pytest.raises(QualityError, match=r"report\.patient_id"):
        privacy.require_anonymous(
            {"report": silver_df.select("patient_id", "billed_amount")}
        )


def test_phi_in_free_text_is_detected_and_scrubbed(spark):
    patients_df = get_latest_patients(
        make_patient_resources(spark, patient(), patient("P2", family="Li"))
    )
    silver_df = make_silver(
        spark,
        make_claim("A", procedure_description="note\n" * 5_000 + "seen with EXAMPLE"),
        make_claim("B", diagnosis_code="Z99", diagnosis_description="born 1980-01-02"),
        make_claim("C", patient_id="P2", procedure_description="Li saw Example"),
    )
    assert collect_columns(
        privacy.find_phi_leaks(silver_df, patients_df),
        "claim_id",
        "column_name",
        "phi_kind",
    ) == [
        ("A", "procedure_description", "name"),
        ("B", "diagnosis_description", "birth_date"),
    ]

    code_lookups = frame(spark, DIAGNOSIS_CODES, []), frame(
        spark, PROCEDURE_CODES, [("X1", "Listed")]
    )
    scrubbed_df = privacy.scrub_descriptions(silver_df, patients_df, *code_lookups)
    assert collect_columns(
        scrubbed_df,
        "claim_id",
        "diagnosis_description",
        "procedure_description",
        "is_scrubbed",
    ) == [
        ("A", "Diabetes", "Listed", True),
        ("B", "REDACTED", "Check-up", True),
        ("C", "Diabetes", "Li saw Example", False),
    ]
    assert privacy.find_phi_leaks(scrubbed_df, patients_df).isEmpty()


def test_daily_arrivals_include_days_without_files(spark):
    files_df = make_files(spark, "é", "", None).union(
        make_files(spark, "x", run_date=day("2025-03-12"))
    )
    arrivals = collect_rows(feeds.count_daily_arrivals({"labs": files_df}))
    assert [row[2:] for row in arrivals] == [
        (3, 2, 2, True),
        (0, 0, 0, False),
        (1, 0, 1, True),
    ]


def test_claim_drift_reports_added_fields_missing_fields_and_type_changes(spark):
    claims = [
        {"id": "A", "amount": "5", "site": {"id": 1}},
        {"id": None, "site": None},
        {"amount": "7", "id": "B"},
    ]
    drift_df = feeds.detect_claim_field_drift(
        make_files(spark, json.dumps(claims)), {"id": "string", "amount": "number"}
    )
    assert collect_columns(
        drift_df, "field_name", "change", "found_type", "claim_count", "file_count"
    ) == [
        ("amount", "missing", "absent", 1, 1),
        ("amount", "type_changed", "string", 2, 1),
        ("site", "added", "null", 1, 1),
        ("site", "added", "object", 1, 1),
    ]


def test_hl7_drift_counts_each_message_once(spark):
    drifted_message = (
        make_hl7_message().replace("EVN|", "ZWB|") + "\nZWB|2\nDG1|2\nPID" + "|" * 13
    )
    drift_df = feeds.detect_hl7_segment_drift(
        make_files(spark, make_hl7_message(), drifted_message)
    )
    assert collect_columns(drift_df, "segment_type", "change", "message_count") == [
        ("DG1", "fewer_fields", 1),
        ("EVN", "missing_segment", 1),
        ("PID", "more_fields", 1),
        ("ZWB", "new_segment", 1),
    ]


def test_column_type_inference_requires_strict_majority(spark):
    df = frame(
        spark, "a string, b string", [("1", "2025-03-01"), ("1", " "), ("x", None)]
    )
    profile_df = profile_text_columns(df, ["a", "b"])
    assert collect_columns(
        profile_df,
        "column_name",
        "null_count",
        "blank_count",
        "distinct_count",
        "detected_type",
    ) == [
        ("a", 0, 0, 2, "number"),
        ("b", 1, 1, 2, "string"),
    ]


def test_redelivered_files_are_detected_per_feed(spark):
    redelivered_df = feeds.find_redelivered_files(
        {
            "one": make_files(spark, "a", "b", "a", "a", "", ""),
            "two": make_files(spark, "b"),
        }
    )
    assert collect_columns(redelivered_df, "feed", "file_id", "original_file_id") == [
        ("one", 3, 1),
        ("one", 4, 1),
    ]


def test_switch_to_cents_triggers_distribution_shift_alert(spark):
    amounts_by_date = {
        "2025-01-05": ["100", "200"],
        "2025-02-05": ["100", "20000"],
        "2025-04-05": ["5"],
    }
    claims = (
        make_claim(billed_amount=amount, ingest_date=day(date))
        for date in amounts_by_date
        for amount in amounts_by_date[date]
    )
    alerts_df = shifts.compute_monthly_shifts(
        make_bronze(spark, *claims), shifts.claim_features()
    ).where("alert")
    assert collect_columns(alerts_df, "ingest_month", "trait", "shifted_share") == [
        (day("2025-02-01"), "billed_digits", 0.5)
    ]


def test_gold_file_with_patient_ids_fails_phi_audit_and_gold_suite(
    spark, odd_dir, path
):
    silver_df = make_silver(spark, make_claim())
    rebuild_gold(silver_df, path)
    silver_df.select("provider_npi", "patient_id").write.mode("append").parquet(
        PROVIDER_SCORECARD.path(path)
    )
    for check in (
        lambda: queries.phi_leak_audit(spark, odd_dir, path),
        lambda: check_gold(silver_df, path),
    ):
        with pytest.raises(QualityError, match="provider_scorecard.patient_id"):
            check()
