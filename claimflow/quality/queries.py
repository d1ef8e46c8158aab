"""Data quality jobs over a data directory. Jobs that persist results write them to scratch space and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.clinical.encounters import parse_latest_patient_details
from claimflow.gold.publish import rebuild_gold
from claimflow.quality import audits, feeds, privacy, shifts
from claimflow.quality.feed_suites import check_feeds
from claimflow.quality.fhir_schema import infer_schema
from claimflow.quality.gold_suite import check_gold, require_anonymous_gold
from claimflow.quality.profile import profile_text_columns
from claimflow.quality.report import GOLD_THRESHOLD, layer_scores, validate_layers
from claimflow.quality.suites import (
    DEFAULT_LIMITS,
    SILVER_RULE_COLUMNS,
    Limits,
    build_failure_alerts,
    run_suite,
)
from claimflow.schemas import CLAIM_COLUMNS
from claimflow.sources.dataset import FEEDS, read_feed, read_input
from claimflow.storage.scratch import scratch_path
from claimflow.storage.tables import read_table, overwrite_table
from claimflow.views import (
    read_patients,
    read_silver,
    reusable_silver,
    store_gold,
    store_silver,
)


def dq_bronze_suite(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run the bronze suite on the raw claims and return one result per rule."""
    return _store_results(
        run_suite(read_input(spark, data_dir, "raw_claims"), "bronze", limits)
    )


def dq_silver_suite(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run the silver suite on the cleaned claims and return one result per rule."""
    return _store_results(
        run_suite(
            reusable_silver(spark, data_dir, *SILVER_RULE_COLUMNS), "silver", limits
        )
    )


def dq_gold_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold suite on the stored gold tables, including reconciliation of their totals against silver."""
    silver_path = store_silver(spark, data_dir)
    return _store_results(
        check_gold(read_table(spark, silver_path), store_gold(spark, silver_path))
    )


def dq_feed_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed suites on the patient exports, FHIR bundles, HL7 messages and lab files."""
    feed_dfs = (
        read_feed(spark, data_dir, name)
        for name in ("fhir_bundles", "hl7_messages", "lab_files")
    )
    return _store_results(
        check_feeds(read_input(spark, data_dir, "fhir_patients"), *feed_dfs)
    )


def dq_validation_run(
    spark: SparkSession,
    data_dir: str,
    threshold: float = GOLD_THRESHOLD,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Publish the quality report and return each layer's score and whether it blocks the gold load."""
    bronze = read_input(spark, data_dir, "raw_claims")
    silver = reusable_silver(spark, data_dir, *SILVER_RULE_COLUMNS)
    return layer_scores(
        validate_layers(bronze, silver, scratch_path(spark, "quality_report"), limits),
        threshold,
    )


def dq_failure_alerts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Write the failed rules per daily batch to a table for a downstream notifier. No notifications are sent."""
    return overwrite_table(
        build_failure_alerts(read_input(spark, data_dir, "raw_claims"), limits),
        scratch_path(spark, "alerts"),
    )


def batch_validation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily batch against the hard checks, before and after cleaning."""
    return audits.profile_batches(read_input(spark, data_dir, "raw_claims"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per daily batch, accounting for every bronze row."""
    return audits.reconcile_layers(read_input(spark, data_dir, "raw_claims"))


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of incoming rows removed by deduplication."""
    return audits.compute_duplicate_rates(read_input(spark, data_dir, "raw_claims"))


def code_standardisation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw code and status values that are normalized during cleaning."""
    return audits.find_normalized_values(read_input(spark, data_dir, "raw_claims"))


def dq_reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: find patients, providers and codes in claims but not in the reference tables."""
    reference_dfs = {
        "patient_id": read_input(spark, data_dir, "fhir_patients").select("id"),
        "provider_npi": read_input(spark, data_dir, "providers").select("provider_npi"),
        "diagnosis_code": read_input(spark, data_dir, "diagnosis_codes").select(
            "diagnosis_code"
        ),
        "procedure_code": read_input(spark, data_dir, "procedure_codes").select(
            "procedure_code"
        ),
    }
    return audits.find_unlisted_values(
        read_silver(spark, data_dir, *reference_dfs, "billed_amount", "service_date"),
        reference_dfs,
    )


def phi_leak_audit(
    spark: SparkSession, data_dir: str, gold_path: str | None = None
) -> DataFrame:
    """Find claims with PHI in free text. Raises if silver is unmasked or stored gold contains patient identifiers.

    If `gold_path` is not given, the gold tables are first built from `data_dir`.
    """
    silver = reusable_silver(
        spark, data_dir, *(privacy.AUDITED_COLUMNS if gold_path else ())
    )
    if not gold_path:
        gold_path = scratch_path(spark, "gold")
        rebuild_gold(silver, gold_path)
    require_anonymous_gold(spark, gold_path)
    privacy.require_masked(silver)
    return privacy.find_phi_leaks(silver, read_patients(spark, data_dir))


def phi_text_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver with descriptions that contain PHI replaced by the code list descriptions."""
    code_lists = (
        read_input(spark, data_dir, name)
        for name in ("diagnosis_codes", "procedure_codes")
    )
    return privacy.scrub_descriptions(
        reusable_silver(spark, data_dir), read_patients(spark, data_dir), *code_lists
    )


def demographic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose demographics differ between the FHIR and HL7 feeds."""
    hl7_patients = parse_latest_patient_details(
        read_feed(spark, data_dir, "hl7_messages")
    )
    return privacy.find_demographic_conflicts(
        read_patients(spark, data_dir), hl7_patients
    )


def source_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily deliveries per feed to detect days with no files or only empty ones."""
    return feeds.count_daily_arrivals(
        {name: read_feed(spark, data_dir, name) for name in FEEDS}
    )


def feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new id, which inflate bronze and all delivery counts."""
    return feeds.find_redelivered_files(
        {name: read_feed(spark, data_dir, name) for name in FEEDS}
    )


def claim_mix_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in raw claim statuses, plans, sources, diagnoses and amounts."""
    return shifts.compute_monthly_shifts(
        read_input(spark, data_dir, "raw_claims"), shifts.claim_features()
    )


def claim_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect claim fields that were added, went missing or changed type, by run date."""
    return feeds.detect_claim_field_drift(read_feed(spark, data_dir, "claim_files"))


def fhir_schema_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the schema of each resource type in the bundles, with field frequencies and first-seen dates."""
    return overwrite_table(
        infer_schema(read_feed(spark, data_dir, "fhir_bundles")),
        scratch_path(spark, "fhir_schema"),
    )


def hl7_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect HL7 segments that differ from the expected layout, by facility."""
    return feeds.detect_hl7_segment_drift(read_feed(spark, data_dir, "hl7_messages"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze string column, returning counts and the inferred type."""
    return profile_text_columns(
        read_input(spark, data_dir, "raw_claims"), CLAIM_COLUMNS
    )


def _store_results(results: DataFrame) -> DataFrame:
    return overwrite_table(
        results, scratch_path(results.sparkSession, "rule_results")
    ).drop("row_count")
