"""Entry points that run the analytics reports against a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimflow.analytics import patients, payers, pricing, providers, reserves, stays
from claimflow.sources.dataset import read_input
from claimflow.views import (
    read_lab_results,
    read_patients,
    read_silver,
    read_visits,
    reusable_silver,
)

AS_OF = dt.date(2026, 1, 1)


def payer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly claim counts, status mix, patient counts and amounts per plan, with rollup totals."""
    return payers.build_plan_rollup(read_silver(spark, data_dir))


def utilisation_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly claims and cost per 1,000 registered patients, by age band and gender."""
    silver = read_silver(spark, data_dir, "patient_id", "service_year", "billed_amount")
    return payers.compute_utilisation(silver, read_patients(spark, data_dir))


def diagnosis_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year claim trends per diagnosis."""
    return payers.compute_diagnosis_changes(
        read_silver(spark, data_dir, "diagnosis_code", "service_date", "billed_amount")
    )


def claims_reserve_estimate(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Estimate unreported claim counts and billed amounts for recent service months, for reserving."""
    return reserves.unreported_claims(read_input(spark, data_dir, "raw_claims"), as_of)


def procedure_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact price percentiles per procedure and year, for fee schedules."""
    silver = read_silver(
        spark, data_dir, "procedure_code", "service_year", "billed_amount"
    )
    return pricing.compute_price_benchmarks(
        silver, read_input(spark, data_dir, "procedure_codes")
    )


def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's prices relative to the median prices, for contracting."""
    silver = read_silver(
        spark,
        data_dir,
        "provider_npi",
        "procedure_code",
        "service_year",
        "billed_amount",
    )
    return pricing.compute_price_index(silver)


def billing_outlier_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose billed amount is a high outlier for their procedure."""
    silver = read_silver(
        spark, data_dir, "claim_id", "provider_npi", "procedure_code", "billed_amount"
    )
    return pricing.find_outlier_claims(silver)


def patient_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-cost patients' share of each year's billed total."""
    return pricing.compute_cost_concentration(
        read_silver(spark, data_dir, "patient_id", "service_year", "billed_amount")
    )


def provider_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed provider's rank and market share within its peer group."""
    silver = read_silver(spark, data_dir, "provider_npi", "is_denied")
    return providers.rank_providers_among_peers(
        silver, read_input(spark, data_dir, "providers")
    )


def provider_denial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's denials with those expected from its case mix, and flag outliers."""
    return providers.score_denial_outliers(read_silver(spark, data_dir))


def duplicate_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services that were rebilled under a different claim ID."""
    billing_columns = (
        "claim_id",
        "claim_status",
        "billed_amount",
        "approved_amount",
        "ingested_at",
    )
    return providers.find_duplicate_services(
        reusable_silver(spark, data_dir, *providers.SERVICE_KEY, *billing_columns)
    )


def audit_claim_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible, weighted sample of each provider's claims for manual audit."""
    silver = reusable_silver(
        spark, data_dir, "provider_npi", "claim_id", "billed_amount"
    )
    return providers.sample_claims_for_audit(silver, seed=seed)


def unified_patient_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient, combining the patient registry, claims, visits and lab results."""
    feeds = (
        reader(spark, data_dir)
        for reader in (read_patients, read_silver, read_visits, read_lab_results)
    )
    return patients.build_unified_patients(*feeds)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of care with their date range and cost."""
    silver = read_silver(
        spark,
        data_dir,
        "claim_id",
        "patient_id",
        "diagnosis_code",
        "service_date",
        "provider_npi",
        "billed_amount",
    )
    return patients.build_care_episodes(silver)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-occurring chronic conditions."""
    silver = read_silver(spark, data_dir, "patient_id", "diagnosis_code")
    return patients.compute_comorbidity_pairs(
        silver, read_input(spark, data_dir, "diagnosis_codes")
    )


def chronic_prevalence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly prevalence and cost of chronic conditions by state."""
    silver = read_silver(
        spark, data_dir, "patient_id", "diagnosis_code", "service_year", "billed_amount"
    )
    diagnosis_codes = read_input(spark, data_dir, "diagnosis_codes")
    return patients.compute_chronic_prevalence(
        silver, read_patients(spark, data_dir), diagnosis_codes
    )


def claims_with_latest_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with the latest valid lab result as of its service date."""
    silver = read_silver(spark, data_dir, "claim_id", "patient_id", "service_date")
    return patients.with_latest_lab(silver, read_lab_results(spark, data_dir))


def chronic_care_gaps(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return patients with no care for a chronic condition in the year before `as_of`."""
    silver = read_silver(
        spark, data_dir, "patient_id", "diagnosis_code", "service_date"
    )
    diagnosis_codes = read_input(spark, data_dir, "diagnosis_codes")
    return patients.find_care_gaps(
        silver, read_lab_results(spark, data_dir), diagnosis_codes, as_of
    )


def hospital_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions paired with their discharges."""
    return stays.build_stays(read_visits(spark, data_dir))


def hospital_stay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim totals per closed stay, with zeros for stays that have no claims."""
    return stays.compute_stay_costs(
        hospital_stays(spark, data_dir), read_silver(spark, data_dir)
    )


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day readmission rate per facility and year."""
    return stays.compute_readmissions(hospital_stays(spark, data_dir))


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly count of occupied beds per ward."""
    return stays.compute_bed_census(hospital_stays(spark, data_dir))
