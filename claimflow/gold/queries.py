"""Gold jobs that run on a data directory. Jobs that write tables use scratch storage and read them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.gold import aggregates, estimates
from claimflow.gold.publish import CLAIMS_SUMMARY, compute_gold_totals, query_gold
from claimflow.gold.release import anonymize_patients, build_public_trends
from claimflow.silver.claims import silver_claims
from claimflow.silver.load import merge_batch
from claimflow.storage.partitioned import Change
from claimflow.storage.scratch import scratch_path
from claimflow.storage.tables import read_table, overwrite_table
from claimflow.views import (
    new_bronze_rows,
    read_patients,
    read_silver,
    store_gold,
    store_silver,
)

TOP_DIAGNOSES_SQL = """
WITH diagnoses AS (
    SELECT year(service_month) AS service_year, insurance_plan, diagnosis_code,
           sum(claim_count) AS claim_count, sum(total_billed) AS total_billed
    FROM claims_summary
    GROUP BY ALL
),
ranked AS (
    SELECT service_year, insurance_plan,
           row_number() OVER (
               PARTITION BY service_year, insurance_plan ORDER BY claim_count DESC, diagnosis_code NULLS FIRST
           ) AS position,
           diagnosis_code, claim_count, total_billed,
           claim_count / sum(claim_count) OVER (PARTITION BY service_year, insurance_plan) AS claim_share
    FROM diagnoses
)
SELECT * FROM ranked WHERE position <= 5
"""

_PROVIDER_COLUMNS = (
    "provider_name",
    "provider_npi",
    "patient_id",
    "diagnosis_code",
    "billed_amount",
    "is_denied",
)


def gold_claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, patients, amounts and denials by month, diagnosis, provider, plan and status."""
    return aggregates.build_claims_summary(read_silver(spark, data_dir))


def gold_provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's claim volume, patients, billing and denials, ordered by descending claim count."""
    scorecard_df = aggregates.provider_scorecard(
        read_silver(spark, data_dir, *_PROVIDER_COLUMNS)
    )
    return scorecard_df.orderBy(F.desc("total_claims"), "provider_name", "provider_npi")


def gold_diagnosis_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly claims, patients and cost per diagnosis, ordered by month and then descending claim count."""
    silver = read_silver(
        spark,
        data_dir,
        "service_date",
        "diagnosis_code",
        "diagnosis_description",
        "patient_id",
        "billed_amount",
    )
    return aggregates.diagnosis_trends(silver).orderBy(
        "year", "month", F.desc("claim_count"), "diagnosis_code"
    )


def gold_month_diagnosis_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the snapshot aggregated by month, diagnosis code and provider NPI."""
    return overwrite_table(
        aggregates.build_month_diagnosis_provider(read_silver(spark, data_dir)),
        scratch_path(spark, "snapshot"),
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three gold tables from stored silver and return their totals."""
    return compute_gold_totals(spark, store_gold(spark, store_silver(spark, data_dir)))


def gold_sql_views(
    spark: SparkSession, data_dir: str, sql: str = TOP_DIAGNOSES_SQL
) -> DataFrame:
    """Run `sql` on the stored gold tables. Defaults to the five most frequent diagnoses per year and plan."""
    return query_gold(spark, store_gold(spark, store_silver(spark, data_dir)), sql)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the claim files into silver and return the stored claims summary with the refreshed months flagged."""
    silver_path = store_silver(spark, data_dir)
    gold_path = scratch_path(spark, "gold")
    CLAIMS_SUMMARY.rebuild(read_table(spark, silver_path), gold_path)
    refreshed_months: list[dt.date] = []

    def refresh_summary(change: Change) -> None:
        CLAIMS_SUMMARY.refresh(change, gold_path)
        refreshed_months.extend(
            dt.date(year, month, 1) for year, month in change.touched
        )

    merge_batch(
        silver_claims(new_bronze_rows(spark, data_dir)),
        silver_path,
        on_change=refresh_summary,
    )
    return CLAIMS_SUMMARY.read(spark, gold_path).withColumn(
        "refreshed", F.col("service_month").isin(refreshed_months)
    )


def gold_public_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly diagnosis metrics with small-cell suppression, for external release."""
    silver = read_silver(
        spark, data_dir, "service_date", "diagnosis_code", "patient_id", "billed_amount"
    )
    return build_public_trends(silver)


def anonymous_patient_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-patient utilization with IDs removed and rare quasi-identifier combinations suppressed."""
    silver = read_silver(spark, data_dir, "patient_id", "billed_amount")
    return anonymize_patients(silver, read_patients(spark, data_dir))


def approx_provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider scorecard with approximate distinct counts."""
    return estimates.estimate_provider_scorecard(
        read_silver(spark, data_dir, *_PROVIDER_COLUMNS)
    )


def approx_rolling_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 12-month distinct patients per diagnosis from stored monthly sketches."""
    silver = read_silver(
        spark, data_dir, "diagnosis_code", "service_date", "patient_id"
    )
    sketches_df = overwrite_table(
        estimates.build_monthly_patient_sketches(silver),
        scratch_path(spark, "patient_sketches"),
    )
    return estimates.estimate_rolling_year_patients(sketches_df)


def approx_billed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of billed amounts per plan and year."""
    silver = read_silver(
        spark, data_dir, "insurance_plan", "service_year", "billed_amount"
    )
    return estimates.estimate_billed_quantiles(silver)
