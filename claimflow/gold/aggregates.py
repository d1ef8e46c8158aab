"""Gold aggregations over silver claims.

Spark computes distinct counts in two stages, by group and value and then by group, so a skewed provider or
diagnosis is still distributed across the cluster. However, this shuffles a wide row for each distinct
value. When silver is `stored`, skewed keys are cheap to detect, so only those use the two-stage
aggregation, and every other group shuffles its values as a single set with `collect_set`.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import month_start, percent
from claimflow.operators.groups import aggregate_by_partition
from claimflow.operators.layout import find_heavy_keys, is_small

SUMMARY_DIMENSIONS = (
    "diagnosis_code",
    "diagnosis_description",
    "provider_name",
    "insurance_plan",
    "claim_status",
)
_DISTINCT_COUNT_COLUMNS = {"patients": "patient_id", "diagnoses": "diagnosis_code"}
_SUMMARY_OUTPUTS = {
    "claim_count": "claims",
    "unique_patients": "patients",
    "total_billed": "billed",
    "total_approved": "approved",
    "avg_approved": "mean_approved",
    "total_patient_responsibility": "owed_by_patients",
    "denied_count": "denials",
    "denial_rate_pct": "denial_rate",
}


def build_claims_summary(silver: DataFrame) -> DataFrame:
    """Aggregate claims, patients, amounts and denials by month, diagnosis, provider, plan and status."""
    group_keys = [
        month_start("service_date").alias("service_month"),
        *SUMMARY_DIMENSIONS,
    ]
    return _summarise(silver, group_keys, **_SUMMARY_OUTPUTS)


def clustered_claims_summary(silver: DataFrame) -> DataFrame:
    """Build the same result as `build_claims_summary` from stored silver, clustered by month for writing."""
    with_month_df = silver.withColumn("service_month", month_start("service_date"))
    group_keys = ["service_month", *SUMMARY_DIMENSIONS]
    return aggregate_by_partition(
        with_month_df, group_keys, "service_month", *_alias_measures(_SUMMARY_OUTPUTS)
    )


def provider_scorecard(silver: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate claim volume, patients, billing, denials and distinct diagnoses by provider name and NPI."""
    return _summarise(
        silver,
        ["provider_name", "provider_npi"],
        stored,
        total_claims="claims",
        total_patients="patients",
        total_billed="billed",
        avg_claim_amount="mean_billed",
        total_denials="denials",
        denial_rate_pct="denial_rate",
        unique_diagnoses_treated="diagnoses",
    )


def diagnosis_trends(silver: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate claims, patients and cost by diagnosis and calendar month."""
    period_keys = [
        F.year("service_date").alias("year"),
        F.month("service_date").alias("month"),
    ]
    return _summarise(
        silver,
        [*period_keys, "diagnosis_code", "diagnosis_description"],
        stored,
        claim_count="claims",
        patient_count="patients",
        total_cost="billed",
        avg_cost_per_claim="mean_billed",
    )


def build_month_diagnosis_provider(silver: DataFrame) -> DataFrame:
    """Aggregate claims, billing, average approved amount and patients by month, diagnosis code and provider NPI."""
    return _summarise(
        silver,
        [month_start("service_date").alias("month"), "diagnosis_code", "provider_npi"],
        claim_count="claims",
        total_billed="billed",
        avg_approved="mean_approved",
        unique_patients="patients",
    )


def _summarise(
    silver: DataFrame, group_keys: list, stored: bool = False, **outputs: str
) -> DataFrame:
    """Aggregate by `group_keys`. `outputs` maps column names to measures, whose definitions all tables share."""
    if not stored or is_small(silver):
        return silver.groupBy(group_keys).agg(*_alias_measures(outputs))
    is_skewed = F.xxhash64(*group_keys).isin(list(find_heavy_keys(silver, group_keys)))
    set_sizes = {
        measure: F.size(F.collect_set(column)).cast("long")
        for measure, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    non_skewed_df = (
        silver.where(~is_skewed)
        .groupBy(group_keys)
        .agg(*_alias_measures(outputs, **set_sizes))
    )
    return non_skewed_df.union(
        _summarise(silver.where(is_skewed), group_keys, **outputs)
    )


def _alias_measures(outputs: dict[str, str], **overrides: Column) -> list[Column]:
    return [
        (_build_measures() | overrides)[measure].alias(column)
        for column, measure in outputs.items()
    ]


@cache
def _build_measures() -> dict[str, Column]:
    return {
        "claims": F.count("*"),
        **{
            measure: F.count_distinct(column)
            for measure, column in _DISTINCT_COUNT_COLUMNS.items()
        },
        "billed": F.sum("billed_amount"),
        "mean_billed": F.avg("billed_amount"),
        "approved": F.sum("approved_amount"),
        "mean_approved": F.avg("approved_amount"),
        "owed_by_patients": F.sum("patient_responsibility"),
        "denials": F.sum("is_denied"),
        "denial_rate": percent(F.sum("is_denied"), F.count("*")),
    }
