"""Approximate gold metrics from mergeable sketches, for when exact distinct counts or quantiles are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import month_index, month_start

# An HLL sketch has 2^14 registers, takes at most 16 KB, and has a standard error of about 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def estimate_provider_scorecard(silver: DataFrame) -> DataFrame:
    """Build the provider scorecard in one shuffle, with exact sums and approximate patient and diagnosis counts."""
    return silver.groupBy("provider_name", "provider_npi").agg(
        F.count("*").alias("total_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("is_denied").alias("total_denials"),
        F.hll_sketch_estimate(_distinct_sketch("patient_id")).alias("approx_patients"),
        F.hll_sketch_estimate(_distinct_sketch("diagnosis_code")).alias(
            "approx_diagnoses"
        ),
    )


def build_monthly_patient_sketches(silver: DataFrame) -> DataFrame:
    """Compute the claim count and a patient HLL sketch per diagnosis and month. Sketches contain no patient IDs."""
    return (
        silver.where(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", month_start("service_date").alias("month"))
        .agg(
            F.count("*").alias("claim_count"),
            _distinct_sketch("patient_id").alias("patients"),
        )
    )


def estimate_rolling_year_patients(sketches_df: DataFrame) -> DataFrame:
    """Compute trailing 12-month claims and approximate patients for each month with claims, from sketches alone."""
    month_offset = F.col("months_later")
    return (
        sketches_df.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(11)))
        )
        .groupBy(
            "diagnosis_code", (month_index("month") + month_offset).alias("window_end")
        )
        .agg(
            F.max(F.when(month_offset == 0, F.col("month"))).alias("month"),
            F.sum("claim_count").alias("claims_12m"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "approx_patients_12m"
            ),
        )
        .where(F.col("month").isNotNull())
        .drop("window_end")
    )


def estimate_billed_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 billed amounts per plan and year. Each is an observed value, not interpolated."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        silver.groupBy("insurance_plan", "service_year")
        .agg(
            F.count("*").alias("claim_count"),
            F.max("billed_amount").alias("max_billed"),
            F.percentile_approx(
                "billed_amount", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def _distinct_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, which must count as a value here, so hash the input first.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
