"""Price benchmarks from exact percentiles, and the providers and claims that exceed them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.lookup import join_lookup
from claimflow.operators.quantiles import (
    exact_percentiles,
    order_statistics,
    start_of_top,
    top_count,
)
from claimflow.storage.scratch import materialize

TOP_PERCENTS = (1, 5, 10, 20, 50)

# A billed amount is an outlier if it is more than this many interquartile ranges above the upper quartile.
IQR_MULTIPLIER = 3

_PRICE_GROUP_KEY = ["procedure_code", "service_year"]


def compute_price_benchmarks(
    silver: DataFrame, procedure_codes: DataFrame
) -> DataFrame:
    """Compute the min, max and exact percentiles of billed amounts per procedure and year."""
    percentiles = exact_percentiles(
        _materialize_procedure_claims(silver, "service_year"),
        _PRICE_GROUP_KEY,
        "billed_amount",
        [0, 25, 50, 75, 95, 100],
    )
    return percentiles.join(procedure_codes, "procedure_code", "left").select(
        *_PRICE_GROUP_KEY,
        "procedure_description",
        F.col("n").alias("claim_count"),
        F.col("p0").alias("min_billed"),
        "p25",
        "p50",
        "p75",
        "p95",
        F.col("p100").alias("max_billed"),
    )


def compute_price_index(silver: DataFrame) -> DataFrame:
    """Compute each provider's billed total relative to the median prices for the same procedures and years."""
    claims = _materialize_procedure_claims(silver, "service_year", "provider_npi")
    medians = materialize(
        exact_percentiles(claims, _PRICE_GROUP_KEY, "billed_amount", [50])
    )
    return (
        join_lookup(claims.dropna(subset="provider_npi"), medians, _PRICE_GROUP_KEY)
        .groupBy("provider_npi")
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("billed_amount").alias("total_billed"),
            F.sum("p50").alias("benchmark_billed"),
            (F.sum("billed_amount") / F.sum("p50")).alias("price_index"),
            F.count_if(F.col("billed_amount") > F.col("p50")).alias("claims_above"),
        )
    )


def find_outlier_claims(
    silver: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Find claims billed above their procedure's upper fence, Q3 + `iqr_multiplier` * IQR."""
    claims = _materialize_procedure_claims(silver, "claim_id", "provider_npi")
    fence = F.col("p75") + iqr_multiplier * (F.col("p75") - F.col("p25"))
    fences = exact_percentiles(
        claims, ["procedure_code"], "billed_amount", [25, 75]
    ).withColumn("upper_fence", fence)
    return (
        join_lookup(claims, materialize(fences), "procedure_code")
        .where(F.col("billed_amount") > F.col("upper_fence"))
        .select(
            "claim_id", "provider_npi", "procedure_code", "billed_amount", "upper_fence"
        )
        .withColumn("times_fence", F.col("billed_amount") / F.col("upper_fence"))
    )


def compute_cost_concentration(
    silver: DataFrame, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute the share of each year's billed total that comes from the top `percents` of patients by cost."""

    def build_tier_summary(percent: int) -> Column:
        tier = F.col(f"top{percent}")
        return F.struct(
            F.lit(percent).alias("top_pct"),
            top_count(F.col("n"), percent).alias("patients"),
            tier.tail_sum.alias("total_billed"),
            tier.value.alias("min_cost"),
            (tier.tail_sum / F.col("top100.tail_sum")).alias("cost_share"),
        )

    patient_costs = materialize(
        silver.where(F.col("patient_id").isNotNull())
        .groupBy("service_year", "patient_id")
        .agg(F.sum("billed_amount").alias("cost"))
        .drop("patient_id")
    )
    start_ranks = {
        f"top{percent}": start_of_top(percent) for percent in (*percents, 100)
    }
    yearly_stats = order_statistics(
        patient_costs, ["service_year"], "cost", start_ranks
    )
    return yearly_stats.select(
        "service_year", F.inline(F.array(*map(build_tier_summary, percents)))
    )


def _materialize_procedure_claims(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize a narrow projection of claims with a procedure code, since percentiles need several passes."""
    return materialize(
        silver.select("procedure_code", "billed_amount", *extra_columns).dropna(
            subset="procedure_code"
        )
    )
