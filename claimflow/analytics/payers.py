"""Payer metrics at the plan and population level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.measures import month_index, month_start, sum_or_zero
from claimflow.silver.claims import STATUSES
from claimflow.storage.scratch import materialize

ROLLUP_LEVELS = ("month", "year", "plan", "all")

# Age bands keyed by minimum age, in descending order.
AGE_BANDS = {65: "65+", 50: "50-64", 35: "35-49", 18: "18-34", 0: "0-17"}
UNKNOWN = "unknown"


def build_plan_rollup(silver: DataFrame) -> DataFrame:
    """Roll up claims, status mix, patients and amounts by plan and month, with yearly, plan and grand totals."""
    level = F.get(F.lit(list(ROLLUP_LEVELS)), F.bit_count(F.grouping_id()))
    totals = silver.rollup("insurance_plan", "service_year", "service_month").agg(
        F.count("*").alias("claim_count"),
        *(
            F.count_if(F.col("claim_status") == status).alias(
                f"{status.lower()}_claims"
            )
            for status in STATUSES
        ),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.sum("billed_amount").alias("total_billed"),
        sum_or_zero("approved_amount").alias("total_approved"),
        F.sum("patient_responsibility").alias("total_patient_responsibility"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def compute_utilisation(silver: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute yearly claims and cost per 1,000 registered patients (with or without claims) by age band and gender."""
    gender = F.when(F.col("gender").isin("male", "female"), F.col("gender")).otherwise(
        UNKNOWN
    )
    demographics = patients.select(
        "patient_id", F.year("birth_date").alias("birth_year"), gender.alias("gender")
    )
    age = F.col("service_year") - F.col("birth_year")
    age_band = F.coalesce(
        *(F.when(age >= min_age, band) for min_age, band in AGE_BANDS.items()),
        F.lit(UNKNOWN),
    )
    group_keys = ["service_year", age_band.alias("age_band"), "gender"]

    utilisation = (
        silver.groupBy("patient_id", "service_year")
        .agg(F.count("*").alias("claims"), F.sum("billed_amount").alias("billed"))
        .join(demographics, "patient_id", "left")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("active_patients"),
            F.sum("claims").alias("claim_count"),
            F.sum("billed").alias("total_billed"),
        )
    )
    utilisation = materialize(utilisation)
    # Claims of unregistered patients are dropped by the join below, but their service years are still reported.
    years = utilisation.agg(F.collect_set("service_year")).scalar()
    population = (
        demographics.groupBy("birth_year", "gender")
        .count()
        .withColumn("years", years)
        .withColumn("service_year", F.explode("years"))
        .groupBy(group_keys)
        .agg(F.sum("count").alias("patients"))
    )
    return (
        population.join(utilisation, ["service_year", "age_band", "gender"], "left")
        .fillna(0)
        .withColumn("claims_per_1000", 1000 * F.col("claim_count") / F.col("patients"))
        .withColumn("billed_per_1000", 1000 * F.col("total_billed") / F.col("patients"))
    )


def compute_diagnosis_changes(silver: DataFrame) -> DataFrame:
    """Compute monthly claim counts per diagnosis, with MoM and YoY ratios, a 3-month moving average and YTD billing.

    The windows use range frames over calendar months, so a month without claims counts as 0 and is not skipped.
    """
    month_window = Window.partitionBy("diagnosis_code").orderBy("month_no")

    def sum_claims_between(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("claim_count").over(
                month_window.rangeBetween(start_offset, end_offset)
            )
        )

    monthly_totals = (
        silver.where(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code", month_start("service_date").alias("month"))
        .agg(F.count("*").alias("claim_count"), F.sum("billed_amount").alias("billed"))
        .withColumn("month_no", month_index("month"))
    )
    previous_month_count = sum_claims_between(-1, -1)
    previous_year_count = sum_claims_between(-12, -12)
    ytd_window = Window.partitionBy("diagnosis_code", F.year("month")).orderBy(
        "month_no"
    )
    return monthly_totals.select(
        "diagnosis_code",
        "month",
        "claim_count",
        previous_month_count.alias("previous_month_count"),
        previous_year_count.alias("previous_year_count"),
        F.try_divide("claim_count", previous_month_count).alias("month_ratio"),
        F.try_divide("claim_count", previous_year_count).alias("year_ratio"),
        (sum_claims_between(-2, 0) / 3).alias("avg_3_months"),
        F.sum("billed").over(ytd_window).alias("ytd_billed"),
    )
