"""Audits of bronze-to-silver cleaning, and checks of silver against reference tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import month_start, percent, sum_or_zero
from claimflow.functions.text import standard_code
from claimflow.operators.layout import repartition_if_small
from claimflow.quality.checks import hard_check_counts
from claimflow.schemas import BRONZE_CLAIMS
from claimflow.silver.claims import is_valid, parse_claims, deduplicate_claims


def profile_batches(bronze: DataFrame) -> DataFrame:
    """Return each daily batch's hard check violations before cleaning, and its row count and denial rate after."""
    violation_counts = hard_check_counts()
    raw_stats = (
        parse_claims(bronze)
        .groupBy("ingest_date")
        .agg(*(count.alias(name) for name, count in violation_counts.items()))
    )
    cleaned_stats = (
        deduplicate_claims(bronze, ["ingest_date", "is_denied"], per=["ingest_date"])
        .groupBy("ingest_date")
        .agg(F.count("*").alias("total_rows"), F.sum("is_denied").alias("denials"))
    )
    return raw_stats.join(cleaned_stats, "ingest_date", "left").select(
        "ingest_date",
        *violation_counts,
        (F.greatest(*violation_counts) == 0).alias("raw_passed"),
        F.zeroifnull("total_rows").alias("total_rows"),
        percent("denials", "total_rows").alias("denial_rate_pct"),
    )


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Count the rows of each daily batch that were rejected, superseded or retained in silver.

    If a retained row has exact duplicates, it is attributed to the earliest batch.
    """
    bronze_stats = (
        parse_claims(bronze)
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(~is_valid()).alias("rejected_rows"),
        )
    )
    silver_stats = (
        deduplicate_claims(bronze, ["billed_amount", "ingest_date"])
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("silver_rows"),
            F.sum("billed_amount").alias("silver_billed"),
        )
    )
    superseded_count = (
        F.col("bronze_rows") - F.col("rejected_rows") - F.col("silver_rows")
    )
    return (
        bronze_stats.join(silver_stats, "ingest_date", "left")
        .fillna(0)
        .withColumn("superseded_rows", superseded_count)
        .select(
            "ingest_date",
            "bronze_rows",
            "rejected_rows",
            "superseded_rows",
            "silver_rows",
            "silver_billed",
        )
    )


def compute_duplicate_rates(bronze: DataFrame) -> DataFrame:
    """Return the duplicate ID rate per ingest month, plus an overall row with a null month."""
    rows_with_id = repartition_if_small(bronze.dropna(subset="id"), "id")
    distinct_rows = rows_with_id.groupBy(BRONZE_CLAIMS.names).count()
    # A placeholder with a null ID ensures the overall row is returned even when bronze is empty.
    overall_placeholder = bronze.sparkSession.sql("SELECT date(null) AS ingest_month")
    counts_by_id = (
        distinct_rows.select(
            F.explode(F.array(month_start("ingest_date"), F.lit(None))).alias(
                "ingest_month"
            ),
            "id",
            "count",
        )
        .groupBy("ingest_month", "id")
        .agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("copies"))
        .unionByName(overall_placeholder, allowMissingColumns=True)
    )
    return (
        counts_by_id.groupBy("ingest_month")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            F.count("id").alias("distinct_ids"),
            sum_or_zero("copies").alias("exact_copies"),
        )
        .withColumn(
            "duplicate_rate",
            F.try_divide(F.col("row_count") - F.col("distinct_ids"), "row_count"),
        )
    )


def find_normalized_values(bronze: DataFrame) -> DataFrame:
    """Return the raw codes and statuses changed by normalization, with their row and provider counts."""
    normalizers = {
        "diagnosis_code": standard_code,
        "procedure_code": standard_code,
        "status": F.upper,
    }

    def build_value_mapping(name: str) -> Column:
        normalized = normalizers[name](name).alias("standard_value")
        return F.struct(
            F.lit(name).alias("column_name"), F.col(name).alias("raw_value"), normalized
        )

    return (
        bronze.select(
            "provider_npi",
            "ingest_date",
            F.inline(F.array(*map(build_value_mapping, normalizers))),
        )
        .where(F.col("raw_value") != F.col("standard_value"))
        .groupBy("column_name", "raw_value", "standard_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("provider_npi").alias("provider_count"),
            F.max("ingest_date").alias("last_seen"),
        )
    )


def find_unlisted_values(
    silver: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return silver values missing from the reference data. `lookups` maps a column to a single-column table.

    Claims are aggregated by value before the join, so frequent values do not skew it.
    """
    join_keys = ["column_name", "missing_value"]
    observed_values = (
        silver.unpivot(["billed_amount", "service_date"], list(lookups), *join_keys)
        .where(F.col("missing_value").isNotNull())
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("billed_amount").alias("total_billed"),
            F.min("service_date").alias("first_service_date"),
        )
    )
    reference_values = reduce(
        DataFrame.union,
        (df.select(F.lit(name), "*").toDF(*join_keys) for name, df in lookups.items()),
    )
    return observed_values.join(reference_values, join_keys, "left_anti")
