"""Claim change history, derived from all claim versions in bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.measures import month_index, month_start, sum_or_zero
from claimflow.functions.parsing import SECONDS_PER_DAY
from claimflow.operators.dedup import window_by_keys
from claimflow.operators.timeline import Timeline
from claimflow.silver.claims import silver_claims, deduplicate_claims

TRACKED_COLUMNS = ("claim_status", "service_date", "billed_amount", "approved_amount")


def claim_versions(bronze: DataFrame) -> DataFrame:
    """Build SCD Type 2 claim history with no gaps or overlaps. A change in a tracked column starts a new version."""
    versions = (
        _state_changes(bronze)
        .with_running_count("version_no")
        .with_next("valid_to", F.col("ingested_at"))
    )
    return versions.rows.select(
        "claim_id",
        F.col("version_no").cast("int"),
        *TRACKED_COLUMNS,
        F.col("ingested_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def status_transitions(bronze: DataFrame) -> DataFrame:
    """Count status transitions between consecutive claim versions and measure the days between them."""
    versions = (
        _state_changes(bronze)
        .with_previous("before", F.struct("claim_status", "ingested_at"))
        .rows
    )
    elapsed_days = (
        F.unix_micros("ingested_at") - F.unix_micros("before.ingested_at")
    ) / (SECONDS_PER_DAY * 1e6)
    from_status_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        versions.where(F.col("before").isNotNull())
        .groupBy(
            F.col("before.claim_status").alias("from_status"),
            F.col("claim_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("claim_id").alias("claim_count"),
            F.avg(elapsed_days).alias("avg_days"),
            F.max(elapsed_days).alias("max_days"),
        )
        .withColumn("share_of_from", F.col("transitions") / from_status_total)
    )


def daily_merge_effects(bronze: DataFrame) -> DataFrame:
    """Compute metrics for upserting each daily batch into silver in order, assuming matches are always overwritten.

    Each row replaces the claim's row from its most recent earlier batch, so all merges are computed in one
    pass. The windows are small: at most one row per day for each claim, and one per day for the running total.
    """
    batch_rows = deduplicate_claims(
        bronze,
        ["claim_id", "ingest_date", "service_date", "ingested_at"],
        ["ingest_date"],
    )
    # Wrap the timestamp in a struct so that null compares as the earliest value.
    version = F.struct(
        month_index("service_date").alias("month"),
        F.struct("ingested_at").alias("time"),
    )
    merges = batch_rows.select(
        "ingest_date",
        version.alias("new"),
        F.lag(version)
        .over(window_by_keys(["claim_id"]).orderBy("ingest_date"))
        .alias("old"),
    )
    merge_metrics = merges.groupBy("ingest_date").agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count("old").alias("updated"),
        F.count_if(F.col("new.month") != F.col("old.month")).alias("moved"),
        F.count_if(F.col("new.time") < F.col("old.time")).alias("stale"),
    )
    daily_metrics = (
        bronze.select("ingest_date")
        .distinct()
        .join(merge_metrics, "ingest_date", "left")
        .fillna(0)
    )
    return daily_metrics.withColumn(
        "silver_rows", F.sum("inserted").over(Window.orderBy("ingest_date"))
    )


def arrival_triangle(bronze: DataFrame) -> DataFrame:
    """Build a claims lag triangle by service month and months to first arrival, with completion factors."""
    arrivals = bronze.groupBy(F.col("id").alias("claim_id")).agg(
        F.min("ingest_date").alias("arrival")
    )
    triangle = (
        silver_claims(bronze, ["claim_id", "service_date", "billed_amount"])
        .join(arrivals, "claim_id")
        .groupBy(
            month_start("service_date").alias("service_month"),
            (month_index("arrival") - month_index("service_date")).alias("lag_months"),
        )
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("billed_amount").alias("total_billed"),
        )
    )
    month_window = Window.partitionBy("service_month")
    cumulative_claims = F.sum("claim_count").over(month_window.orderBy("lag_months"))
    return triangle.withColumns(
        {
            "cumulative_claims": cumulative_claims,
            "completion": cumulative_claims / F.sum("claim_count").over(month_window),
        }
    )


def restated_months(bronze: DataFrame, close_date: dt.date) -> DataFrame:
    """Compare each service month's silver totals at the accounting close with its current totals.

    The close snapshot covers rows ingested before `close_date`. Reported claims, plus late arrivals and claims
    moved in from another month, minus those moved out, equal the current claims. `repriced_claims` stayed
    in the same month but have a different billed amount.
    """

    def build_snapshot(df: DataFrame, name: str) -> DataFrame:
        claim_state = F.struct(
            month_start("service_date").alias("month"), "billed_amount"
        )
        claims = silver_claims(df, ["claim_id", "service_date", "billed_amount"])
        return claims.select("claim_id", claim_state.alias(name))

    close_snapshot = build_snapshot(
        bronze.where(F.col("ingest_date") < close_date), "old"
    )
    was_in_month, is_in_month = (
        F.col(f"{name}.month").eqNullSafe(F.col("service_month"))
        for name in ("old", "new")
    )
    was_reported = F.col("old").isNotNull()
    old_billed = F.col("old.billed_amount")
    new_billed = F.col("new.billed_amount")
    return (
        build_snapshot(bronze, "new")
        .join(close_snapshot, "claim_id", "left")
        .withColumn(
            "service_month",
            F.explode(
                F.array_distinct(F.array_compact(F.array("old.month", "new.month")))
            ),
        )
        .groupBy("service_month")
        .agg(
            F.count_if(was_in_month).alias("reported_claims"),
            sum_or_zero(F.when(was_in_month, old_billed)).alias("reported_billed"),
            F.count_if(~was_reported).alias("late_claims"),
            F.count_if(was_reported & ~was_in_month).alias("moved_in"),
            F.count_if(~is_in_month).alias("moved_out"),
            F.count_if(was_in_month & is_in_month & (old_billed != new_billed)).alias(
                "repriced_claims"
            ),
            F.count_if(is_in_month).alias("current_claims"),
            sum_or_zero(F.when(is_in_month, new_billed)).alias("current_billed"),
        )
    )


def _state_changes(bronze: DataFrame) -> Timeline:
    """Return a timeline of the valid, timestamped rows that start a new claim version."""
    states = deduplicate_claims(
        bronze, ["claim_id", "ingested_at", *TRACKED_COLUMNS], per=["ingested_at"]
    )
    claim_ids = bronze.select(F.col("id").alias("claim_id")).dropna()
    state = F.struct(*TRACKED_COLUMNS)
    return (
        Timeline.of(
            states.dropna(subset="ingested_at"),
            ["claim_id"],
            ["ingested_at"],
            sized_by=claim_ids,
        )
        .with_previous("earlier_state", state)
        .where(~state.eqNullSafe(F.col("earlier_state")))
    )
