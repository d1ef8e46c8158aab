"""Silver jobs that run on a data directory. Jobs that persist a table write it to scratch space and read it back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimflow.functions.parsing import COMPACT_DATE
from claimflow.silver import history
from claimflow.silver.claims import (
    NEW_FIELDS,
    deduplicate_claims_by_key,
    new_field_columns,
    rejected_rows,
    silver_claims,
)
from claimflow.silver.load import MergeMode, merge_actions, merge_batch
from claimflow.silver.repair import recovered_versions
from claimflow.sources.bundles import bundles_to_bronze
from claimflow.sources.dataset import read_feed, read_input
from claimflow.storage.scratch import materialize, scratch_path
from claimflow.storage.tables import read_table, overwrite_table
from claimflow.views import new_bronze_rows, store_silver

HALF_YEAR_CLOSE = dt.date(2025, 7, 1)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table: each claim's latest valid version, typed, masked, validated and partitioned by month."""
    return read_table(spark, store_silver(spark, data_dir))


def bronze_to_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the claim files into silver, always replacing matched rows, and return the table."""
    path = store_silver(spark, data_dir)
    merge_batch(silver_claims(new_bronze_rows(spark, data_dir)), path)
    return read_table(spark, path)


def silver_merge_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into silver, replacing only older versions, and return the table with each claim's merge action."""
    path = store_silver(spark, data_dir)
    batch_df = materialize(silver_claims(new_bronze_rows(spark, data_dir)))
    actions_df = materialize(merge_actions(read_table(spark, path), batch_df))
    merge_batch(batch_df, path, MergeMode.IF_NEWER)
    return (
        read_table(spark, path)
        .join(actions_df, "claim_id", "left")
        .fillna({"merge_action": "untouched"})
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after merging a batch with two new columns, which are null for older rows."""
    path = store_silver(spark, data_dir)
    extra_columns = new_field_columns(NEW_FIELDS)
    merge_batch(
        silver_claims(
            new_bronze_rows(spark, data_dir, *extra_columns), added=extra_columns
        ),
        path,
    )
    return read_table(spark, path)


def bronze_to_silver_key_dedup(
    spark: SparkSession, data_dir: str, date_layout: str = COMPACT_DATE
) -> DataFrame:
    """Build the lightweight silver table, deduplicated by claim, patient and service date."""
    claims_df = deduplicate_claims_by_key(
        read_input(spark, data_dir, "raw_claims"), date_layout
    )
    return overwrite_table(claims_df, scratch_path(spark, "silver_by_key"))


def bundle_claims_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver table from the active claims in the FHIR bundles, loaded with pending status."""
    path = scratch_path(spark, "silver")
    merge_batch(
        silver_claims(bundles_to_bronze(read_feed(spark, data_dir, "fhir_bundles"))),
        path,
    )
    return read_table(spark, path)


def rejected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of bronze rows that fail silver validation."""
    return overwrite_table(
        rejected_rows(read_input(spark, data_dir, "raw_claims")),
        scratch_path(spark, "rejected_claims"),
    )


def recovered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows recovered by repairing unambiguous formatting errors in rejected rows."""
    return recovered_versions(read_input(spark, data_dir, "raw_claims"))


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's version history, with the validity interval of each version."""
    return history.claim_versions(read_input(spark, data_dir, "raw_claims"))


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim status transitions, such as overturned denials, and their durations."""
    return history.status_transitions(read_input(spark, data_dir, "raw_claims"))


def daily_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts, updates, partition moves and stale overwrites caused by each daily batch."""
    return history.daily_merge_effects(read_input(spark, data_dir, "raw_claims"))


def late_arrival_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each service month over time as its claims arrived."""
    return history.arrival_triangle(read_input(spark, data_dir, "raw_claims"))


def monthly_restatement(
    spark: SparkSession, data_dir: str, close_date: dt.date = HALF_YEAR_CLOSE
) -> DataFrame:
    """Reconcile each month's claims as reported at `close_date` with their current state."""
    return history.restated_months(
        read_input(spark, data_dir, "raw_claims"), close_date
    )
