"""Bronze jobs that run on a data directory, write their tables to scratch storage and read the results back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.bronze.landing import BUNDLE_FEED, CLAIM_FEED, HL7_FEED, Feed, land_files
from claimflow.bronze.retention import get_retention_cutoff, purge_expired
from claimflow.functions.parsing import finite_number
from claimflow.schemas import CLAIM_AMOUNTS
from claimflow.sources.bundles import bundle_claim_items
from claimflow.sources.dataset import read_feed, read_input
from claimflow.sources.hl7_messages import mask_messages
from claimflow.storage.catalog import register_table, scratch_database
from claimflow.storage.scratch import scratch_folder, scratch_path
from claimflow.storage.tables import append_rows, read_table, overwrite_table

AS_OF = dt.date(2026, 1, 1)


def fhir_claims_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest claim files into bronze. Amounts are stored as strings but returned as numbers."""
    bronze_df = _ingest_and_read(spark, data_dir, "claim_files", CLAIM_FEED)
    return bronze_df.withColumns({name: finite_number(name) for name in CLAIM_AMOUNTS})


def fhir_bundle_claims_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the claims in FHIR bundles and ingest them into bronze."""
    return _ingest_and_read(spark, data_dir, "fhir_bundles", BUNDLE_FEED).drop(
        "run_date"
    )


def fhir_bundle_claim_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract claim line items from FHIR bundles."""
    return bundle_claim_items(read_feed(spark, data_dir, "fhir_bundles"))


def hl7_segments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest HL7 messages into bronze, one row per segment."""
    return _ingest_and_read(spark, data_dir, "hl7_messages", HL7_FEED)


def hl7_phi_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask names, birth dates, addresses and phone numbers in HL7 messages for use outside bronze."""
    return overwrite_table(
        mask_messages(read_feed(spark, data_dir, "hl7_messages")),
        scratch_path(spark, "masked_messages"),
    )


def bronze_retention(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return row counts per ingest date before and after purging expired partitions from a copy of bronze."""
    bronze_df = read_input(spark, data_dir, "raw_claims")
    scratch_dir = scratch_folder(spark, "bronze")
    append_rows(bronze_df, scratch_dir.path, ["ingest_date"])
    with scratch_database(spark) as database:
        register_table(
            spark, f"{database}.bronze_claims", scratch_dir.path, ["ingest_date"]
        )
        # This is a scratch copy, so it is safe to delete the expired partition directories too.
        for day in purge_expired(spark, f"{database}.bronze_claims", as_of):
            scratch_dir.remove(f"ingest_date={day}")
    after_df = (
        read_table(spark, scratch_dir.path)
        .groupBy("ingest_date")
        .agg(F.count("*").alias("rows_after"))
    )
    before_df = bronze_df.groupBy("ingest_date").agg(F.count("*").alias("rows_before"))
    action = F.when(
        F.col("ingest_date") < get_retention_cutoff(as_of), "purged"
    ).otherwise("kept")
    return (
        before_df.withColumn("action", action)
        .join(after_df, "ingest_date", "left")
        .fillna(0)
    )


def _ingest_and_read(
    spark: SparkSession, data_dir: str, name: str, feed: Feed
) -> DataFrame:
    path = scratch_path(spark, "bronze")
    land_files(read_feed(spark, data_dir, name), feed, path)
    return read_table(spark, path).drop("file_name")
