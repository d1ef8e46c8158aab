"""Cleaned views over a data directory, used as inputs to the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.clinical.encounters import parse_visit_events
from claimflow.clinical.labs import parse_lab_results
from claimflow.clinical.patients import get_latest_patients
from claimflow.gold.publish import rebuild_gold
from claimflow.operators.layout import fits_broadcast
from claimflow.silver.claims import SILVER_COLUMNS, silver_claims
from claimflow.silver.load import load_silver
from claimflow.sources.claim_json import parse_claim_files
from claimflow.sources.dataset import read_feed, read_input
from claimflow.storage.scratch import materialize, scratch_path
from claimflow.storage.tables import read_table

SILVER_PATH = "spark.claimflow.silverPath"


def read_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Lazily derive silver claims from the bronze claims in `data_dir`. Pass only the needed `columns` to reduce cost.

    If `spark.claimflow.silverPath` is set, read the stored silver table at that path instead, so that
    multiple reports can share a single load.
    """
    if silver_path := spark.conf.get(SILVER_PATH, None):
        return read_table(spark, silver_path).select(*(columns or SILVER_COLUMNS))
    return silver_claims(
        read_input(spark, data_dir, "raw_claims"), columns or SILVER_COLUMNS
    )


def reusable_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Like `read_silver`, but materialize large results so that multi-pass jobs clean bronze only once."""
    silver_df = read_silver(spark, data_dir, *columns)
    return (
        silver_df
        if spark.conf.get(SILVER_PATH, None) or fits_broadcast(silver_df)
        else materialize(silver_df)
    )


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily derive the latest record per patient from the FHIR exports in `data_dir`."""
    return get_latest_patients(read_input(spark, data_dir, "fhir_patients"))


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily parse visit events from the HL7 messages in `data_dir`."""
    return parse_visit_events(read_feed(spark, data_dir, "hl7_messages"))


def read_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily parse lab results from the CSV files in `data_dir`."""
    return parse_lab_results(read_feed(spark, data_dir, "lab_files"))


def new_bronze_rows(
    spark: SparkSession, data_dir: str, *extra_fields: str
) -> DataFrame:
    """Parse the claim files in `data_dir`, which have not yet been ingested into bronze."""
    return parse_claim_files(read_feed(spark, data_dir, "claim_files"), extra_fields)


def store_silver(spark: SparkSession, data_dir: str) -> str:
    """Load the bronze claims in `data_dir` into a new silver table in scratch space and return its path."""
    path = scratch_path(spark, "silver")
    load_silver(read_input(spark, data_dir, "raw_claims"), path)
    return path


def store_gold(spark: SparkSession, silver_path: str) -> str:
    """Build gold tables in scratch space from a stored silver table and return their base path."""
    path = scratch_path(spark, "gold")
    rebuild_gold(read_table(spark, silver_path), path)
    return path
