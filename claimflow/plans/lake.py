"""Storage layout of the data lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from claimflow.gold.publish import GOLD_TABLES
from claimflow.silver.load import SILVER_PARTITIONS
from claimflow.storage.catalog import create_database, register_table
from claimflow.storage.tables import quarantine_path, table_exists


class Lake:
    """Paths to the medallion layers and run metadata under a single root directory."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze_claims = f"{self.root}/bronze/claims"
        self.bronze_hl7 = f"{self.root}/bronze/hl7_segments"
        self.silver = f"{self.root}/silver/claims"
        self.rejected_claims = quarantine_path(self.silver)
        self.clinical = f"{self.root}/silver/clinical"
        self.gold = f"{self.root}/gold"
        self.claim_drift = f"{self.root}/quality/claim_drift"
        self.daily_summaries = f"{self.root}/runs/daily"
        self.catchup_summaries = f"{self.root}/runs/catchup"
        self.loaded_files = f"{self.root}/runs/loaded_files"

    def quality_report(self, run_id: dt.date | int) -> str:
        """Return the quality report path, keyed by date for daily runs and by run number otherwise."""
        return f"{self.root}/quality/reports/{run_id}"

    def register(self, spark: SparkSession, database: str) -> None:
        """Register `silver_claims` and the gold tables, with their current partitions, in `database`."""
        create_database(spark, database, f"{self.root}/database")
        register_table(
            spark, f"{database}.silver_claims", self.silver, SILVER_PARTITIONS
        )
        for table in GOLD_TABLES:
            if table_exists(spark, table.path(self.gold)):
                register_table(
                    spark,
                    f"{database}.{table.name}",
                    table.path(self.gold),
                    table.partition_by,
                )
