"""Load cleaned claims into the silver table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.measures import month_partition_key
from claimflow.functions.parsing import ISO_DATE
from claimflow.operators.layout import is_small
from claimflow.quality.checks import BatchProfile, check_batch
from claimflow.session import run_concurrently
from claimflow.silver.claims import dedup_order, rejected_rows, silver_claims
from claimflow.storage.keyed import KeyedTable
from claimflow.storage.partitioned import OnChange
from claimflow.storage.scratch import materialized
from claimflow.storage.tables import append_new_rows

log = logging.getLogger(__name__)

SILVER_PARTITIONS = ("service_year", "service_month")
REJECTS_PARTITION = "ingest_month"


class MergeMode(StrEnum):
    """Conflict resolution strategy for an incoming claim that already exists in the table."""

    REPLACE = "merge"
    """Always replace the existing row, even if the incoming row is older."""
    IF_NEWER = "if-newer"
    """Replace the existing row only if the incoming row was ingested strictly later."""
    LATEST = "latest"
    """Apply the in-batch deduplication order, so the result is independent of batch order and boundaries."""

    def order(self, columns: list[str]) -> list[Column]:
        if self is MergeMode.LATEST:
            return dedup_order(columns)
        return [F.desc("ingested_at")] if self is MergeMode.IF_NEWER else []


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load: input row count, output claim count and denial rate."""

    bronze_rows: int
    silver_rows: int
    denial_rate_pct: float | None


def silver_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["claim_id"], SILVER_PARTITIONS)


def load_silver(
    bronze_df: DataFrame,
    path: str,
    mode: MergeMode = MergeMode.REPLACE,
    date_layout: str = ISO_DATE,
    extra_columns: Mapping[str, Column] | None = None,
) -> LoadReport:
    """Clean bronze rows and upsert them into the silver table at `path`, creating it if needed."""
    batch_df = silver_claims(bronze_df, date_layout=date_layout, added=extra_columns)
    bronze_count, profile = run_concurrently(
        bronze_df.sparkSession,
        [bronze_df.count, lambda: merge_batch(batch_df, path, mode)],
    )
    report = LoadReport(bronze_count, profile.rows, profile.denial_rate_pct)
    log.info("loaded silver at %s: %s", path, report)
    return report


def merge_batch(
    batch_df: DataFrame,
    path: str,
    mode: MergeMode = MergeMode.REPLACE,
    on_change: OnChange | None = None,
) -> BatchProfile:
    """Validate cleaned claims and upsert them into the silver table, adding any new columns to its schema.

    The batch is computed once. `on_change` is called with the affected months so downstream data can be refreshed.
    """
    table = silver_table(batch_df.sparkSession, path)
    if not table.exists():
        # There are few month partitions, so each task of a large load has enough rows per month to write its own file.
        return table.create(
            batch_df, check_batch, on_change, clustered=not is_small(batch_df)
        )
    with materialized(batch_df) as materialized_df:
        profile = check_batch(materialized_df)
        table.merge(materialized_df, mode.order(batch_df.columns), on_change=on_change)
    return profile


def quarantine_rejects(
    bronze_df: DataFrame, path: str, date_layout: str = ISO_DATE
) -> None:
    """Append rejected rows to the persistent quarantine table at `path`. Replaying a batch adds no rows.

    Identical rows from different files or streaming micro-batches are distinguished by `file_id` and `batch_id`.
    """
    rejected_df = rejected_rows(
        bronze_df,
        date_layout,
        [name for name in ("file_id", "batch_id") if name in bronze_df.columns],
    )
    append_new_rows(
        rejected_df.withColumn(REJECTS_PARTITION, month_partition_key("ingest_date")),
        path,
        REJECTS_PARTITION,
    )


def merge_actions(stored: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Classify each claim in a batch as `inserted`, `updated` or `skipped` under `MergeMode.IF_NEWER`."""
    existing_df = stored.select(
        "claim_id",
        F.lit(True).alias("is_stored"),
        F.col("ingested_at").alias("stored_at"),
    )
    incoming_ts = F.col("ingested_at")
    stored_ts = F.col("stored_at")
    action = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(
            (incoming_ts > stored_ts) | (incoming_ts.isNotNull() & stored_ts.isNull()),
            "updated",
        )
        .otherwise("skipped")
    )
    return batch_df.join(existing_df, "claim_id", "left").select(
        "claim_id", action.alias("merge_action")
    )
