"""Streams that update bronze, silver and gold by running the batch jobs per micro-batch. State lives in the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.bronze.landing import CLAIM_FEED, Feed, land_files
from claimflow.gold.backlog import RefreshBacklog
from claimflow.gold.publish import DIAGNOSIS_TRENDS
from claimflow.quality.report import passes_gate
from claimflow.quality.suites import Limits, run_suite
from claimflow.session import run_concurrently
from claimflow.silver.claims import silver_claims
from claimflow.silver.load import (
    MergeMode,
    quarantine_rejects,
    merge_batch,
    silver_table,
)
from claimflow.storage.partitioned import Change, OnChange
from claimflow.storage.tables import quarantine_path
from claimflow.streaming.runner import Progress

# Disable row count checks: micro-batch size depends on the trigger and does not reflect the feed's health.
_NO_VOLUME_LIMITS = Limits(min_rows=0, max_rows=None)


def land_stream(
    files: DataFrame, bronze_path: str, config: Progress, feed: Feed = CLAIM_FEED
) -> StreamingQuery:
    """Ingest files into bronze as they arrive, each exactly once."""
    return config.for_each_batch(
        files, lambda batch: land_files(batch, feed, bronze_path)
    )


def upsert_stream(
    bronze: DataFrame,
    silver_path: str,
    config: Progress,
    on_change: OnChange | None = None,
) -> StreamingQuery:
    """Upsert bronze rows into silver and quarantine rejects. Matches a full load even with late or duplicate rows."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_with_id = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        writes = [
            lambda: merge_batch(
                silver_claims(batch), silver_path, MergeMode.LATEST, on_change
            ),
            lambda: quarantine_rejects(batch_with_id, quarantine_path(silver_path)),
        ]
        run_concurrently(batch.sparkSession, writes)

    return config.for_each_numbered_batch(bronze, process_batch)


def trends_stream(
    bronze: DataFrame,
    silver_path: str,
    gold_path: str,
    config: Progress,
    threshold: float | None = None,
) -> StreamingQuery:
    """Upsert into silver, and recompute the diagnosis trends for the months affected by each micro-batch.

    If `threshold` is set, the refresh is deferred while the pass rate of the silver quality rules is below that
    percentage. The first batch after which the quality gate passes refreshes all months in the backlog.
    """

    def refresh_trends(change: Change) -> None:
        spark = change.table.sparkSession
        backlog = RefreshBacklog(spark, gold_path, only=DIAGNOSIS_TRENDS)
        backlog.add(change)
        if threshold is None or passes_gate(
            run_suite(change.table, "silver", _NO_VOLUME_LIMITS).collect(), threshold
        ):
            backlog.work_off(silver_table(spark, silver_path))

    return upsert_stream(bronze, silver_path, config, refresh_trends)
