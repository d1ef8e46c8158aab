"""Streams with unbounded state, kept in tables partitioned by month instead of in a state store.

Each micro-batch is deduplicated within each task before any shuffle, and then reads only the relevant
months. Rows are tagged with the ID of the batch that added them, so a retry flags the same rows as new.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.functions.measures import month_index
from claimflow.functions.parsing import utc_date
from claimflow.storage.scratch import materialized
from claimflow.storage.tables import append_rows, read_partitions
from claimflow.streaming import monitors
from claimflow.streaming.runner import Progress, publish_batch

_MIN_DAYS_IN_MONTH = 28


def count_admissions(
    hl7_files: DataFrame, path: str, config: Progress
) -> StreamingQuery:
    """Publish the `monitors.admission_counts` that each micro-batch changes, however late its messages arrive."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            _distinct_with_month(batch, utc_date("event_time"))
        ) as events:
            state = _update_state_table(
                events,
                f"{config.checkpoint}/seen_events",
                batch_id,
                _collect_months(events),
            )
        counts = monitors.daily_counts(state, F.bool_or("is_new").alias("has_changed"))
        publish_batch(
            counts.where("has_changed").drop("has_changed"),
            path,
            batch_id,
            monitors.FACILITY_DAY_KEYS,
        )

    return config.for_each_numbered_batch(
        monitors.counted_events(hl7_files).drop("run_date"), process_batch
    )


def confirm_claims(
    bronze: DataFrame,
    hl7_files: DataFrame,
    path: str,
    config: Progress,
    days: int = monitors.MATCH_DAYS,
) -> StreamingQuery:
    """Append each `monitors.confirmed_claims` match to `path` once, as soon as both sides of the join have arrived."""
    claims = monitors.matchable_claims(bronze)
    admissions = monitors.matchable_admissions(hl7_files)
    combined = claims.drop("ingest_date").unionByName(
        admissions.drop("run_date"), allowMissingColumns=True
    )
    max_month_offset = days // _MIN_DAYS_IN_MONTH + 1

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            _distinct_with_month(
                batch, F.coalesce("service_date", utc_date("admitted_at"))
            )
        ) as rows:
            months = {
                month + offset
                for month in _collect_months(rows)
                for offset in range(-max_month_offset, max_month_offset + 1)
            }
            state = _update_state_table(
                rows, f"{config.checkpoint}/seen", batch_id, months
            )
        claim_state = state.dropna(subset="claim_id").drop("admitted_at", "month")
        claim_state = claim_state.withColumnRenamed("is_new", "is_new_claim")
        admission_state = state.dropna(subset="admitted_at").drop(
            "claim_id", "service_date", "month"
        )
        matches = monitors.matches(claim_state, admission_state, days).where(
            "is_new_claim OR is_new"
        )
        publish_batch(matches.select(*monitors.MATCH_COLUMNS), path, batch_id)

    return config.for_each_numbered_batch(combined, process_batch)


def _distinct_with_month(batch: DataFrame, day: Column) -> DataFrame:
    return batch.distinct().withColumn("month", month_index(day))


def _collect_months(rows: DataFrame) -> list[int]:
    return [row.month for row in rows.select("month").distinct().collect()]


def _update_state_table(
    rows: DataFrame, path: str, batch_id: int, months: Collection[int]
) -> DataFrame:
    """Append new `rows` to the state table. Return the state for `months`, with this batch's rows flagged `is_new`."""

    def read_state() -> DataFrame:
        existing = read_partitions(rows.sparkSession, path, "month", sorted(months))
        return (
            rows.withColumn("batch_id", F.lit(batch_id)).limit(0)
            if existing is None
            else existing
        )

    new_rows = rows.subtract(read_state().select(rows.columns))
    append_rows(
        new_rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["month"]
    )
    return (
        read_state()
        .withColumn("is_new", F.col("batch_id") == batch_id)
        .drop("batch_id")
    )
