"""Daily pipeline: find files, ingest to bronze, merge into silver, check data quality, refresh gold and report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.bronze.landing import (
    build_claim_feed,
    read_claims_for_dates,
    land_files,
    collect_run_dates,
)
from claimflow.bronze.sizes import count_bronze_rows, invalidate_row_counts
from claimflow.gold.publish import CLAIMS_SUMMARY, DIAGNOSIS_TRENDS, PROVIDER_SCORECARD
from claimflow.plans.lake import Lake
from claimflow.plans.steps import (
    DEFAULT_POLICY,
    Policy,
    finish_run,
    load_batch,
    get_next_run_number,
    write_run_summary,
    find_pending_files,
)
from claimflow.session import run_concurrently
from claimflow.silver.load import MergeMode
from claimflow.sources.files import files_for_run_date
from claimflow.storage.tables import is_complete, read_table

_GOLD_ROW_COUNT_TABLES = {
    "summary_rows": CLAIMS_SUMMARY,
    "scorecard_rows": PROVIDER_SCORECARD,
    "trend_rows": DIAGNOSIS_TRENDS,
}


def run_daily_load(
    files: DataFrame, lake: Lake, run_date: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load the claim files for `run_date` through all layers and return the persisted one-row summary.

    Dates that were ingested but never merged are backfilled, so silver always reflects all of bronze. If the
    silver data quality score is too low, gold is not refreshed and the summary records this. Reruns produce
    the same summary row.
    """
    spark = files.sparkSession
    daily_files = files_for_run_date(files, run_date)
    land_files(
        daily_files, build_claim_feed(list(policy.new_fields)), lake.bronze_claims
    )

    pending_files = find_pending_files(spark, lake)
    pending_dates = collect_run_dates(pending_files)
    invalidate_row_counts(spark, lake.bronze_claims, pending_dates)
    if is_complete(spark, lake.silver):
        batch = read_claims_for_dates(
            spark, lake.bronze_claims, sorted({run_date, *pending_dates})
        )
    else:
        batch = read_table(spark, lake.bronze_claims)
    steps = [
        lambda: load_batch(
            batch, lake, lake.quality_report(run_date), policy, MergeMode.LATEST
        ),
        lambda: count_bronze_rows(spark, lake.bronze_claims),
        lambda: batch.where(F.col("ingest_date") == run_date)
        .join(daily_files, "file_id", "left_semi")
        .count(),
    ]
    load_result, bronze_rows, landed_rows = run_concurrently(spark, steps)

    gold_row_counts = {
        name: (
            _row_count_scalar(table.read(spark, lake.gold))
            if load_result.gold_loaded
            else _long_literal(None)
        )
        for name, table in _GOLD_ROW_COUNT_TABLES.items()
    }
    metrics = {
        "run_date": run_date,
        "file_count": _row_count_scalar(daily_files),
        "landed_rows": _long_literal(landed_rows),
        "bronze_rows": _long_literal(bronze_rows),
        "silver_rows": _long_literal(load_result.silver_rows),
        "dq_score": load_result.silver_score,
        "gold_loaded": load_result.gold_loaded,
    }
    summary = write_run_summary(spark, metrics | gold_row_counts, lake.daily_summaries)
    if pending_dates:
        finish_run(pending_files, lake, get_next_run_number(spark, lake))
    return summary


def _row_count_scalar(rows: DataFrame) -> Column:
    return rows.agg(F.count("*")).scalar()


def _long_literal(value: int | None) -> Column:
    return F.lit(value).cast("long")
