"""Incremental loads of unprocessed files, regardless of run date. Batch rows always overwrite existing rows."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.bronze.landing import (
    FILE_KEY,
    HL7_FEED,
    build_claim_feed,
    land_files,
    landed_rows,
    collect_run_dates,
)
from claimflow.bronze.sizes import invalidate_row_counts
from claimflow.functions.measures import sum_or_zero
from claimflow.gold.publish import CLAIMS_SUMMARY
from claimflow.plans.lake import Lake
from claimflow.plans.steps import (
    DEFAULT_POLICY,
    RUN_COLUMN,
    Policy,
    finish_run,
    load_batch,
    get_next_run_number,
    write_run_summary,
    find_pending_files,
)
from claimflow.quality.feeds import detect_claim_field_drift
from claimflow.session import run_concurrently
from claimflow.silver.load import MergeMode
from claimflow.storage.tables import read_table, replace_partitions, table_exists

log = logging.getLogger(__name__)


def run_incremental_load(
    claim_files: DataFrame,
    hl7_files: DataFrame,
    lake: Lake,
    database: str,
    policy: Policy = DEFAULT_POLICY,
) -> int | None:
    """Land new files, report schema drift and upsert their claims into silver.

    Refreshes gold if the quality gate passes, and registers silver and gold in the catalog.
    Returns the run number, which is stored in `load_run` on the silver rows written, or None if there are
    no new claim files.
    """
    steps = [
        lambda: _load_claims(claim_files, lake, database, policy),
        lambda: land_files(hl7_files, HL7_FEED, lake.bronze_hl7),
    ]
    return run_concurrently(claim_files.sparkSession, steps)[0]


def run_catchup(
    files: DataFrame,
    lake: Lake,
    end_date: dt.date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load pending claim files up to `end_date` as one batch and return the persisted one-row run summary.

    Quality checks run even without files, since zero volume should be reported. A failed quality gate does
    not block later runs: the next passing run applies all outstanding changes to gold.
    """
    spark = files.sparkSession
    pending_files, _, batch_df = _land_pending_batch(
        files.where(F.col("run_date") <= end_date) if end_date else files, lake, policy
    )
    run_number = get_next_run_number(spark, lake)
    result = load_batch(
        batch_df, lake, lake.quality_report(run_number), policy, MergeMode.REPLACE
    )

    has_new_field = F.coalesce(
        F.lit(None), *(F.col(name).cast("string") for name in policy.new_fields)
    ).isNotNull()
    gold_claims, gold_billed = 0, 0.0
    if table_exists(spark, CLAIMS_SUMMARY.path(lake.gold)):
        totals = CLAIMS_SUMMARY.read(spark, lake.gold).agg(
            sum_or_zero("claim_count"), sum_or_zero("total_billed")
        )
        gold_claims, gold_billed = totals.first()
    metrics = {
        "run_no": run_number,
        "landed_rows": F.lit(result.batch_rows).cast("long"),
        "bronze_score": result.bronze_score,
        "silver_score": result.silver_score,
        "gold_loaded": result.gold_loaded,
        "rejected_rows": read_table(spark, lake.rejected_claims)
        .agg(F.count("*"))
        .scalar(),
        "silver_rows": F.lit(result.silver_rows).cast("long"),
        "widened_rows": read_table(spark, lake.silver)
        .agg(F.count_if(has_new_field))
        .scalar(),
        "gold_claims": F.lit(gold_claims).cast("long"),
        "gold_billed": gold_billed,
    }
    summary = write_run_summary(spark, metrics, lake.catchup_summaries)
    finish_run(pending_files, lake, run_number)
    return summary


def _land_pending_batch(
    files: DataFrame, lake: Lake, policy: Policy
) -> tuple[DataFrame, list[dt.date], DataFrame]:
    """Land new files and return the keys, run dates and bronze rows of all files not yet merged."""
    spark = files.sparkSession
    land_files(files, build_claim_feed(list(policy.new_fields)), lake.bronze_claims)
    pending_files = find_pending_files(spark, lake)
    run_dates = collect_run_dates(pending_files)
    invalidate_row_counts(spark, lake.bronze_claims, run_dates)
    return (
        pending_files,
        run_dates,
        landed_rows(pending_files, lake.bronze_claims, run_dates),
    )


def _load_claims(
    files: DataFrame, lake: Lake, database: str, policy: Policy
) -> int | None:
    spark = files.sparkSession
    pending_files, run_dates, batch_df = _land_pending_batch(files, lake, policy)
    if not run_dates:
        log.info("no new claim files")
        return None
    run_number = get_next_run_number(spark, lake)
    new_files = files.where(
        F.col("run_date").between(run_dates[0], run_dates[-1])
    ).join(pending_files, FILE_KEY, "left_semi")
    drift_df = detect_claim_field_drift(new_files).withColumn(
        RUN_COLUMN, F.lit(run_number)
    )
    steps = [
        lambda: load_batch(
            batch_df,
            lake,
            lake.quality_report(run_number),
            policy,
            MergeMode.REPLACE,
            stamp=run_number,
        ),
        lambda: replace_partitions(drift_df, lake.claim_drift, [RUN_COLUMN]),
    ]
    result, _ = run_concurrently(spark, steps)
    lake.register(spark, database)
    finish_run(pending_files, lake, run_number)
    log.info(
        "run %d, of files from %s to %s: %s",
        run_number,
        run_dates[0],
        run_dates[-1],
        result,
    )
    return run_number
