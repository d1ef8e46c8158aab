"""Entry points that run the pipelines on a data directory, writing to a temporary lake."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.gold.backlog import RefreshBacklog
from claimflow.plans.daily import run_daily_load
from claimflow.plans.incremental import run_catchup, run_incremental_load
from claimflow.plans.lake import Lake
from claimflow.plans.steps import RUN_COLUMN, Policy
from claimflow.quality.report import GOLD_THRESHOLD
from claimflow.quality.suites import DEFAULT_LIMITS, Limits
from claimflow.session import run_concurrently
from claimflow.silver.claims import NEW_FIELDS
from claimflow.silver.load import SILVER_PARTITIONS, load_silver, silver_table
from claimflow.sources.dataset import read_feed, read_input
from claimflow.storage.catalog import scratch_database
from claimflow.storage.scratch import scratch_path
from claimflow.storage.tables import read_table, write_table

SECOND_DELIVERY = dt.date(2026, 2, 1)
CATCHUP_DATES = (dt.date(2026, 1, 1), dt.date(2026, 1, 3), None)


def daily_claims_run(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date | None = None,
    threshold: float = GOLD_THRESHOLD,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Seed the lake with the bronze claims in `data_dir`, run one daily load and return its summary.

    `run_date` defaults to the earliest date with files. Row count limits apply to the whole silver table.
    """
    lake = Lake(scratch_path(spark, "lake"))
    bronze = read_input(spark, data_dir, "raw_claims")
    files = read_feed(spark, data_dir, "claim_files")
    run_concurrently(
        spark,
        [
            lambda: write_table(bronze, lake.bronze_claims, ["ingest_date"]),
            lambda: load_silver(bronze, lake.silver),
        ],
    )
    policy = Policy(threshold, limits, limits_whole_table=True)
    return run_daily_load(
        files, lake, run_date or files.agg(F.min("run_date")).first()[0], policy
    )


def gated_catchup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver and gold, run three catch-up loads with two new claim fields, and return their summaries."""
    lake = Lake(scratch_path(spark, "lake"))
    files = read_feed(spark, data_dir, "claim_files")
    load_silver(read_input(spark, data_dir, "raw_claims"), lake.silver)
    RefreshBacklog(spark, lake.gold).work_off(silver_table(spark, lake.silver))
    summaries = (
        run_catchup(files, lake, end_date, Policy(new_fields=NEW_FIELDS))
        for end_date in CATCHUP_DATES
    )
    return reduce(DataFrame.unionByName, summaries)


def incremental_load(
    spark: SparkSession, data_dir: str, cutoff_date: dt.date = SECOND_DELIVERY
) -> DataFrame:
    """Run three incremental loads and return monthly silver totals, with counts of claims last written by runs 1 and 2.

    The first run receives the files dated before `cutoff_date`, the second all files, and the third no new files.
    Gold is refreshed regardless of quality scores.
    """
    lake = Lake(scratch_path(spark, "lake"))
    load_silver(read_input(spark, data_dir, "raw_claims"), lake.silver)
    claims = read_feed(spark, data_dir, "claim_files")
    messages = read_feed(spark, data_dir, "hl7_messages")
    before_cutoff = F.col("run_date") < cutoff_date
    ungated_policy = Policy(threshold=0)
    with scratch_database(spark) as database:
        first_run = run_incremental_load(
            claims.where(before_cutoff),
            messages.where(before_cutoff),
            lake,
            database,
            ungated_policy,
        )
        second_run = run_incremental_load(
            claims, messages, lake, database, ungated_policy
        )
        run_incremental_load(claims, messages, lake, database, ungated_policy)

    def count_written_by(run_number: int | None) -> Column:
        return F.count_if(
            F.col(RUN_COLUMN) == run_number if run_number else F.lit(False)
        )

    return (
        read_table(spark, lake.silver)
        .groupBy(*SILVER_PARTITIONS)
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("billed_amount").alias("total_billed"),
            F.sum("is_denied").alias("denied_count"),
            count_written_by(first_run).alias("from_first_run"),
            count_written_by(second_run).alias("from_second_run"),
        )
    )
