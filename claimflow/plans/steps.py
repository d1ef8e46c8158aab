"""Shared steps after bronze ingestion: validation, quarantine, merge, quality gate and gold refresh.

Each step is idempotent, and files are marked as loaded only at the very end. An interrupted run is
therefore completed by the next one, regardless of that run's input files.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimflow.bronze.landing import FILE_KEY, ledger_path
from claimflow.gold.backlog import RefreshBacklog
from claimflow.gold.publish import rebuild_gold
from claimflow.plans.lake import Lake
from claimflow.quality.checks import QualityError
from claimflow.quality.gold_suite import check_gold
from claimflow.quality.report import (
    GOLD_THRESHOLD,
    failed_rules,
    passes_gate,
    publish_results,
    compute_pass_percentage,
)
from claimflow.quality.suites import DEFAULT_LIMITS, Limits, run_suite
from claimflow.session import run_concurrently
from claimflow.silver.claims import new_field_columns, silver_claims
from claimflow.silver.load import (
    MergeMode,
    quarantine_rejects,
    merge_batch,
    silver_table,
)
from claimflow.storage.folders import Location
from claimflow.storage.tables import read_table, replace_partitions, table_exists

log = logging.getLogger(__name__)

RUN_COLUMN = "load_run"


@dataclass(frozen=True)
class Policy:
    """Quality settings for a run, and the `new_fields` to add to silver, each typed as `text` or `number`.

    The gold refresh is skipped if less than `threshold` percent of the silver rules pass. Row count limits apply
    to the batch unless `limits_whole_table` is set, in which case a table that outgrows them fails that rule
    on every later run.
    """

    threshold: float = GOLD_THRESHOLD
    limits: Limits = DEFAULT_LIMITS
    new_fields: Mapping[str, str] = field(default_factory=dict)
    limits_whole_table: bool = False


DEFAULT_POLICY = Policy()


@dataclass(frozen=True)
class LoadResult:
    """Row counts and quality scores of the bronze batch and the merged silver table, and whether gold was loaded."""

    batch_rows: int
    bronze_score: float
    silver_rows: int
    silver_score: float
    gold_loaded: bool


def load_batch(
    bronze: DataFrame,
    lake: Lake,
    report_path: str,
    policy: Policy,
    mode: MergeMode,
    stamp: int | None = None,
) -> LoadResult:
    """Merge a bronze batch into silver regardless of its scores, then refresh gold if the quality gate passes.

    Each layer's rule results are published under `report_path`. If given, `stamp` is the run number stored in
    `load_run` on the merged rows.
    """
    spark = bronze.sparkSession
    backlog = RefreshBacklog(spark, lake.gold)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in policy.new_fields
        if name not in bronze.columns
    }
    batch = silver_claims(
        bronze.withColumns(missing_columns), added=new_field_columns(policy.new_fields)
    )
    if stamp is not None:
        batch = batch.withColumn(RUN_COLUMN, F.lit(stamp))
    steps = [
        lambda: merge_batch(batch, lake.silver, mode, backlog.add),
        lambda: run_suite(bronze, "bronze", policy.limits).collect(),
        lambda: quarantine_rejects(bronze, lake.rejected_claims),
    ]
    profile, bronze_results, _ = run_concurrently(spark, steps)

    silver = read_table(spark, lake.silver)
    limits = (
        policy.limits
        if policy.limits_whole_table
        else replace(policy.limits, batch_rows=profile.rows)
    )
    silver_results = run_suite(silver, "silver", limits).collect()
    gate_passed = passes_gate(silver_results, policy.threshold)
    gold_results: list[Row] = []
    try:
        if gate_passed:
            gold_results = _load_gold(silver, lake, backlog)
    finally:
        publish_results(
            spark, bronze_results + silver_results + gold_results, report_path
        )
    if failures := failed_rules(gold_results):
        raise QualityError(f"gold does not match silver: {failures}")
    return LoadResult(
        bronze_results[0].row_count,
        compute_pass_percentage(bronze_results),
        silver_results[0].row_count,
        compute_pass_percentage(silver_results),
        gate_passed,
    )


def find_pending_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the keys of claim files, landed by any process, that no completed run has merged."""
    landed_files = read_table(spark, ledger_path(lake.bronze_claims)).select(FILE_KEY)
    if not table_exists(spark, lake.loaded_files):
        return landed_files
    return landed_files.join(
        read_table(spark, lake.loaded_files), FILE_KEY, "left_anti"
    )


def get_next_run_number(spark: SparkSession, lake: Lake) -> int:
    """Return the last completed run number plus one. An interrupted run's number is reused."""
    run_partitions = (
        name
        for name in Location(spark, lake.loaded_files).names()
        if name.startswith(f"{RUN_COLUMN}=")
    )
    return 1 + max((int(name.partition("=")[2]) for name in run_partitions), default=0)


def finish_run(files: DataFrame, lake: Lake, run_number: int) -> None:
    """Mark `files` as loaded atomically, in one partition. A partial write would split the batch on retry."""
    loaded_files = files.select(*FILE_KEY, F.lit(run_number).alias(RUN_COLUMN))
    replace_partitions(loaded_files, lake.loaded_files, [RUN_COLUMN], clustered=True)
    Location(
        files.sparkSession, f"{lake.loaded_files}/{RUN_COLUMN}={run_number}/_finished"
    ).write_text("")


def write_run_summary(
    spark: SparkSession, figures: Mapping[str, object], path: str
) -> DataFrame:
    """Write `figures` (literals or Columns) as one row, partitioned by the first entry, and return the stored row."""
    partition_column, partition_value = next(iter(figures.items()))
    summary = spark.range(1, numPartitions=1).select(
        *(F.lit(metric).alias(name) for name, metric in figures.items())
    )
    replace_partitions(summary, path, [partition_column], clustered=True)
    return read_table(spark, path).where(F.col(partition_column) == partition_value)


def _load_gold(silver: DataFrame, lake: Lake, backlog: RefreshBacklog) -> list[Row]:
    """Refresh gold and return its rule results. Rebuild it if rules fail, e.g. after an out-of-band silver change."""
    backlog.work_off(silver_table(silver.sparkSession, lake.silver))
    results = check_gold(silver, lake.gold).collect()
    if failures := failed_rules(results):
        log.warning("rebuilding gold, which failed after its refresh: %s", failures)
        rebuild_gold(silver, lake.gold)
        results = check_gold(silver, lake.gold).collect()
    return results
