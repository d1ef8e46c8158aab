"""Write the gold tables, refresh them incrementally by month, and expose them as SQL views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.measures import sum_or_zero
from claimflow.gold import aggregates
from claimflow.quality.privacy import require_anonymous
from claimflow.session import run_concurrently
from claimflow.storage.partitioned import Change
from claimflow.storage.tables import (
    is_complete,
    read_table,
    replace_partitions,
    write_table,
)


@dataclass(frozen=True)
class GoldTable:
    """A stored aggregate. If partitioned by month, `partition_of` maps silver's year and month to its partition.

    `clustered` indicates that `build` returns rows already clustered by partition.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    claims_column: str
    patients_column: str
    billed_column: str
    partition_by: tuple[str, ...] = ()
    partition_of: Callable[[int, int], tuple] | None = None
    clustered: bool = False

    def path(self, gold_path: str) -> str:
        return f"{gold_path.rstrip('/')}/{self.name}"

    def read(self, spark: SparkSession, gold_path: str) -> DataFrame:
        return read_table(spark, self.path(gold_path))

    def rebuild(self, silver: DataFrame, gold_path: str) -> None:
        """Overwrite the table's data and schema."""
        gold_df = self.build(silver)
        require_anonymous({self.name: gold_df})
        write_table(gold_df, self.path(gold_path), self.partition_by, self.clustered)

    def refresh(self, change: Change, gold_path: str) -> None:
        """Refresh after a merge into silver, overwriting only the affected months if partitioned by month.

        Months are fully recomputed because a replaced claim cannot be subtracted from a distinct count.
        """
        path = self.path(gold_path)
        is_stored = is_complete(change.table.sparkSession, path)
        if is_stored and not change.touched:
            return
        if is_stored and self.partition_of:
            emptied_partitions = [self.partition_of(*month) for month in change.emptied]
            replace_partitions(
                self.build(change.rows),
                path,
                self.partition_by,
                emptied_partitions,
                self.clustered,
            )
        else:
            self.rebuild(change.table, gold_path)


CLAIMS_SUMMARY = GoldTable(
    "claims_summary",
    aggregates.clustered_claims_summary,
    key=("service_month", *aggregates.SUMMARY_DIMENSIONS),
    claims_column="claim_count",
    patients_column="unique_patients",
    billed_column="total_billed",
    partition_by=("service_month",),
    partition_of=lambda year, month: (dt.date(year, month, 1),),
    clustered=True,
)
PROVIDER_SCORECARD = GoldTable(
    "provider_scorecard",
    partial(aggregates.provider_scorecard, stored=True),
    key=("provider_name", "provider_npi"),
    claims_column="total_claims",
    patients_column="total_patients",
    billed_column="total_billed",
)
DIAGNOSIS_TRENDS = GoldTable(
    "diagnosis_trends",
    partial(aggregates.diagnosis_trends, stored=True),
    key=("year", "month", "diagnosis_code", "diagnosis_description"),
    claims_column="claim_count",
    patients_column="patient_count",
    billed_column="total_cost",
    partition_by=("year", "month"),
    partition_of=lambda year, month: (year, month),
)
GOLD_TABLES = (CLAIMS_SUMMARY, PROVIDER_SCORECARD, DIAGNOSIS_TRENDS)


def rebuild_gold(
    silver: DataFrame, gold_path: str, tables: Sequence[GoldTable] = GOLD_TABLES
) -> None:
    """Fully rebuild each gold table in its own directory under `gold_path`. `silver` is read once per table."""
    run_concurrently(
        silver.sparkSession,
        [partial(table.rebuild, silver, gold_path) for table in tables],
    )


def refresh_gold(
    change: Change, gold_path: str, tables: Sequence[GoldTable] = GOLD_TABLES
) -> None:
    """Refresh the gold tables after a merge into silver."""
    run_concurrently(
        change.table.sparkSession,
        [partial(table.refresh, change, gold_path) for table in tables],
    )


def compute_gold_totals(spark: SparkSession, gold_path: str) -> DataFrame:
    """Compute row, claim and billed totals per stored table. Claim and billed totals must all reconcile with silver."""
    totals = (
        table.read(spark, gold_path).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_or_zero(table.claims_column).alias("claim_count"),
            sum_or_zero(table.billed_column).alias("total_billed"),
        )
        for table in GOLD_TABLES
    )
    return reduce(DataFrame.unionByName, totals)


def query_gold(spark: SparkSession, gold_path: str, sql: str) -> DataFrame:
    """Register each stored gold table as a temp view under its name, then run `sql`."""
    for table in GOLD_TABLES:
        table.read(spark, gold_path).createOrReplaceTempView(table.name)
    return spark.sql(sql)
