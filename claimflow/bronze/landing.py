"""Exactly-once ingestion of source files into bronze.

Each bronze table has a quarantine table, which stores unreadable files in full, and a ledger, which records
each file's outcome. The ledger is written last, and the bronze and quarantine writes skip files already
present, so ingestion is idempotent and can be rerun after a failure at any step. The quarantine and the
ledger are partitioned by month, and each run reads only the partitions for its own run dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import hl7
from claimflow.functions.measures import month_start
from claimflow.sources.bundles import bundle_claims, is_bundle
from claimflow.sources.claim_json import is_claim_file, parse_claim_files
from claimflow.sources.hl7_messages import message_segments
from claimflow.storage.partitioned import PartitionedTable
from claimflow.storage.tables import (
    append_rows,
    quarantine_path,
    read_partitions,
    read_table,
    table_exists,
)

FILE_KEY = ["file_id", "file_name", "run_date"]
_MONTH_COLUMN = "run_month"


@dataclass(frozen=True)
class Feed:
    """The validator, parser and bronze date partition column for one type of source file.

    If validation requires parsing, only the files that produced no rows are validated.
    """

    is_readable: Callable[[Column], Column]
    parse: Callable[[DataFrame], DataFrame]
    date_column: str
    is_judged_by_parsing: bool = True

    def unreadable(self, files_df: DataFrame) -> DataFrame:
        # Spark would push a plain filter down to the scan and validate files that are about to be excluded.
        unreadable_bodies = F.filter(
            F.array("body"), lambda body: ~self.is_readable(body).eqNullSafe(True)
        )
        checked_df = files_df.select(
            *FILE_KEY, F.posexplode_outer(unreadable_bodies).alias("found", "body")
        )
        return checked_df.dropna(subset="found").drop("found")


def build_claim_feed(extra_fields: Sequence[str] = ()) -> Feed:
    """Build a claim feed that ingests the standard fields plus `extra_fields`."""
    return Feed(
        is_claim_file,
        partial(parse_claim_files, extra_fields=extra_fields),
        "ingest_date",
    )


CLAIM_FEED = build_claim_feed()
BUNDLE_FEED = Feed(is_bundle, bundle_claims, "run_date")
HL7_FEED = Feed(
    hl7.starts_with_header, message_segments, "run_date", is_judged_by_parsing=False
)


def ledger_path(bronze_path: str) -> str:
    return f"{bronze_path.rstrip('/')}_ledger"


def get_quarantine_table(spark: SparkSession, bronze_path: str) -> PartitionedTable:
    return PartitionedTable(spark, quarantine_path(bronze_path), [_MONTH_COLUMN])


def land_files(files_df: DataFrame, feed: Feed, path: str) -> None:
    """Parse the files not yet in the ledger and append their rows to the bronze table at `path`."""
    pending_df, days = find_unprocessed_files(files_df, ledger_path(path))
    if not days and table_exists(files_df.sparkSession, ledger_path(path)):
        return
    append_rows(
        feed.parse(find_files_without_rows(pending_df, path, feed.date_column, days)),
        path,
        [feed.date_column],
    )
    to_validate_df = (
        find_files_without_rows(pending_df, path, feed.date_column, days)
        if feed.is_judged_by_parsing
        else pending_df
    )
    finalize_ingestion(pending_df, feed.unreadable(to_validate_df), path, days)


def finalize_ingestion(
    files_df: DataFrame, unreadable_df: DataFrame, path: str, days: Sequence[dt.date]
) -> None:
    """Quarantine unreadable files and record every file in the ledger. Call this after the bronze write."""
    quarantine_dir = quarantine_path(path)
    list_files(
        _exclude_processed_files(unreadable_df, quarantine_dir, days), quarantine_dir
    )
    entries_df = files_df.select(FILE_KEY).withColumn("outcome", F.lit("landed"))
    if (
        quarantined_df := _read_ledger(files_df.sparkSession, quarantine_dir, days)
    ) is not None:
        outcomes_df = quarantined_df.select(
            *FILE_KEY, F.lit("quarantined").alias("outcome")
        )
        entries_df = (
            files_df.select(FILE_KEY)
            .join(outcomes_df, FILE_KEY, "left")
            .fillna({"outcome": "landed"})
        )
    list_files(entries_df, ledger_path(path))


def find_unprocessed_files(
    files_df: DataFrame, path: str
) -> tuple[DataFrame, list[dt.date]]:
    """Return the files missing from the ledger at `path` and their run dates, without reading file contents."""
    days = collect_run_dates(files_df)
    if (
        unprocessed_df := _exclude_processed_files(files_df, path, days)
    ) is not files_df:
        days = collect_run_dates(unprocessed_df)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return (
        unprocessed_df.where(
            F.expr(f"run_date IN ({date_literals})") if days else F.lit(False)
        ),
        days,
    )


def list_files(files_df: DataFrame, path: str) -> None:
    """Append file records to the ledger or quarantine table at `path`."""
    append_rows(
        files_df.withColumn(_MONTH_COLUMN, month_start("run_date")),
        path,
        [_MONTH_COLUMN],
    )


def collect_run_dates(files_df: DataFrame) -> list[dt.date]:
    return sorted(
        row.run_date for row in files_df.select("run_date").distinct().collect()
    )


def read_claims_for_dates(
    spark: SparkSession, path: str, days: Sequence[dt.date]
) -> DataFrame:
    """Read the given ingest date partitions of the bronze claims table at `path`."""
    claims_df = read_partitions(spark, path, "ingest_date", days)
    return read_table(spark, path).limit(0) if claims_df is None else claims_df


def landed_rows(files_df: DataFrame, path: str, days: Sequence[dt.date]) -> DataFrame:
    """Return the bronze claims at `path` that were ingested from `files_df`, whose run dates are `days`.

    Only partitions that also contain rows from other files are filtered with a join. The rest are read in full.
    """
    keys_df = files_df.select(FILE_KEY).withColumnRenamed("run_date", "ingest_date")
    claims_df = read_claims_for_dates(files_df.sparkSession, path, days)
    other_files_df = (
        claims_df.select(keys_df.columns)
        .distinct()
        .join(keys_df, keys_df.columns, "left_anti")
    )
    has_other_files = F.col("ingest_date").isin(
        collect_run_dates(other_files_df.toDF(*FILE_KEY))
    )
    return (
        claims_df.where(has_other_files)
        .join(keys_df, keys_df.columns, "left_semi")
        .unionByName(claims_df.where(~has_other_files))
    )


def read_claim_file_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Return the ledger of a bronze claims table with each file's row count and distinct ID count."""
    counts_df = (
        read_table(spark, path)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
    ledger_df = read_table(spark, ledger_path(path)).select(
        "file_id", F.col("run_date").alias("ingest_date"), "outcome"
    )
    return ledger_df.join(counts_df, "file_id", "left").fillna(0)


def find_files_without_rows(
    files_df: DataFrame, path: str, date_column: str, days: Sequence[dt.date]
) -> DataFrame:
    """Return the files that have no rows in the bronze table at `path`."""
    bronze_df = read_partitions(files_df.sparkSession, path, date_column, days)
    # A bronze table populated by another process has no file_id column until the first ingestion adds it.
    if bronze_df is None or "file_id" not in bronze_df.columns:
        return files_df
    ingested_df = (
        bronze_df.withColumnRenamed(date_column, "run_date").select(FILE_KEY).distinct()
    )
    return files_df.join(ingested_df, FILE_KEY, "left_anti")


def _read_ledger(
    spark: SparkSession, path: str, days: Sequence[dt.date]
) -> DataFrame | None:
    return read_partitions(
        spark, path, _MONTH_COLUMN, sorted({day.replace(day=1) for day in days})
    )


def _exclude_processed_files(
    files_df: DataFrame, path: str, days: Sequence[dt.date]
) -> DataFrame:
    processed_df = _read_ledger(files_df.sparkSession, path, days)
    return (
        files_df
        if processed_df is None
        else files_df.join(processed_df.select(FILE_KEY), FILE_KEY, "left_anti")
    )
