"""Retention policy for bronze tables."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import SparkSession

from claimflow.storage.catalog import (
    drop_partitions_before,
    require_external,
    table_location,
)
from claimflow.storage.folders import Location
from claimflow.storage.tables import write_retention, read_retention

RETENTION_MONTHS = 24


def get_retention_cutoff(as_of: dt.date, months: int = RETENTION_MONTHS) -> dt.date:
    """Subtract `months` from `as_of`, clamping to the last day of the resulting month."""
    year, month_index = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return dt.date(
        year,
        month_index + 1,
        min(as_of.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def expire_days(
    spark: SparkSession, path: str, as_of: dt.date, months: int = RETENTION_MONTHS
) -> list[dt.date]:
    """Expire old partitions of a table partitioned by a single date column and return the newly expired dates.

    The retention cutoff is stored with the table and only moves forward. This library's batch and streaming
    readers then exclude earlier dates. No rows are read or rewritten, and deleting the partition directories
    is left to the storage owner.
    """
    partitions = [
        name.split("=") for name in Location(spark, path).names() if "=" in name
    ]
    if not partitions:
        return []
    partition_column = partitions[0][0]
    cutoff = get_retention_cutoff(as_of, months)
    previous_cutoff = read_retention(spark, path).get(partition_column, dt.date.min)
    if cutoff > previous_cutoff:
        write_retention(spark, path, partition_column, cutoff)
    return [
        day
        for _, value in partitions
        if previous_cutoff <= (day := dt.date.fromisoformat(value)) < cutoff
    ]


def purge_expired(
    spark: SparkSession, table: str, as_of: dt.date, months: int = RETENTION_MONTHS
) -> list[dt.date]:
    """Run `expire_days` on an external table and drop the expired partitions from the catalog."""
    require_external(spark, table)
    expired_days = expire_days(spark, table_location(spark, table), as_of, months)
    drop_partitions_before(spark, table, get_retention_cutoff(as_of, months))
    return expired_days
