"""Row counts for a bronze claims table, cached per partition to avoid a full listing and scan on every run."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import SparkSession

from claimflow.storage.folders import Location
from claimflow.storage.tables import read_partitions, read_table, read_retention

_DATE_COLUMN = "ingest_date"


def count_bronze_rows(spark: SparkSession, path: str) -> int:
    """Count rows in unexpired partitions, caching each count until `invalidate_row_counts` clears it."""
    cutoff = str(read_retention(spark, path).get(_DATE_COLUMN, ""))
    partition_days = (
        name.removeprefix(f"{_DATE_COLUMN}=")
        for name in Location(spark, path).names()
        if name.startswith(f"{_DATE_COLUMN}=")
    )
    days, row_counts = [day for day in partition_days if day >= cutoff], _note(
        spark, path
    ).read_json() or {}
    if uncached_days := [day for day in days if day not in row_counts]:
        uncached_df = (
            read_table(spark, path)
            if uncached_days == days
            else read_partitions(spark, path, _DATE_COLUMN, uncached_days)
        )
        row_counts |= dict.fromkeys(uncached_days, 0) | {
            str(day): count
            for day, count in uncached_df.groupBy(_DATE_COLUMN).count().collect()
        }
        _note(spark, path).write_text(json.dumps(row_counts))
    return sum(row_counts[day] for day in days)


def invalidate_row_counts(
    spark: SparkSession, path: str, days: Iterable[dt.date | str]
) -> None:
    """Invalidate the cached counts of partitions where rows were added or removed."""
    if row_counts := _note(spark, path).read_json():
        changed_days = set(map(str, days))
        _note(spark, path).write_text(
            json.dumps(
                {
                    day: count
                    for day, count in row_counts.items()
                    if day not in changed_days
                }
            )
        )


def _note(spark: SparkSession, path: str) -> Location:
    return Location(spark, f"{path}/_sizes.json")
