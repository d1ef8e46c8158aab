"""Read and write Parquet tables.

A table is a plain Parquet folder. Its schema is also saved in `_schema.json`, so the table can be read
without schema inference from footers, even when it is empty or has columns that older files lack.
If old dates have expired, `_retention.json` records the earliest date that reads still return.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import secrets
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.session import run_concurrently, core_count, default_settings
from claimflow.storage.folders import Location, ManagedFolder

SCHEMA_FILE = "_schema.json"
_RETENTION_FILE = "_retention.json"

# Matches what Spark writes to a table folder: hidden entries, data files and partition folders.
_TABLE_ENTRY_PATTERN = re.compile(r"[_.]|part-|\w+=")

# Keep input splits small: tasks sort or aggregate before writing, and rows take 10x their on-disk size in memory.
_WRITE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def many_partition_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context with settings for heavily partitioned tables, where per-file overhead can dominate I/O.

    Small writes still use all cores, and partition discovery runs one task per core instead of one per folder.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            core_count(spark)
        ),
    }
    return default_settings(spark, settings)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether anything has been written at `path`, including an empty table."""
    return (
        Location(spark, f"{path}/{SCHEMA_FILE}").exists()
        or Location(spark, f"{path}/[!_.]*").has_matches()
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a full write of the table has completed, based on the schema file, which is written last."""
    return _read_saved_schema(spark, path) is not None


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table using `schema`, falling back to the saved schema and then to merging the file schemas."""
    return filter_unexpired(read_table_including_expired(spark, path, schema), path)


def read_table_including_expired(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Like `read_table`, but include expired partitions that have not been deleted yet."""
    if schema is None and (schema := _read_saved_schema(spark, path)) is None:
        path = _last_replacement(spark, path) or path
        schema = _read_saved_schema(spark, path)
    with many_partition_settings(spark):
        if schema is None:
            return spark.read.option("mergeSchema", True).parquet(path)
        rows = spark.read.schema(schema).parquet(path)
    return rows if rows.columns == schema.names else rows.select(schema.names)


def read_partitions(
    spark: SparkSession, path: str, partition_column: str, values: Sequence
) -> DataFrame | None:
    """Read the partitions with the given `values` without listing any others. Return None if none exist."""
    partition_glob = f"{path}/{partition_column}={{{','.join(map(str, values))}}}"
    if not values or not Location(spark, partition_glob).has_matches():
        return None
    with many_partition_settings(spark):
        return filter_unexpired(
            spark.read.schema(table_schema(spark, path))
            .option("basePath", path)
            .parquet(partition_glob),
            path,
        )


def read_retention(spark: SparkSession, path: str) -> dict[str, dt.date]:
    """Return the earliest retained date keyed by column name, or an empty dict if nothing has expired."""
    retention_file = Location(spark, f"{path}/{_RETENTION_FILE}")
    cutoffs = json.loads(retention_file.read_text()) if retention_file.exists() else {}
    return {column: dt.date.fromisoformat(cutoff) for column, cutoff in cutoffs.items()}


def write_retention(
    spark: SparkSession, path: str, column: str, cutoff_date: dt.date
) -> None:
    Location(spark, f"{path}/{_RETENTION_FILE}").write_text(
        json.dumps({column: str(cutoff_date)})
    )


def filter_unexpired(rows: DataFrame, path: str) -> DataFrame:
    """Keep the rows on or after the retention cutoff of the table at `path`."""
    for column, cutoff_date in read_retention(rows.sparkSession, path).items():
        rows = rows.where(F.col(column) >= cutoff_date)
    return rows


def table_schema(spark: SparkSession, path: str) -> StructType:
    """Return a table's schema, avoiding a file listing if a saved schema exists."""
    return (
        _read_saved_schema(spark, path) or read_table(spark, path).schema
    ).toNullable()


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    clustered: bool = False,
) -> None:
    """Overwrite a table's data and schema. Raise if the folder contains something other than a table.

    Spark clears a folder before overwriting it, so an existing table's replacement is first staged in a sibling
    folder. A failure during staging leaves the old table intact; after that, reads can fall back to the staged copy.

    Set `clustered` to skip the shuffle when each task already holds rows from only a few partitions.
    """
    spark = rows.sparkSession
    if not is_complete(spark, path):
        names = Location(spark, path).names()
        if unexpected_entries := [
            name for name in names if not _TABLE_ENTRY_PATTERN.match(name)
        ]:
            raise FileExistsError(
                f"{path} holds {unexpected_entries[0]}, which is not part of a table, so it is not overwritten"
            )
        if not names:
            return _overwrite(rows, path, partition_by, clustered)
    replacements = _replacement_location(spark, path)
    stage = ManagedFolder(replacements, f"{len(replacements.names()):09d}")
    try:
        _overwrite(rows, stage.path, partition_by, clustered)
    except Exception:
        stage.remove()
        raise
    _overwrite(read_table(spark, stage.path), path, partition_by, clustered=True)
    stage.remove()


def overwrite_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Overwrite a table and read it back."""
    write_table(rows, path, partition_by, clustered)
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_with_quarantine(
    rows: DataFrame, rejected_rows: DataFrame, path: str
) -> DataFrame:
    """Overwrite a table and its quarantine table concurrently, and read the main table back."""
    writes = [
        lambda: overwrite_table(rows, path),
        lambda: overwrite_table(rejected_rows, quarantine_path(path)),
    ]
    return run_concurrently(rows.sparkSession, writes)[0]


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table. Each task writes one file per partition, so its rows appear there atomically."""
    spark = rows.sparkSession
    # Save new columns to the schema first, so a run interrupted after its write can find the rows it appended.
    if table_exists(spark, path) and not is_complete(spark, path):
        update_saved_schema(spark, path, read_table(spark, path).schema)
    update_saved_schema(spark, path, rows.schema)
    # Without a unique attempt ID, appends share a temporary folder and would commit files left by a killed append.
    attempt_options = {
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
    }
    _write(rows, path, partition_by, "append", maxRecordsPerFile="0", **attempt_options)


def append_new_rows(rows: DataFrame, path: str, partition_column: str) -> None:
    """Idempotently append the `rows` missing from a table, preserving duplicate counts (EXCEPT ALL).

    The table is partitioned by the non-null `partition_column`, and only the partitions in `rows` are compared.
    """
    spark = rows.sparkSession
    if table_exists(spark, path):
        values = [
            value for (value,) in rows.select(partition_column).distinct().collect()
        ]
        if (
            existing := read_partitions(spark, path, partition_column, values)
        ) is not None:
            rows = rows.exceptAll(
                rows.limit(0)
                .unionByName(existing, allowMissingColumns=True)
                .select(rows.columns)
            )
    append_rows(rows, path, [partition_column])


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    emptied: Iterable[Sequence] = (),
    clustered: bool = False,
) -> None:
    """Overwrite the partitions present in `rows`, and truncate those in `emptied`.

    Set `clustered` to skip the shuffle when the rows were read from a table with the same partitioning.
    """
    _write(
        rows,
        path,
        partition_by,
        "overwrite",
        clustered,
        partitionOverwriteMode="dynamic",
    )
    for values in emptied:
        folder = "/".join(
            f"{column}={value}"
            for column, value in zip(partition_by, values, strict=True)
        )
        rows.drop(*partition_by).limit(0).write.mode("overwrite").parquet(
            f"{path}/{folder}"
        )
    update_saved_schema(rows.sparkSession, path, rows.schema)


def update_saved_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Add any new columns in `schema` to the table's saved schema."""
    saved_schema = _read_saved_schema(spark, path) or StructType()
    new_fields = [field for field in schema if field.name not in saved_schema.names]
    if new_fields:
        Location(spark, f"{path}/{SCHEMA_FILE}").write_text(
            StructType([*saved_schema, *new_fields]).json()
        )


def quarantine_path(table_path: str) -> str:
    """Return the path for records rejected while loading a table."""
    return f"{table_path.rstrip('/')}_quarantine"


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], clustered: bool = False
) -> None:
    _write(
        rows,
        path,
        partition_by,
        "overwrite",
        clustered,
        partitionOverwriteMode="static",
    )
    update_saved_schema(rows.sparkSession, path, rows.schema)


def _replacement_location(spark: SparkSession, path: str) -> Location:
    return Location(spark, f"{path.rstrip('/')}_replacement")


def _last_replacement(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest complete staged copy left by an interrupted overwrite, if any."""
    folder = _replacement_location(spark, path)
    staged_paths = ((folder / name).path for name in reversed(folder.names()))
    return next(
        (
            staged_path
            for staged_path in staged_paths
            if is_complete(spark, staged_path)
        ),
        None,
    )


def _write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    clustered: bool = False,
    **options: str,
) -> None:
    if partition_by and not clustered:
        # Rebalancing produces one file per small partition and splits large partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    spark = rows.sparkSession
    with default_settings(spark, _WRITE_SETTINGS), (
        many_partition_settings(spark) if partition_by else nullcontext()
    ):
        rows.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(
            path
        )


def _read_saved_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = Location(spark, f"{path}/{SCHEMA_FILE}").read_json()
    return StructType.fromJson(schema_json) if schema_json else None
