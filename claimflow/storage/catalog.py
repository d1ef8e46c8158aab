"""Register and manage tables in the Spark SQL catalog."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from claimflow.storage.folders import Location
from claimflow.storage.scratch import scratch_path
from claimflow.storage.tables import (
    many_partition_settings,
    read_retention,
    table_schema,
)


def quoted(name: str) -> str:
    """Quote an optionally qualified name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the database if it does not exist, with its managed tables stored under `path`."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_location_literal(spark, path)}"
    )


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in scratch space, and drop it along with its tables on exit."""
    database = f"claimflow_{uuid.uuid4().hex}"
    create_database(spark, database, scratch_path(spark, "database"))
    try:
        with many_partition_settings(spark):
            yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def require_external(spark: SparkSession, name: str) -> None:
    """Raise unless the table is external. Dropping a managed table or its partitions would delete its files."""
    if spark.catalog.getTable(quoted(name)).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not an external table, so it is left as it is")


def register_table(
    spark: SparkSession, name: str, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Register the table at `path` with its current schema and unexpired partitions. No files are modified."""
    table = quoted(name)
    if spark.catalog.tableExists(table):
        require_external(spark, name)
        spark.sql(f"DROP TABLE {table}")
    columns_ddl = table_schema(spark, path).toDDL()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {table} ({columns_ddl}) USING parquet {partition_clause} LOCATION {_location_literal(spark, path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)
        for cutoff_date in read_retention(spark, path).values():
            drop_partitions_before(spark, name, cutoff_date)


def drop_partitions_before(
    spark: SparkSession, name: str, cutoff_date: dt.date
) -> None:
    """Drop catalog partitions before `cutoff_date` from an external table partitioned by a single date column."""
    require_external(spark, name)
    partitions = (
        row.partition.split("=")
        for row in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()
    )
    expired_specs = [
        f"PARTITION ({quoted(column)} = '{day}')"
        for column, day in partitions
        if day < str(cutoff_date)
    ]
    if expired_specs:
        spark.sql(
            f"ALTER TABLE {quoted(name)} DROP IF EXISTS {', '.join(expired_specs)}"
        )


def table_location(spark: SparkSession, name: str) -> str:
    """Return the storage location of a catalog table."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)} AS JSON").first()[0]
    )["location"]


def _location_literal(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a SQL literal. The catalog would resolve a relative path against its warehouse."""
    return (
        "'"
        + Location(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
