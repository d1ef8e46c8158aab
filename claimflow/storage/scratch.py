"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from claimflow.storage.folders import Location, ManagedFolder

_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """A new folder under `spark.checkpoint.dir`, removed when the application ends."""
    folder = ManagedFolder(Location(spark, _shared_root(spark)), f"claimflow-{purpose}")
    folder.remove_on_exit()
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path that does not exist yet, inside a new scratch folder."""
    return f"{scratch_folder(spark, name).path}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back. The table is kept until release or application exit.

    This truncates the lineage, avoids recomputation across consumers and gives the planner accurate size statistics.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.mode("append").parquet(folder.path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _FOLDERS[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _FOLDERS.pop(table, None):
            folder.remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit so long-running jobs do not accumulate scratch data."""
    table = materialize(rows)
    try:
        yield table
    finally:
        release(table)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_local_root().name}"


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the scratch directory for local-mode sessions. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="claimflow-", ignore_cleanup_errors=True)
