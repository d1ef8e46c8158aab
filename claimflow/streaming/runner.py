"""Structured Streaming helpers to read tables as streams, start queries and publish incremental updates."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimflow.operators.dedup import first_per_key
from claimflow.operators.layout import repartition_if_small
from claimflow.schemas import DELIVERED_FILES, HL7_FILES
from claimflow.session import SHUFFLE_PARTITIONS, core_count, default_settings
from claimflow.storage.folders import Location
from claimflow.storage.scratch import scratch_path
from claimflow.storage.tables import (
    is_complete,
    read_partitions,
    read_table,
    replace_partitions,
    filter_unexpired,
    write_table,
)

REPLAY_BATCHES = 3
BATCHES_PER_SNAPSHOT = 100

# State grows unbounded without a watermark, so use RocksDB to keep it on disk instead of on the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Progress:
    """Checkpoint, trigger and state settings for a streaming query.

    With a trigger `interval` such as `"5 minutes"`, the query runs indefinitely; otherwise it processes the
    available input and stops. Restarting with the same `checkpoint` resumes the query. `state_partitions`
    cannot change after the first run, and is ignored if the session sets `spark.sql.shuffle.partitions`.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int = SHUFFLE_PARTITIONS.default

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(
            spark,
            _STATE_SETTINGS | {SHUFFLE_PARTITIONS.key: str(self.state_partitions)},
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self, stream: DataFrame, func: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call `func` on each micro-batch. It must be idempotent because a batch can be retried."""
        return self.for_each_numbered_batch(stream, lambda batch_df, _: func(batch_df))

    def for_each_numbered_batch(
        self, stream: DataFrame, func: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Like `for_each_batch`, but also pass the batch ID, which is stable across retries."""
        return self.start(stream.sparkSession, stream.writeStream.foreachBatch(func))

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append each row exactly once to the table at `path`."""
        return self.start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
        )

    def publish_changes(
        self, agg_df: DataFrame, path: str, keys: Sequence[str] = ()
    ) -> StreamingQuery:
        """Write the groups updated by each micro-batch using `publish_batch`."""
        writer = agg_df.writeStream.foreachBatch(
            lambda df, batch_id: publish_batch(df, path, batch_id, keys)
        )
        return self.start(agg_df.sparkSession, writer.outputMode("update"))


def publish_batch(
    rows: DataFrame, path: str, batch_id: int, keys: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its own `batch_id` partition, overwriting it on retry.

    If grouping `keys` are given, periodically snapshot the latest row per key alongside the table, so that
    `read_current` only has to scan the snapshot and the batches written since.
    """
    replace_partitions(
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")),
        path,
        ["batch_id"],
        clustered=True,
    )
    if keys and (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
        write_table(
            _read_latest_rows(rows.sparkSession, path, keys), _snapshot_path(path)
        )


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from a table written by `publish_batch`."""
    return _read_latest_rows(spark, path, keys).drop("batch_id")


def _snapshot_path(path: str) -> str:
    return f"{path.rstrip('/')}_snapshot"


def _read_latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    if is_complete(spark, _snapshot_path(path)):
        df = read_table(spark, _snapshot_path(path))
        snapshot_batch = df.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        batches = (
            int(name.partition("=")[2])
            for name in Location(spark, path).names()
            if "=" in name
        )
        updates_df = read_partitions(
            spark,
            path,
            "batch_id",
            [batch for batch in batches if batch > snapshot_batch],
        )
        df = df if updates_df is None else df.unionByName(updates_df)
    else:
        df = read_table(spark, path)
    return first_per_key(df, keys, [F.desc("batch_id")])


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory as a stream, picking up new files as they arrive."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return filter_unexpired(
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(schema.names),
        path,
    )


def read_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table of delivered files, normalizing its text column (`body` or `message`) to `body`."""
    merged_schema = StructType([*DELIVERED_FILES, HL7_FILES["message"]])
    files_df = read_table_stream(spark, path, merged_schema, files_per_batch)
    return files_df.withColumn("body", F.coalesce("body", "message")).drop("message")


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table unchanged as a stream of roughly `num_batches` micro-batches, for backfills.

    Micro-batches consist of whole files, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, path, schema)
    if _file_count(df) < num_batches:
        path = scratch_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / (num_batches * core_count(spark)))
        repartition_if_small(df, date_column).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)
        df = read_table(spark, path, schema)
    return read_table_stream(
        spark, path, schema, math.ceil(_file_count(df) / num_batches)
    )


def _file_count(rows: DataFrame) -> int:
    """Count the input files without transferring their paths from the JVM to Python."""
    return len(rows._jdf.inputFiles())
