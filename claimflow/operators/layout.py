"""Partitioning helpers: input size estimation and skew detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import (
    BROADCAST_BYTES,
    HEAVY_KEY_ROWS,
    SHUFFLE_PARTITIONS,
    SMALL_INPUT_BYTES,
    core_count,
)

_SAMPLES_PER_HEAVY_KEY = 100
_MIN_ROWS_PER_FILE = 2_000


def unused_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of `df` from their file sizes, without running a job.

    Spark reports the maximum possible size for a source whose size is unknown.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the entire input fits in one task, so skew is not a concern."""
    return estimate_input_bytes(df) < SMALL_INPUT_BYTES.of(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the entire input is small enough to broadcast."""
    return estimate_input_bytes(df) < BROADCAST_BYTES.of(df.sparkSession)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by `key` across all cores before expensive parsing. Large inputs are unchanged.

    A small table is often a single row group, which only one core would parse. Downstream steps that
    group by `key` need no further shuffle.
    """
    return df.repartition(core_count(df.sparkSession), key) if is_small(df) else df


def is_clustered(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether a partitioned write can skip the shuffle without producing many small files."""
    files = df.groupBy(
        F.spark_partition_id().alias("task"),
        F.xxhash64(*partition_by).alias("partition"),
    ).count()
    num_files, num_partitions, avg_rows = files.agg(
        F.count("*"), F.count_distinct("partition"), F.avg("count")
    ).first()
    return num_files <= 2 * num_partitions or avg_rows >= _MIN_ROWS_PER_FILE


def find_heavy_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """The sizes, by hash, of the keys with over `spark.claimflow.heavyKeyRows` rows; at most one per shuffle partition.

    Any key beyond that many is no larger than an average partition. An input so small that it could be
    broadcast is not searched. The sizes are estimates: they decide how the work is divided and have no
    bearing on its result.
    """
    if fits_broadcast(df):
        return {}
    threshold = HEAVY_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HEAVY_KEY / threshold)
    sample_counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    heavy_keys = sample_counts.where(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return {
        key: count / fraction
        for key, count in heavy_keys.limit(
            SHUFFLE_PARTITIONS.of(df.sparkSession)
        ).collect()
    }
