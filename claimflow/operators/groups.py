"""Group aggregations that avoid skewed windows and redundant shuffles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.measures import lookup_constant
from claimflow.operators.dedup import window_by_keys
from claimflow.operators.layout import find_heavy_keys, is_small, unused_column_name
from claimflow.session import HEAVY_KEY_ROWS, core_count


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each group's minimum `value` as `output_col`. Keys must not be null.

    Non-skewed groups use a window. For skewed groups, the minimum is computed with a two-phase
    aggregation and broadcast back, so their rows are not shuffled.
    """
    minimum = F.min(value).over(window_by_keys(keys))
    heavy_keys = find_heavy_keys(df, keys)
    if not heavy_keys:
        return df.withColumn(output_col, minimum)
    is_heavy = F.xxhash64(*keys).isin(*heavy_keys)
    # Safe to broadcast: one row per skewed key, so at most one per shuffle partition.
    minima = F.broadcast(
        df.where(is_heavy).groupBy(*keys).agg(F.min(value).alias(output_col))
    )
    return (
        df.where(~is_heavy)
        .withColumn(output_col, minimum)
        .unionByName(df.where(is_heavy).join(minima, list(keys)))
    )


def aggregate_by_partition(
    df: DataFrame, keys: Sequence[str], partition_col: str, *measures: Column
) -> DataFrame:
    """Aggregate `measures` over many small groups, clustered for a write partitioned by the key `partition_col`.

    Partial aggregation barely reduces small groups, so both phases of a distinct count and the write would each
    shuffle nearly every row. This shuffles once, into buckets that hold whole groups within each partition. It
    falls back to a regular aggregation if the input is small or any group is skewed. `df` is read several times.
    """
    partition_sizes = {} if is_small(df) else find_heavy_keys(df, [partition_col])
    if is_small(df) or (partition_sizes and find_heavy_keys(df, keys)):
        return df.groupBy(*keys).agg(*measures).hint("rebalance", partition_col)
    spark = df.sparkSession
    bucket_col = unused_column_name("part", df)
    bucket_counts = {
        key: math.ceil(size / HEAVY_KEY_ROWS.of(spark))
        for key, size in partition_sizes.items()
    }
    num_buckets = (
        F.coalesce(lookup_constant(bucket_counts, F.xxhash64(partition_col)), F.lit(1))
        if bucket_counts
        else F.lit(1)
    )
    num_partitions = max(core_count(spark), sum(bucket_counts.values()) // 2)
    bucketed = df.withColumn(
        bucket_col, F.pmod(F.xxhash64(*keys), num_buckets)
    ).repartition(num_partitions, partition_col, bucket_col)
    return bucketed.groupBy(*keys, bucket_col).agg(*measures).drop(bucket_col)


def rank_distinct_values(
    df: DataFrame,
    group_col: str,
    value_col: str,
    rank_col: str,
    descending: bool = False,
) -> DataFrame:
    """Return the rank of each distinct non-null value in its group, with gaps after ties as in SQL `RANK`.

    Only distinct values are sorted, regardless of how many rows share them.
    """
    order_by = F.desc(value_col) if descending else F.asc(value_col)
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    return counts.select(
        group_col,
        value_col,
        (F.zeroifnull(F.sum("count").over(preceding_window)) + 1).alias(rank_col),
    )
