"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def window_by_keys(keys: Columns) -> WindowSpec:
    """Return a window partitioned by `keys`, with a leading hash to speed up the sort.

    Spark's sort first compares an eight-byte prefix of the first key, which IDs such as `CLM0000012345`
    tend to share. With a leading hash, the prefix resolves nearly every comparison.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with a 1-based row number in `rank_col`.

    Spark applies the limit in each task before the shuffle, so even a skewed key shuffles at most
    `limit` rows per task.
    """
    row_number = F.row_number().over(window_by_keys(keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")
