"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.layout import unused_column_name
from claimflow.storage.scratch import materialize

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 0-based row number by `order_by` as the long column `output_col`. Ties are ordered arbitrarily.

    Rows are range-partitioned, sorted and materialized, then offset by the row count of all preceding
    partitions. Only these offsets, one row per shuffle partition, are broadcast. The source partition ID
    acts as a tiebreaker, so a skewed sort key spans several ranges.
    """
    source_col, id_col, partition_col, offset_col = (
        unused_column_name(name, df) for name in ("origin", "place", "part", "before")
    )
    partitioned = df.withColumn(source_col, F.spark_partition_id()).repartitionByRange(
        *order_by, source_col
    )
    sorted_df = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    sorted_df = sorted_df.withColumn(
        partition_col, F.shiftright(id_col, _ROW_OFFSET_BITS)
    )
    preceding_count = F.sum("count").over(Window.orderBy(partition_col)) - F.col(
        "count"
    )
    offsets = (
        sorted_df.groupBy(partition_col)
        .count()
        .select(partition_col, preceding_count.alias(offset_col))
    )
    row_number = F.col(offset_col) + F.col(id_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return (
        sorted_df.join(F.broadcast(offsets), partition_col)
        .withColumn(output_col, row_number)
        .drop(source_col, id_col, partition_col, offset_col)
    )
