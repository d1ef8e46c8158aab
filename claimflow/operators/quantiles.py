"""Exact order statistics per group, without sorting a whole group or moving it to one task.

The first pass builds a fine-grained logarithmic histogram per group to find the bucket containing each
requested position. The second pass sorts only the distinct values in those buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.measures import integer_divide
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialize

# Gives a relative bucket width of about 0.4 percent.
_BUCKETS_PER_LOG_UNIT = 256

Position = Callable[[Column], Column]


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return one row per group with its row count `n` and a struct for each named position.

    Each position is a function from `n` to a 0-based index in ascending order. Its struct contains the
    `value` at that index and `tail_sum`, the sum of the values from that index onward. Keys and values
    must not be null. `df` is read twice.
    """
    value = F.col(value_col)
    bucket = F.signum(value).cast("long") * F.floor(
        F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.select(*keys, bucket.alias("bucket"), value_col)
    position_exprs = {
        name: position(F.col("n")) for name, position in positions.items()
    }

    def contains_position(position: Column) -> Column:
        return (position >= F.col("end") - F.col("size")) & (position < F.col("end"))

    bucket_window = Window.partitionBy(*keys).orderBy(F.desc("bucket"))
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    higher_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("size"), F.sum(value_col).alias("total"))
        .withColumn("n", F.sum("size").over(group_window))
        .withColumn(
            "end", F.col("n") - F.zeroifnull(F.sum("size").over(higher_buckets))
        )
        .withColumn("sum_above", F.zeroifnull(F.sum("total").over(higher_buckets)))
        .where(F.exists(F.array(*position_exprs.values()), contains_position))
        .drop("size", "total")
    )

    value_window = Window.partitionBy(*keys, "bucket").orderBy(F.desc(value_col))
    higher_values = value_window.rowsBetween(Window.unboundedPreceding, -1)
    value_counts = (
        join_lookup(bucketed, materialize(target_buckets), [*keys, "bucket"])
        .groupBy(*keys, "bucket", "n", "end", "sum_above", value_col)
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "end": F.col("end") - F.zeroifnull(F.sum("size").over(higher_values)),
                "sum_above": F.col("sum_above")
                + F.zeroifnull(F.sum(value * F.col("size")).over(higher_values)),
            }
        )
    )

    def statistic_at(position: Column) -> Column:
        tail_sum = F.col("sum_above") + value * (F.col("end") - position)
        return F.struct(
            F.max(F.when(contains_position(position), value)).alias("value"),
            F.max(F.when(contains_position(position), tail_sum)).alias("tail_sum"),
        )

    return value_counts.groupBy(*keys, "n").agg(
        *(
            statistic_at(position).alias(name)
            for name, position in position_exprs.items()
        )
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return `n` and the `p<percent>` columns per group, linearly interpolated at `(n - 1) * percent / 100`."""

    def percentile_position(percent: int, rounding_offset: int) -> Position:
        return lambda n: integer_divide((n - 1) * percent + rounding_offset, 100)

    def interpolate(percent: int) -> Column:
        low = F.col(f"low{percent}.value")
        high = F.col(f"high{percent}.value")
        return (low + (high - low) * ((F.col("n") - 1) * percent % 100 / 100)).alias(
            f"p{percent}"
        )

    positions = {
        f"low{percent}": percentile_position(percent, 0) for percent in percents
    }
    positions |= {
        f"high{percent}": percentile_position(percent, 99) for percent in percents
    }
    return order_statistics(df, keys, value_col, positions).select(
        *keys, "n", *map(interpolate, percents)
    )


def top_count(n: Column, percent: int) -> Column:
    """Return the number of rows in the top `percent` of `n` rows, rounded up."""
    return integer_divide(n * percent + 99, 100)


def start_of_top(percent: int) -> Position:
    """Return the position of the smallest value in the top `percent`."""
    return lambda n: n - top_count(n, percent)
