"""Skew-aware window operations over each key's ordered rows: previous value, next value and running count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimflow.operators.layout import find_heavy_keys
from claimflow.storage.scratch import materialize

_HASH = "_hash"
_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`. These columns must be non-null and unique together.

    A non-skewed key uses one window partition. A skewed key is range-partitioned into slices that are
    windowed separately, and per-slice aggregates carry values across slice boundaries. The results are
    the same either way, and chained operations share one shuffle.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from `df`. Pass `sized_by` to detect skew on a cheaper DataFrame with the same keys."""
        heavy_keys = find_heavy_keys(df if sized_by is None else sized_by, keys)
        df = df.withColumns({_HASH: F.xxhash64(*keys), _SLICE: F.lit(_UNSLICED)})
        if not heavy_keys:
            return cls(
                df.repartition(*keys), tuple(keys), tuple(order), is_sliced=False
            )
        is_heavy = F.col(_HASH).isin(*heavy_keys)
        slices = (
            df.where(is_heavy)
            .repartitionByRange(*keys, *order)
            .withColumn(_SLICE, F.spark_partition_id())
        )
        return cls(
            df.where(~is_heavy).unionByName(materialize(slices)),
            tuple(keys),
            tuple(order),
            is_sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_HASH, _SLICE)

    def where(self, condition: Column) -> Timeline:
        return replace(self, frame=self.frame.where(condition))

    def with_previous(self, output_col: str, value: Column) -> Timeline:
        """Add the previous non-null `value` for the same key as `output_col`."""
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._scan(
            output_col, value, _last_non_null, last_in_slice, F.coalesce, F.asc
        )

    def with_next(self, output_col: str, value: Column) -> Timeline:
        """Add the next non-null `value` for the same key as `output_col`."""
        first_in_slice = F.min_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._scan(
            output_col, value, _last_non_null, first_in_slice, F.coalesce, F.desc
        )

    def with_running_count(
        self, output_col: str, condition: Column | None = None
    ) -> Timeline:
        """Add a running count per key, including the current row. If `condition` is given, count only matching rows."""
        increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
        preceding_counts = self._scan(
            output_col, increment, F.sum, F.sum(increment), _add_counts, F.asc
        )
        return replace(
            self,
            frame=preceding_counts.frame.withColumn(
                output_col, F.zeroifnull(output_col) + increment
            ),
        )

    def _scan(
        self,
        output_col: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        slice_agg: Column,
        combine: Callable[[str, str], Column],
        direction: Callable[[str], Column],
    ) -> Timeline:
        """Add `agg_func(value)` over the rows that precede each row in `direction` (an exclusive prefix scan).

        `slice_agg` is the equivalent group aggregate over a whole slice. `combine` merges the result
        within the current slice with the result from the preceding slices.
        """
        slice_keys = [_HASH, *self.keys, _SLICE]
        slice_window = _preceding_window(slice_keys, map(direction, self.order))
        scanned = self.frame.withColumn(output_col, agg_func(value).over(slice_window))
        if not self.is_sliced:
            return replace(self, frame=scanned)

        cross_slice_window = _preceding_window(self.keys, [direction(_SLICE)])
        carryover = (
            self.frame.where(F.col(_SLICE) != _UNSLICED)
            .groupBy(slice_keys)
            .agg(slice_agg.alias("_carried"))
            .withColumn(
                "_carried", agg_func(F.col("_carried")).over(cross_slice_window)
            )
        )
        # Safe to broadcast: one row per slice of each skewed key, at most twice the number of shuffle partitions.
        joined = scanned.join(F.broadcast(materialize(carryover)), slice_keys, "left")
        return replace(
            self,
            frame=joined.withColumn(output_col, combine(output_col, "_carried")).select(
                scanned.columns
            ),
        )


def _preceding_window(
    partition_by: Sequence[str], order_by: Iterable[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add_counts(own: str, carryover: str) -> Column:
    return F.zeroifnull(own) + F.zeroifnull(carryover)
