"""Declarative data quality rules. All row-level rules are evaluated in a single aggregation over one scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions.measures import sum_or_zero
from claimflow.functions.parsing import is_full_match
from claimflow.operators.layout import fits_broadcast
from claimflow.operators.sieve import split_possible_duplicates


@dataclass(frozen=True)
class Rule:
    """A named pair of aggregate expressions that count the `evaluated` and `failed` rows.

    If `per_value_of` is set, they aggregate over that column's distinct values and their `count` instead of rows.
    """

    name: str
    evaluated: Column
    failed: Column
    per_value_of: str | None = None


def expect(name: str, condition: Column, where: Column | None = None) -> Rule:
    """Expect `condition` to be true for all rows, or only those matching `where`. Null counts as a failure."""
    applies = F.lit(True) if where is None else where
    return Rule(
        name, F.count_if(applies), F.count_if(applies & ~condition.eqNullSafe(True))
    )


def not_null(name: str, column: str) -> Rule:
    return expect(name, F.col(column).isNotNull())


def between(name: str, column: str, min_value: float, max_value: float) -> Rule:
    """Expect non-null values to be between `min_value` and `max_value`, inclusive."""
    return expect(
        name, F.col(column).between(min_value, max_value), F.col(column).isNotNull()
    )


def matches(name: str, column: str, pattern: str) -> Rule:
    """Expect non-null values to fully match `pattern`."""
    return expect(name, is_full_match(column, pattern), F.col(column).isNotNull())


def in_set(name: str, column: str, allowed: Sequence[str]) -> Rule:
    """Expect non-null values to be in `allowed`."""
    return expect(name, F.col(column).isin(*allowed), F.col(column).isNotNull())


def unique(name: str, column: str) -> Rule:
    """Expect non-null values to be unique. Every row with a duplicated value fails."""
    value_count = F.col("count")
    duplicate_count = F.when(F.col(column).isNotNull() & (value_count > 1), value_count)
    return Rule(
        name,
        sum_or_zero(value_count),
        sum_or_zero(duplicate_count),
        per_value_of=column,
    )


def row_count_between(
    name: str, min_rows: int, max_rows: int | None, batch_rows: int | None = None
) -> Rule:
    """Expect `min_rows` to `max_rows` rows (None for no upper limit). An out-of-range count is one failure.

    If `batch_rows` is given, it is checked instead of the table's row count, which only ever grows.
    """
    row_count = F.count("*") if batch_rows is None else F.lit(batch_rows).cast("long")
    return Rule(
        name,
        row_count,
        (
            row_count < min_rows
            if max_rows is None
            else ~row_count.between(min_rows, max_rows)
        ).cast("long"),
    )


def total_equals(name: str, column: str, expected: float, tolerance: float = 0) -> Rule:
    """Expect the column to sum to `expected` within a relative `tolerance`. A mismatch is one failure."""
    exceeds_tolerance = F.abs(sum_or_zero(column) - expected) > tolerance * abs(
        expected
    )
    return Rule(name, F.count("*"), exceeds_tolerance.cast("long"))


def evaluate(
    df: DataFrame, rules: Sequence[Rule], layer: str, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate `rules` and return one row per rule, for the whole table or for each `by` group.

    The output columns are `by`, `layer`, `rule`, `evaluated`, `failed`, `success` and `row_count` (the size
    of the table or group).
    """
    grains = dict.fromkeys(rule.per_value_of for rule in rules)
    result_dfs = (
        _evaluate_rule_group(
            df, [rule for rule in rules if rule.per_value_of == grain], grain, by
        )
        for grain in grains
    )
    return reduce(DataFrame.unionByName, result_dfs).select(
        *by,
        F.lit(layer).alias("layer"),
        "rule",
        "evaluated",
        "failed",
        (F.col("failed") == 0).alias("success"),
        "row_count",
    )


def _evaluate_rule_group(
    df: DataFrame, rules: Sequence[Rule], per_value_of: str | None, by: Sequence[str]
) -> DataFrame:
    row_count = F.count("*")
    if per_value_of:
        df = _value_counts(df, per_value_of, by)
        row_count = sum_or_zero("count")
    results = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            rule.evaluated.alias("evaluated"),
            rule.failed.alias("failed"),
        )
        for rule in rules
    )
    aggregated = df.groupBy(*by).agg(
        row_count.alias("row_count"), F.array(*results).alias("results")
    )
    return aggregated.select(*by, "row_count", F.inline("results"))


def _value_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Count rows per distinct value. Struct keys are wide, so large inputs shuffle only their possible duplicates."""
    keys = [*by, column]
    if fits_broadcast(df) or not isinstance(
        df.select(column).schema[0].dataType, StructType
    ):
        return df.groupBy(keys).count()
    possible_duplicates, unique_rows = split_possible_duplicates(df, keys)
    return (
        possible_duplicates.groupBy(keys)
        .count()
        .union(unique_rows.select(*keys, F.lit(1)))
    )
