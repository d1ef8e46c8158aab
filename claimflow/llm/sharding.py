"""A repeatable shuffle into shards of equal length, by a Feistel permutation of row numbers.

No Python runs in any task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.columns import quote_columns
from claimflow.operators.layout import unused_column_name
from claimflow.operators.numbering import with_row_numbers

_FEISTEL_ROUNDS = 6


def assign_shards(
    rows: DataFrame, shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """`rows` with their `shard`, from 0, and their `slot` in it, which counts from 0 without gaps.

    Rows are numbered by the columns `order`, nulls first, and the numbers are permuted. Position p is slot
    p // shards of shard p % shards, so the shards' lengths are at most one apart, and the same rows and
    `seed` give the same places however they are partitioned. Equal texts are scattered like any other rows.

    Every row gets a place of its own, a repeated one too; rows that tie in `order` share out their places
    in any way. Input columns with the two new names are replaced, and no rows give no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    position = unused_column_name("position", rows)
    numbered = with_row_numbers(rows, quote_columns(order), position)
    shuffled = numbered.withColumn(
        position, permute_index(F.col(position), numbered.count(), seed)
    )
    places = {
        "shard": (F.col(position) % shards).cast("int"),
        "slot": _int_divide(F.col(position), shards),
    }
    return shuffled.withColumns(places).drop(position)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet table, with a folder per shard.

    Many tasks write a large shard. Its files, in the order of their names, hold its rows in the order of slots.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def permute_index(number: Column, count: int, seed: int = 0) -> Column:
    """Where a pseudo-random permutation of 0 to `count` - 1 sends `number`.

    The network permutes the least square that holds `count` numbers (Black and Rogaway, 2002). A result
    outside the range is permuted again until it is inside. That walk meets each spare number at most once,
    so it always ends in time, and only about twice the root of `count` rows walk at all.
    """
    side = math.isqrt(max(count, 1) - 1) + 1

    def feistel_round(value: Column, round_no: Column) -> Column:
        left = _int_divide(value, side)
        right = value % side
        return (
            right * side
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_no, right), F.lit(side)))
            % side
        )

    def network(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, feistel_round
        )

    def walked(value: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.when(value < count, 0).otherwise(side * side - count)
        )
        return F.aggregate(
            steps,
            value,
            lambda now, _: F.when(now < count, now).otherwise(network(now)),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)),
        number.cast("long"),
        feistel_round,
        walked,
    )


def _int_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
