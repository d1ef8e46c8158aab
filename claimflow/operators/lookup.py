"""Skew-aware joins to lookup tables such as registries, code lists and aggregates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import lookup_constant
from claimflow.operators.layout import (
    fits_broadcast,
    find_heavy_keys,
    unused_column_name,
)
from claimflow.session import SHUFFLE_PARTITIONS


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    heavy: Mapping[int, float] | None = None,
) -> DataFrame:
    """Join `df` to `lookup` with an inner, left, semi or anti join.

    `lookup` must have at most one row per key and no more rows than its source. If its files are under
    `spark.claimflow.broadcastBytes`, it is broadcast to avoid shuffling `df`. Otherwise, skewed keys
    (including null) are salted across all tasks in proportion to their row counts, which adds at most one
    replicated lookup row per task. Callers that join the same `df` repeatedly can pass its precomputed
    skewed keys as `heavy`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    if heavy is None:
        heavy = find_heavy_keys(df, keys)
    if not heavy:
        return df.join(lookup, keys, how)
    rows_per_salt = sum(heavy.values()) / SHUFFLE_PARTITIONS.of(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    salt_counts = {key: math.ceil(size / rows_per_salt) for key, size in heavy.items()}
    num_salts = F.when(
        key_hash.isin(*heavy), lookup_constant(salt_counts, key_hash)
    ).otherwise(1)
    # Salting by partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
    salt_col = unused_column_name("salt", df, lookup)
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)
