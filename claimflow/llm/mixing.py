"""Weighted upsampling and downsampling of sources for a training mix. No Python runs on the executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.columns import quote_columns, word_count
from claimflow.operators.layout import unused_column_name
from claimflow.operators.lookup import join_lookup
from claimflow.operators.numbering import with_row_numbers
from claimflow.storage.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weights:
    """Assign weights by source name, using `default` for unlisted sources. A None key matches the null source."""
    _check_weights([*weights.values(), default])

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_exprs, F.lit(float(default)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign `weights` round-robin to sources sorted in code-point order, nulls last."""
    _check_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_row_numbers(
            sources, [F.col("source").asc_nulls_last()], "rank"
        )
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        return ranked_df.withColumn(
            "weight", F.get(weight_array, (F.col("rank") % len(weights)).cast("int"))
        ).drop("rank")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    A total of `budget` times the corpus size is allocated to sources by weight. Each target is capped at
    `max_repeats` times the source size, and the excess is redistributed. With rate = target / source size,
    a document gets floor(rate) copies, plus one with probability equal to the fractional part. Sampling
    hashes the id and `seed`, so results are deterministic regardless of partitioning.

    `size` defaults to the word count of the `text` column; null sizes count as 0. Null is treated as its own
    source, and sources of size 0 get no copies. Rows with the same id, including null, share a random value.
    Existing columns with the four output names are overwritten. Empty input returns an empty DataFrame.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("neither the budget nor the most repeats can be negative")
    size = F.coalesce(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    doc_sizes = docs.select(
        F.col(source_column).cast("string").alias("source"), size.alias("size")
    )
    sources = materialize(
        weights(
            materialize(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
    )

    join_key = unused_column_name("source", docs)
    allocation_column = unused_column_name("share", docs)
    allocation = F.struct(
        "source_size",
        _compute_target_size(sources, budget, max_repeats).alias("target"),
    )
    allocations_df = sources.select(
        _null_safe_key("source").alias(join_key), allocation.alias(allocation_column)
    )
    source_size = F.col(allocation_column).source_size
    target = F.col(allocation_column).target
    rate = F.least(
        F.coalesce(F.try_divide(target, source_size), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    random_value = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) / float(
        2**53
    )
    copies = F.floor(rate) + (random_value < rate - F.floor(rate)).cast("long")
    joined_df = join_lookup(
        docs.withColumn(join_key, _null_safe_key(source_column)),
        allocations_df,
        join_key,
    ).select(*quote_columns(docs.columns), allocation_column)
    output_columns = {
        "size": size,
        "source_size": source_size,
        "target": target,
        "copies": copies,
    }
    return joined_df.withColumns(output_columns).drop(allocation_column)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row from `plan_mix` `copies` times, adding a one-based `copy` index."""
    return plan.where(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _compute_target_size(
    sources: DataFrame, budget: float, max_repeats: float
) -> Column:
    """Compute target sizes by water-filling until no more sources hit their cap. Each iteration collects one row."""
    size_cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = size_cap <= weight * size_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(size_cap, weight * size_per_weight)
        size_per_weight = (budget * total_size - (capped_size or 0.0)) / uncapped_weight
        prev_num_capped = num_capped


def _null_safe_key(source_column: str) -> Column:
    """Build a null-safe join key from the source column."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")
    )


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be given, finite and not negative")
