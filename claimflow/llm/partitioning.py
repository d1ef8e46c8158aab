"""Recursive partitioning of points into overlapping shards small enough for a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.resources import materialize_compressed
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialized, release

Model = TypeVar("Model")


@contextmanager
def split_shards(
    points: DataFrame,
    value_column: str,
    max_rows: int,
    sample_rows: int,
    fit: Callable[[pa.Table, int], Model | None],
    route: Callable[[Model, pa.Table], tuple[np.ndarray, np.ndarray]],
) -> Iterator[DataFrame]:
    """Recursively split oversized shards and yield a DataFrame with one row per point and final `shard`.

    `points` must have a long `shard` column with the initial assignment. For each shard over `max_rows` rows,
    `fit` receives about `sample_rows` rows, sampled by hashing the distinct values in `value_column`, and the
    shard size. It returns a model, or None if the shard is too dense to be worth splitting. `route` receives
    the model and a block of about `max_rows` rows, and returns row indices and their child shards; a row may
    go to several. No task loads an entire oversized shard, and no points or models are collected to the
    driver. The materialized shards are released when the context exits.
    """
    leaf_dfs, materialized_dfs = [], []
    try:
        while (
            models := fit_large_shards(points, value_column, max_rows, sample_rows, fit)
        ) is not None:
            leaf_dfs.append(
                join_lookup(points, models.select("shard"), "shard", "left_anti")
            )
            points = materialize_compressed(
                route_points(points, models, value_column, max_rows, route)
            )
            materialized_dfs += [models, points]
        yield reduce(lambda acc, df: acc.unionByName(df), leaf_dfs, points)
    finally:
        release(*materialized_dfs)


def fit_large_shards(
    points: DataFrame, value_column: str, max_rows: int, sample_rows: int, fit: Callable
) -> DataFrame | None:
    """Fit shards over `max_rows` rows. Return materialized (`shard`, `size`, `model`) rows, or None if no model is fitted."""
    shard_sizes = (
        points.groupBy("shard")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > max_rows)
    )
    with materialized(shard_sizes) as large_shards:
        if large_shards.isEmpty():
            return None
        models = materialize_compressed(
            _fit_shard_models(
                _with_sampling_key(points, large_shards, value_column).where(
                    F.col("lot") < sample_rows
                ),
                fit,
            )
        )
    if models.isEmpty():
        release(models)
        return None
    return models


def route_points(
    points: DataFrame,
    models: DataFrame,
    value_column: str,
    block_rows: int,
    route: Callable,
) -> DataFrame:
    """Return one row per point and child `shard` assigned by `route`. Shards without a model are excluded."""
    columns = points.columns

    def route_block(block: pa.Table, model_table: pa.Table) -> pa.Table:
        if not block.num_rows:
            return block.select(columns).append_column(
                "child", pa.array([], pa.int64())
            )
        row_indices, child_ids = route(
            cloudpickle.loads(model_table["model"][0].as_py()), block
        )
        return (
            block.select(columns)
            .take(row_indices)
            .append_column("child", pa.array(child_ids, pa.int64()))
        )

    blocks = _with_sampling_key(points, models, value_column).select(
        *columns, F.floor(F.col("lot") / block_rows).alias("block")
    )
    block_ids = F.explode(
        F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block_rows))
    )
    replicated_models = join_lookup(
        models.select("shard", block_ids.alias("block")).repartition("shard", "block"),
        models,
        "shard",
    )
    cogrouped = blocks.groupBy("shard", "block").cogroup(
        replicated_models.select(
            F.col("shard").alias("parent"), F.col("block").alias("part"), "model"
        ).groupBy("parent", "part")
    )
    routed_df = cogrouped.applyInArrow(
        route_block, points.withColumn("child", F.col("shard")).schema
    )
    return routed_df.withColumn("shard", F.xxhash64("shard", "child")).drop("child")


def _with_sampling_key(
    points: DataFrame, shard_sizes: DataFrame, value_column: str
) -> DataFrame:
    """Filter to the given shards and add a deterministic sampling key `lot`, uniform over [0, shard `size`)."""
    joined_df = join_lookup(points, shard_sizes.select("shard", "size"), "shard")
    return joined_df.withColumn(
        "lot", F.pmod(F.xxhash64(value_column, "shard"), F.col("size"))
    )


def _fit_shard_models(sample: DataFrame, fit: Callable) -> DataFrame:
    def fit_shard(table: pa.Table) -> pa.Table:
        model = fit(table, table["size"][0].as_py())
        model_row = (
            table.select(["shard", "size"])
            .slice(0, 1)
            .append_column("model", [[cloudpickle.dumps(model)]])
        )
        return model_row.slice(0, 0) if model is None else model_row

    return sample.groupBy("shard").applyInArrow(
        fit_shard, "shard long, size long, model binary"
    )
