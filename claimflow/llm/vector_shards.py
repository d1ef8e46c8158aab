"""Partition vectors into overlapping shards by assigning each to its few nearest k-means centroids."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.partitioning import split_shards
from claimflow.llm.vector_sketches import to_unit_vectors, min_sketch_cosine
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialize

# Centroids are fitted on about this many vectors from the shard being split. Every vector is then assigned.
FIT_SAMPLE_SIZE = 8192
NO_BALL = -1

_MIN_SAMPLES_PER_CENTROID = 8
_K_MEANS_ITERATIONS = 8
_ROWS_PER_BLOCK = 512


def cluster_shards(
    nodes: DataFrame, threshold: float, overlap: int, slice_size: int
) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding one row per `node` and `shard`, with its `mark`, `weight` and `sketch`.

    Large shards are clustered recursively. Splitting a dense cluster of near-duplicates would lose links, so
    such a cluster counts as one vector when fitting centroids, and its shards may stay large.
    """

    def fit_centroids(sample: pa.Table, shard_size: int) -> np.ndarray | None:
        vectors = to_unit_vectors(sample.sort_by("mark"))
        deduplicated = vectors[
            _first_occurrence_mask(vectors, min_sketch_cosine(sample, threshold))
        ]
        target_count = math.ceil(
            1.5 * overlap * shard_size * len(deduplicated) / len(vectors) / slice_size
        )
        num_centroids = min(
            target_count, len(deduplicated) // _MIN_SAMPLES_PER_CENTROID
        )
        if num_centroids < 2 * overlap:
            return None
        centroids = _k_means(deduplicated, num_centroids)
        return (
            centroids
            if np.bincount(
                _find_nearest_centroids(deduplicated, centroids, overlap).ravel()
            ).max()
            < 0.9 * len(deduplicated)
            else None
        )

    def assign_to_centroids(
        centroids: np.ndarray, table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        nearest = _find_nearest_centroids(to_unit_vectors(table), centroids, overlap)
        return np.repeat(np.arange(table.num_rows), overlap), nearest.ravel()

    points = nodes.select(
        "node",
        "mark",
        "weight",
        "sketch",
        F.length("sketch").cast("long").alias("shard"),
    )
    return split_shards(
        points,
        "mark",
        (overlap + 1) * slice_size,
        FIT_SAMPLE_SIZE,
        fit_centroids,
        assign_to_centroids,
    )


def assign_slices(shards: DataFrame, balls: DataFrame, slice_size: int) -> DataFrame:
    """Add `ball` and `slice` to `shards`, hash-partitioning each shard into slices of about `slice_size` rows.

    Each ball gets dedicated slices, as do the nodes outside any ball. These are numbered from `first` to
    `end` (exclusive), and `slices` is the shard's total slice count.
    """
    shards = join_lookup(shards, balls.select("node", "ball"), "node", "left").fillna(
        {"ball": NO_BALL}
    )
    slice_counts = shards.groupBy("shard", "ball").agg(
        F.ceil(F.count("*") / slice_size).alias("own")
    )
    shard_window = Window.partitionBy("shard")
    num_slices = F.col("own")
    end = F.sum(num_slices).over(shard_window.orderBy("ball"))
    ranges = materialize(
        slice_counts.withColumns(
            {
                "first": end - num_slices,
                "end": end,
                "slices": F.sum(num_slices).over(shard_window),
            }
        )
    )
    slice_id = F.col("first") + F.pmod(F.xxhash64("shard", "mark"), num_slices)
    return join_lookup(shards, ranges, ["shard", "ball"]).withColumn("slice", slice_id)


def _first_occurrence_mask(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    is_first = np.ones(len(vectors), bool)
    for start in range(0, len(vectors), _ROWS_PER_BLOCK):
        end = start + _ROWS_PER_BLOCK
        is_first[start:end] = ~np.tril(
            vectors[start:end] @ vectors[:end].T >= min_cosine, start - 1
        ).any(axis=1)
    return is_first


def _k_means(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = vectors[:num_centroids].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    blocks = np.array_split(vectors, math.ceil(len(vectors) / _ROWS_PER_BLOCK))
    return np.vstack(
        [
            np.argpartition(-block @ centroids.T, k - 1, axis=1)[:, :k].copy()
            for block in blocks
        ]
    )
