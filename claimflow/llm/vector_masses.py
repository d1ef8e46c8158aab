"""Handle dense clusters of near-duplicate vectors that are too large for pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centroid are all linked to each
other. The links inside such a ball can therefore be counted without comparing any pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.partitioning import fit_large_shards, route_points
from claimflow.llm.resources import materialize_compressed
from claimflow.llm.vector_sketches import max_angle_errors, to_unit_vectors
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import release

# Approximate sample size per large shard for finding dense clusters. Every vector in the shard is then tested.
DENSE_CLUSTER_SAMPLE_SIZE = 2048

_MIN_SAMPLES_PER_DENSE_CLUSTER = 4
# Margin in radians subtracted from the ball radius, so rounding errors cannot link a pair below the threshold.
_ANGLE_MARGIN = 1e-6


def find_balls(shards: DataFrame, threshold: float, least_size: int) -> DataFrame:
    """Return `node`, `weight` and one `ball` for each core node of a cluster of over `least_size` linked vectors.

    Each large shard is searched independently, so a cluster is found even if it is a tiny fraction of the corpus.
    """
    radius = np.arccos(threshold) / 2 - _ANGLE_MARGIN

    def fit(sample: pa.Table, total_rows: int) -> np.ndarray | None:
        centroids = _find_dense_centroids(
            to_unit_vectors(sample.sort_by("mark"), np.float64),
            least_size / total_rows,
            threshold,
        )
        return np.array(centroids) if centroids else None

    def route(centroids: np.ndarray, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        angles = np.arccos(
            np.clip(to_unit_vectors(table, np.float64) @ centroids.T, -1, 1)
        )
        return np.nonzero(angles + max_angle_errors(table)[:, None] <= radius)

    models = fit_large_shards(
        shards, "mark", least_size, DENSE_CLUSTER_SAMPLE_SIZE, fit
    )
    if models is None:
        return shards.sparkSession.range(0).select(
            *(F.col("id").alias(name) for name in ("node", "weight", "ball"))
        )
    members = route_points(shards, models, "mark", least_size, route)
    balls = materialize_compressed(
        members.groupBy("node", "weight").agg(F.min("shard").alias("ball"))
    )
    release(models)
    return balls


def link_ball_members(balls: DataFrame) -> DataFrame:
    """Return each `node` with its number of `links` to the rest of its ball and the ball's shared `root`."""
    totals = balls.groupBy("ball").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    return join_lookup(balls, totals, "ball").select(
        "node", (F.col("total") - F.col("weight")).alias("links"), "root"
    )


def _find_dense_centroids(
    unit_vectors: np.ndarray, min_fraction: float, threshold: float
) -> list[np.ndarray]:
    """Return the normalized centroid of each cluster of linked vectors holding over `min_fraction` of the input."""
    centroids = []
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    while (degrees := adjacency.sum(axis=1)).max() > max(
        min_fraction * len(unit_vectors), _MIN_SAMPLES_PER_DENSE_CLUSTER
    ):
        is_member = adjacency[degrees.argmax()].copy()
        vector_sum = unit_vectors[is_member].sum(axis=0)
        centroids.append(vector_sum / np.linalg.norm(vector_sum))
        adjacency[is_member] = adjacency[:, is_member] = False
    return centroids
