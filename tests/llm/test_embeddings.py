import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimflow.llm.embeddings import IndexSettings, find_near_duplicate_vectors
from claimflow.llm.proximity_graph import NONE, ProximityGraph, robust_prune
from claimflow.llm.vector_masses import find_balls
from claimflow.llm.vector_sketches import (
    max_angle_errors,
    to_unit_vectors,
    quantize_vector,
)
from tests.compare import collect_columns, collect_rows
from tests.llm import brute_force
from tests.llm.helpers import frame, with_colliding_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


@pytest.fixture(scope="module")
def cloud():
    """Generate random vectors, neighbors on both sides of the threshold, exact duplicates and a dense cluster.

    The cluster holds a third of the vectors and has a tight core with a sparser boundary.
    """
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1000, 48))
    neighbors = base[:400] + 0.3 * rng.normal(size=(400, 48))
    dense_cluster = base[-1] + np.linspace(0.05, 0.2, 700)[:, None] * rng.normal(
        size=(700, 48)
    )
    return np.vstack([base, neighbors, base[:20], dense_cluster, dense_cluster[:5]])


def unit_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_sketches(spark, vectors):
    df = frame(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    return df.select(
        F.col("vec_id").alias("node"), quantize_vector("embedding").alias("sketch")
    )


def search(spark, vectors, **settings):
    df = frame(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    groups = find_near_duplicate_vectors(df, index=IndexSettings(**settings))
    return np.array(collect_rows(groups.rows)), groups.recall


def test_robust_prune_drops_occluded_candidates():
    angles = np.radians([0, 30, 40, -35])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    assert robust_prune(
        vectors, np.array([0]), np.array([[2, 3, 1, 0, NONE]]), 3, 0.99
    ).tolist() == [[1, 3]]


def test_search_from_medoids_has_high_recall_despite_dense_cluster(cloud):
    vectors = unit_vectors(np.random.default_rng(1).permutation(cloud))
    graph = ProximityGraph.build(vectors, 0.95, 16, 12)
    found = np.zeros((len(vectors), len(vectors)), bool)
    for left, right in graph.range_search(
        vectors, np.full((len(vectors), 1), NONE), 12
    ):
        found[left, right] = True
    assert (
        found.diagonal().mean() > 0.9
        and found[brute_force.cosine_adjacency(vectors)].mean() > 0.99
    )


def test_no_false_positives_and_high_recall_across_shards_and_slices(spark, cloud):
    rows, recall = search(spark, cloud, slice_size=200)
    adjacency = brute_force.cosine_adjacency(cloud)
    true_degrees = adjacency.sum(axis=1)
    is_sparse = adjacency.sum(axis=1) < 5
    assert (rows[:, 1] <= true_degrees).all() and (
        rows[~is_sparse, 1] == true_degrees[~is_sparse]
    ).all()
    assert (
        rows[is_sparse, 1].sum() >= 0.97 * true_degrees[is_sparse].sum()
        and recall >= 0.97
    )
    assert (
        rows[:, 2]
        == brute_force.connected_components(list(range(len(cloud))), adjacency)
    ).mean() > 0.99
    assert (rows[:, 3] == (rows[:, 0] == rows[:, 2])).all()


def test_quantization_error_is_bounded_at_any_scale(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_cauchy(size=(300, 96))
    sketches = (
        make_sketches(spark, vectors * 10.0 ** rng.integers(-300, 300, size=(300, 1)))
        .toArrow()
        .sort_by("node")
    )
    angles = np.arccos(
        np.minimum(
            (to_unit_vectors(sketches, np.float64) * unit_vectors(vectors)).sum(axis=1),
            1,
        )
    )
    assert (angles <= max_angle_errors(sketches)).all() and max_angle_errors(
        sketches
    ).max() < 0.04


def test_find_balls_detects_clique_in_small_fraction_of_dataset(spark, cloud):
    cloud_df = make_sketches(spark, cloud).withColumn("shard", F.lit(-1).cast("long"))
    filler_df = spark.range(len(cloud), 2_000_000).selectExpr(
        "id AS node", "X'7F' AS sketch", "id DIV 100 AS shard"
    )
    df = cloud_df.unionByName(filler_df).withColumns(
        {"mark": F.xxhash64("node"), "weight": F.lit(1).cast("long")}
    )
    balls_df = find_balls(df, 0.95, least_size=200)
    member_ids = collect_columns(balls_df, "node")
    assert (
        len(set(collect_columns(balls_df, "ball"))) == 1 and 350 < len(member_ids) < 700
    )
    assert brute_force.cosine_adjacency(cloud[member_ids]).sum() == len(member_ids) * (
        len(member_ids) - 1
    )


def test_borderline_pairs_are_verified_at_full_precision(spark):
    threshold_angle = np.arccos(0.95)
    angles = np.array(
        [0.1, 0.1 + threshold_angle - 1e-9, 2.0, 2.0 + threshold_angle + 1e-9]
    )
    rows, _ = search(spark, np.column_stack([np.cos(angles), np.sin(angles)]))
    assert rows[:, 1].tolist() == [1, 1, 0, 0] and rows[:, 2].tolist() == [0, 0, 2, 3]


def test_index_is_widened_when_recall_audit_fails(spark, cloud):
    rows, recall = search(spark, cloud[:1400], overlap=1, slice_size=150)
    assert (
        recall >= 0.95
        and rows[:, 1].sum() >= 0.95 * brute_force.cosine_adjacency(cloud[:1400]).sum()
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (21, [1.0, 0.0, 0.0]),
    ]
    df = find_near_duplicate_vectors(
        with_colliding_columns(
            frame(spark, rows, VECTOR_SCHEMA), "node", "vector", "kept"
        )
    ).rows
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert collect_rows(df) == [
        (None, 2, 20, False),
        *singletons,
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 0, 21, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(frame(spark, [], VECTOR_SCHEMA)).rows.collect()
        == []
    )
