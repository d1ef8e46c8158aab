"""Approximate all-pairs similarity search: shard, build graphs, merge adjacency lists, range search, verify.

Only verification reads full vectors, and only for nodes in a candidate pair; all other stages shuffle int8
sketches. Each stage is materialized and the previous one released, so no two large shuffles are on disk at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import to_bytes_and_offsets, to_list_array, union_sets
from claimflow.llm.proximity_graph import (
    NONE,
    ProximityGraph,
    compute_dot_products,
    build_padded_matrix,
)
from claimflow.llm.resources import materialize_compressed
from claimflow.llm.vector_masses import find_balls, link_ball_members
from claimflow.llm.vector_shards import NO_BALL, cluster_shards, assign_slices
from claimflow.llm.vector_sketches import to_unit_vectors, min_sketch_cosine
from claimflow.operators.lookup import join_lookup
from claimflow.session import SHUFFLE_PARTITIONS
from claimflow.storage.scratch import release

_DENSE_CLUSTER_MIN_SLICES = 2
_PLACEMENT_COLUMNS = ("shard", "slice", "first", "end", "slices")
# Identifies two slices of a shard that are searched against each other. A slice can be paired with itself.
_SLICE_PAIR_KEYS = ("shard", "low", "high")


@dataclass(frozen=True)
class IndexSettings:
    """Shards per vector, vectors per graph, edges per vertex, search beam width, and recall audit settings."""

    overlap: int = 3
    slice_size: int = 1024
    degree: int = 16
    beam: int = 12
    audit_probes: int = 2048
    min_recall: float = 0.95


def search_links(
    nodes: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return a materialized table of linked nodes, each row with a partial `links` count and a connected `root`.

    A node can have several output rows. Each input `node` needs its `vector`, its `sketch`, the vector's hash
    as `mark`, and its number of copies as `weight`.
    """
    with cluster_shards(
        nodes, threshold, settings.overlap, settings.slice_size
    ) as shards:
        balls = find_balls(
            shards, threshold, _DENSE_CLUSTER_MIN_SLICES * settings.slice_size
        )
        adjacency = _build_merged_adjacency(
            assign_slices(shards, balls, settings.slice_size), threshold, settings
        )
        graph = materialize_compressed(
            nodes.select("node", "mark", "sketch").join(adjacency, "node")
        )

    def search(table: pa.Table) -> pa.Table:
        return _find_candidates(table, threshold, settings.beam)

    def verify(table: pa.Table) -> pa.Table:
        return _verify_candidates(table, threshold)

    candidates = materialize_compressed(
        _apply_per_group(
            _explode_slice_pairs(graph),
            _SLICE_PAIR_KEYS,
            search,
            f"{_long_columns_ddl('node', *_SLICE_PAIR_KEYS)}, partners binary",
        )
    )
    release(graph)
    candidate_vectors = join_lookup(
        candidates, nodes.select("node", "weight", "vector"), "node"
    )
    links = materialize_compressed(
        _apply_per_group(
            candidate_vectors,
            _SLICE_PAIR_KEYS,
            verify,
            _long_columns_ddl("node", "links", "root"),
        ).unionByName(link_ball_members(balls))
    )
    release(candidates, balls)
    return links


def to_scaled_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the `vector` column as a float64 matrix, each row scaled by a power of two so squares cannot overflow."""
    column = table["vector"]
    values = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).flatten()
    matrix = values.to_numpy().astype(np.float64).reshape(table.num_rows, -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _build_merged_adjacency(
    placements: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return each node with its slice assignments (`places`) and its `neighbours` merged across those slices."""

    def build_slice_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("turn")
        edges = ProximityGraph.build(
            to_unit_vectors(table),
            min_sketch_cosine(table, threshold),
            settings.degree,
            settings.beam,
        ).edges
        neighbours = to_list_array(
            table["node"].to_numpy()[edges[edges != NONE]], (edges != NONE).sum(axis=1)
        )
        return table.select(["node", "ball", *_PLACEMENT_COLUMNS]).append_column(
            "neighbours", neighbours
        )

    # Use a different insertion order per shard, so one shard's graph can supply edges that another misses.
    members = placements.select(
        "node",
        "ball",
        *_PLACEMENT_COLUMNS,
        "sketch",
        F.xxhash64("mark", "shard").alias("turn"),
    )
    schema = f"{_long_columns_ddl('node', 'ball', *_PLACEMENT_COLUMNS)}, neighbours array<long>"
    return (
        _apply_per_group(members, ("shard", "slice"), build_slice_graph, schema)
        .groupBy("node")
        .agg(
            F.min("ball").alias("ball"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_list("neighbours")))
            ).alias("neighbours"),
            F.collect_list(F.struct(*_PLACEMENT_COLUMNS)).alias("places"),
        )
    )


def _explode_slice_pairs(graph: DataFrame) -> DataFrame:
    """Explode each node into one row per slice pair it takes part in."""
    # A ball's slices pair with all other slices (starting at its `end` and wrapping around), but not with each other.
    num_skipped = F.when(
        F.col("ball") != NO_BALL, F.col("end") - F.col("first")
    ).otherwise(0)
    other_slices = F.when(
        num_skipped < F.col("slices"),
        F.sequence("end", F.col("end") + F.col("slices") - num_skipped - 1),
    )
    placements = graph.select(
        "*", F.col("places.shard").alias("shards"), F.inline("places")
    ).drop("places")
    pairs = placements.withColumn("other", F.explode(other_slices)).withColumn(
        "other", F.col("other") % F.col("slices")
    )
    pairs = pairs.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )
    return pairs.select(
        *_SLICE_PAIR_KEYS, "slice", "shards", "node", "mark", "sketch", "neighbours"
    )


def _find_candidates(table: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Return the nodes with candidate links in a slice pair. A link is kept only in the first shard its nodes share.

    Links are never expanded into rows: `partners` is a bitmap over the returned nodes, ordered by node id.
    """
    table = table.sort_by("mark").combine_chunks()
    unit_vectors = to_unit_vectors(table)
    min_cosine = min_sketch_cosine(table, threshold)
    slices = table["slice"].to_numpy()
    low = table["low"][0].as_py()
    high = table["high"][0].as_py()
    is_candidate = np.zeros((table.num_rows, table.num_rows), bool)
    for query_slice, target_slice in {(low, high), (high, low)}:
        queries = np.flatnonzero(slices == query_slice)
        vertices = np.flatnonzero(slices == target_slice)
        if len(queries) and len(vertices):
            graph = ProximityGraph(
                unit_vectors[vertices],
                _edges_among(table, vertices, vertices),
                min_cosine,
            )
            for left, right in graph.range_search(
                unit_vectors[queries],
                _edges_among(table, queries, vertices),
                beam_width,
            ):
                is_candidate[queries[left], vertices[right]] = True

    is_candidate = np.triu(is_candidate | is_candidate.T, 1)
    shards = pc.list_flatten(table["shards"]).to_numpy()
    row_indices = pc.list_parent_indices(table["shards"]).to_numpy()
    for earlier_shard in np.unique(shards[shards < table["shard"][0].as_py()]):
        is_candidate[
            np.ix_(
                row_indices[shards == earlier_shard],
                row_indices[shards == earlier_shard],
            )
        ] = False
    endpoints = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    endpoints = endpoints[np.argsort(table["node"].to_numpy()[endpoints])]
    partners = pa.array(
        map(bytes, np.packbits(is_candidate[np.ix_(endpoints, endpoints)], axis=1)),
        pa.binary(),
    )
    return (
        table.select(["node", *_SLICE_PAIR_KEYS])
        .take(endpoints)
        .append_column("partners", partners)
    )


def _verify_candidates(table: pa.Table, threshold: float) -> pa.Table:
    """Verify a slice pair's candidates in float64, and return link counts and a spanning forest of the matches."""
    table = table.sort_by("node")
    bitmaps = to_bytes_and_offsets(table["partners"].combine_chunks())[0].reshape(
        table.num_rows, -1
    )
    left, right = np.nonzero(np.unpackbits(bitmaps, axis=1))
    matrix = to_scaled_matrix(table)
    norms = np.linalg.norm(matrix, axis=1)
    is_match = (
        compute_dot_products(matrix, left, matrix, right) / (norms[left] * norms[right])
        >= threshold
    )
    left, right = left[is_match], right[is_match]

    nodes = table["node"].to_numpy()
    weights = table["weight"].to_numpy()
    roots = np.arange(table.num_rows)
    link_counts = np.zeros(table.num_rows, np.int64)
    np.add.at(link_counts, left, weights[right])
    np.add.at(link_counts, right, weights[left])
    union_sets(roots, left, right)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _edges_among(
    table: pa.Table, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each source's merged neighbours that are in `targets`, as indices into `targets`."""
    neighbours = table["neighbours"].take(sources)
    target_indices = (
        pc.index_in(pc.list_flatten(neighbours), table["node"].take(targets))
        .fill_null(NONE)
        .to_numpy()
    )
    source_indices = pc.list_parent_indices(neighbours).to_numpy()
    return -np.sort(
        -build_padded_matrix(
            source_indices[target_indices != NONE],
            target_indices[target_indices != NONE],
            len(sources),
        ),
        axis=1,
    )


def _apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` per group. Groups are CPU-heavy for their size, so fix the partition count to prevent coalescing."""
    num_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
    return (
        df.repartition(num_partitions, *keys).groupBy(*keys).applyInArrow(func, schema)
    )


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)
