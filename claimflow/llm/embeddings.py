"""Near-duplicate vector detection using range search over a robust-pruned graph.

1. Deduplicate identical vectors into weighted nodes, each with a sketch quantized to one byte per dimension.
2. Partition the sketches into overlapping cluster shards. If a tight cluster of near-duplicates would fill
   several graphs, count its internal links using the triangle inequality instead of searching for them.
3. Build a graph for each slice of a shard, one task per slice, and merge each node's adjacency lists.
4. Query every slice of a shard with each of the shard's nodes, widening the radius by the quantization error.
   Verify candidates on the full vectors in double precision. Tasks return counts and a spanning forest, never pairs.
5. Estimate recall by comparing a sample of nodes against all nodes by brute force. If recall is too low,
   retry the search with more overlap and a wider beam.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.columns import wide_hash
from claimflow.llm.resources import limit_arrow_batches, materialize_compressed
from claimflow.llm.vector_search import IndexSettings, to_scaled_matrix, search_links
from claimflow.llm.vector_sketches import quantize_vector
from claimflow.operators.components import connected_components
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import release

THRESHOLD = 0.95
DEFAULT_INDEX = IndexSettings()

_MAX_ATTEMPTS = 4
_PROBES_PER_BATCH = 128


class VectorGroups(NamedTuple):
    """Search results and the `recall` measured on the audit probes, which is 1 if the probes have no links."""

    rows: DataFrame
    recall: float


class LowRecallError(RuntimeError):
    """Raised when recall is still below the required minimum after the last search attempt."""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    index: IndexSettings = DEFAULT_INDEX,
) -> VectorGroups:
    """Group near-duplicate vectors, returning each row's id with `n_links`, `component_id` and `kept`.

    Two rows are linked if the search finds the pair and their cosine similarity is at least `threshold`. There
    are no false positives and no limit on links per row. `component_id` is the minimum id in the row's
    connected component, and `kept` is true if the row has that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Each input row produces one output row, and duplicate rows link to each
    other. A group with only null ids has a null `component_id`. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit_arrow_batches(vectors.sparkSession)
    rows = _with_vector_key(vectors, id_column, vector_column)
    grouped = rows.where(F.col("key").isNotNull()).groupBy("key")
    nodes = materialize_compressed(
        grouped.agg(
            F.min("id").alias("id"),
            F.count("*").alias("weight"),
            F.any_value("vector").alias("vector"),
        )
        .withColumns({"mark": F.xxhash64("key"), "sketch": quantize_vector("vector")})
        .withColumn("node", F.monotonically_increasing_id())
    )
    matches, recall = _search_with_recall_check(nodes, threshold, index)

    counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        matches.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    )
    members = join_lookup(
        nodes.drop("vector", "sketch"),
        materialize_compressed(counts.join(components, "node")),
        "node",
        "left",
    )
    members = materialize_compressed(
        members.where(F.col("links").isNotNull() | (F.col("weight") > 1))
    )
    members = members.withColumn("component", F.coalesce("component", "node"))
    min_ids = members.groupBy("component").agg(F.min("id").alias("leader"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("weight") - 1
    groups = materialize_compressed(
        join_lookup(members, min_ids, "component").select(
            "key", n_links.alias("n_links"), "leader"
        )
    )
    release(nodes, matches)

    component_id = F.coalesce("leader", "id")
    result = join_lookup(rows.select("id", "key"), groups, "key", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )
    return VectorGroups(result, recall)


def _with_vector_key(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id`, `vector` and a hash `key` shared by identical vectors. The key is null for zero or invalid ones."""
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("vector", lambda value: value != 0)
    return rows.withColumn(
        "key",
        F.when(is_valid, wide_hash(F.col("vector"), F.struct(F.lit(1), "vector"))),
    )


def _search_with_recall_check(
    nodes: DataFrame, threshold: float, index: IndexSettings
) -> tuple[DataFrame, float]:
    """Search for links, retrying with wider settings while recall is below `index.min_recall`.

    The search has no false positives, so recall is the ratio of found to true link counts. The lower of the
    micro- and macro-averaged recall over the probes is used, because a large group dominates the link count
    and would hide missed pairs.
    """
    probes = (
        nodes.orderBy("mark")
        .limit(index.audit_probes)
        .select("node", "vector")
        .toArrow()
    )
    expected = _count_true_links(nodes, probes, threshold)
    for _ in range(_MAX_ATTEMPTS):
        matches = search_links(nodes, threshold, index)
        probe_counts = (
            matches.where(F.col("node").isin(*expected))
            .groupBy("node")
            .agg(F.sum("links"))
        )
        actual = dict(probe_counts.collect()) if expected else {}
        recalls = [actual.get(node, 0) / n_links for node, n_links in expected.items()]
        recall = (
            min(
                sum(actual.values()) / sum(expected.values()),
                sum(recalls) / len(recalls),
            )
            if expected
            else 1.0
        )
        if recall >= index.min_recall:
            return matches, recall
        release(matches)
        index = replace(
            index,
            overlap=index.overlap + 2,
            degree=index.degree + 8,
            beam=2 * index.beam,
        )
    raise LowRecallError(
        f"the search found {recall:.1%} of the audited links, and {index.min_recall:.1%} are required"
    )


def _count_true_links(
    nodes: DataFrame, probes: pa.Table, threshold: float
) -> dict[int, int]:
    """Count each probe's links by brute force, omitting probes with no links."""

    def filter_by_dim(
        rows: pa.Table | pa.RecordBatch, dim: int
    ) -> pa.Table | pa.RecordBatch:
        return rows.filter(pc.equal(pc.list_value_length(rows["vector"]), dim))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in pc.unique(pc.list_value_length(batch["vector"])).to_pylist():
                block = filter_by_dim(batch, dim)
                matrix = to_scaled_matrix(block)
                for probe_batch in (
                    filter_by_dim(probes, dim)
                    .combine_chunks()
                    .to_batches(_PROBES_PER_BATCH)
                ):
                    queries = to_scaled_matrix(probe_batch)
                    probe_ids = probe_batch["node"].to_numpy()
                    norms = np.outer(
                        np.linalg.norm(queries, axis=1), np.linalg.norm(matrix, axis=1)
                    )
                    linked = (queries @ matrix.T / norms >= threshold) & (
                        probe_ids[:, None] != block["node"].to_numpy()
                    )
                    n_links = linked @ block["weight"].to_numpy()
                    yield pa.record_batch(
                        {"node": probe_ids[n_links > 0], "links": n_links[n_links > 0]}
                    )

    partial_counts = nodes.select("node", "weight", "vector").mapInArrow(
        count_links, "node long, links long"
    )
    return dict(partial_counts.groupBy("node").agg(F.sum("links")).collect())
