"""Community detection in a weighted graph."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import sum_or_zero
from claimflow.operators.layout import find_heavy_keys
from claimflow.operators.lookup import join_lookup
from claimflow.session import BROADCAST_BYTES
from claimflow.storage.scratch import materialize, release

# Each node skips one update per period. With fully synchronous updates, neighbours would swap labels forever.
_SKIP_PERIOD = 5
# Stop after this many consecutive iterations without a modularity gain, in case labels keep oscillating.
_MAX_STALLED_ROUNDS = 2 * _SKIP_PERIOD
# If moved nodes exceed this fraction of the total weight, a full recompute is cheaper than an incremental update.
_UNSETTLED_SHARE = 0.25
_STORED_BYTES_PER_NODE = 16


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected edge (`src`, `dst`, `weight`) in both directions."""
    return edges.select("src", "dst", "weight").union(
        edges.select("dst", "src", "weight")
    )


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, least_rise: float = 1e-6
) -> DataFrame:
    """Return each `node` with its `community` and `strength` (weighted degree).

    `edges` is undirected and has the columns `src`, `dst` and `weight`.

    Uses modularity-maximising label propagation (Barber and Clark, Physical Review E 80, 2009). A node
    joins the neighbouring community where its edge weight most exceeds the weight expected by chance,
    so a hub does not collapse the graph into one community. A higher `resolution` gives smaller
    communities. Iterates until the possible modularity gain is at most `least_rise` or progress stalls,
    and returns the best assignment found. With integer weights the result does not depend on row
    order or partitioning.

    Node-to-community weights are reused across iterations. As the labels converge, only the edges of
    nodes that moved are joined and shuffled again.
    """
    arcs = symmetrize_edges(edges)
    strengths = materialize(arcs.groupBy("src").agg(F.sum("weight").alias("strength")))
    labels = strengths.select("src", "src", "strength").toDF(
        "node", "community", "strength"
    )
    total_weight, num_nodes = strengths.agg(F.sum("strength"), F.count("*")).first()
    if not total_weight:
        return labels
    # Add zero-weight self-loops so that a node's current community is always a candidate.
    arcs = materialize(
        join_lookup(arcs, strengths, "src").union(
            strengths.select("src", "src", F.lit(0), "strength")
        )
    )
    heavy_keys = find_heavy_keys(arcs, ["dst"])
    weights = _sum_community_weights(_community_weight_deltas(arcs, "dst"))
    num_communities = num_nodes
    best_labels = labels
    best_modularity = float("-inf")
    best_iteration = 0
    for iteration in count():
        volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
        next_labels = materialize(
            _move(
                _join_sized_lookup(weights, volumes, "community", num_communities),
                resolution / total_weight,
                iteration,
            )
        )
        has_moved = F.col("community") != F.col("former")
        *gain_sums, num_communities, num_moved, moved_weight = next_labels.agg(
            F.sum("gain_before"),
            F.sum("best_gain"),
            F.approx_count_distinct("community"),
            F.count_if(has_moved),
            sum_or_zero(F.when(has_moved, F.col("strength"))),
        ).first()
        modularity, potential_modularity = (
            round(gain / total_weight, 12) for gain in gain_sums
        )
        if modularity > best_modularity:
            release(best_labels)
            best_labels = labels
            best_modularity = modularity
            best_iteration = iteration
        else:
            release(labels)
        if (
            potential_modularity - modularity <= least_rise
            or iteration - best_iteration == _MAX_STALLED_ROUNDS
        ):
            release(next_labels, arcs, weights)
            return best_labels.select("node", "community", "strength")

        labels = next_labels
        previous_weights = weights
        dst_labels = next_labels.select(
            F.col("node").alias("dst"), "community", "former"
        )
        if moved_weight / total_weight > _UNSETTLED_SHARE:
            contributions = _community_weight_deltas(
                _join_sized_lookup(arcs, dst_labels, "dst", num_nodes, heavy_keys),
                "community",
            )
        else:
            deltas = _community_weight_deltas(
                _join_sized_lookup(
                    arcs, dst_labels.where(has_moved), "dst", num_moved, heavy_keys
                ),
                "community",
                "former",
            )
            contributions = weights.union(_sum_community_weights(deltas)).repartition(
                "node"
            )
        weights = materialize(_sum_community_weights(contributions).where("arcs > 0"))
        release(previous_weights)


def _join_sized_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    size: int,
    heavy: Mapping[int, float] | None = None,
) -> DataFrame:
    """Join like `join_lookup`, but also broadcast when the estimated row count `size` is small enough.

    The lookup may be far smaller than its source table.
    """
    if size * _STORED_BYTES_PER_NODE < BROADCAST_BYTES.of(rows.sparkSession):
        return rows.join(F.broadcast(lookup), key)
    return join_lookup(rows, lookup, key, heavy=heavy)


def _community_weight_deltas(
    arcs: DataFrame, new_label_col: str, old_label_col: str | None = None
) -> DataFrame:
    """Return each arc's source-to-community weight deltas: positive for `new_label_col`, negative for `old_label_col`."""
    signs = {new_label_col: 1} | ({old_label_col: -1} if old_label_col else {})
    signed_labels = (
        F.struct(F.col(name).alias("side"), F.lit(sign).alias("sign"))
        for name, sign in signs.items()
    )
    sign = F.col("sign")
    return arcs.select("*", F.inline(F.array(*signed_labels))).select(
        F.col("src").alias("node"),
        "strength",
        F.col("side").alias("community"),
        (sign * F.col("weight")).alias("weight"),
        sign.alias("arcs"),
        F.when(F.col("src") == F.col("dst"), sign).otherwise(0).alias("loops"),
    )


def _sum_community_weights(weights: DataFrame) -> DataFrame:
    """Aggregate weights to one row per node and community."""
    sums = (F.sum(name).alias(name) for name in ("weight", "arcs", "loops"))
    valid_weights = weights.dropna(subset=["node", "community"])
    return valid_weights.groupBy("node", "strength", "community").agg(*sums)


def _move(weights: DataFrame, null_model_scale: float, iteration: int) -> DataFrame:
    """Return each node's next and `former` community, with its current and best possible modularity contribution."""
    skip_update = (
        F.pmod(
            F.xxhash64("node", F.lit(iteration // _SKIP_PERIOD)), F.lit(_SKIP_PERIOD)
        )
        == iteration % _SKIP_PERIOD
    )
    is_current = F.col("loops") > 0
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    gain = F.col("weight") - null_model_scale * F.col("strength") * volume_without_node
    # This is a sort aggregate and IDs often share a prefix. A leading hash resolves most comparisons early.
    return (
        weights.groupBy(F.xxhash64("node"), "node", "strength")
        .agg(
            F.max(F.struct(gain.alias("gain"), is_current, "community")).alias("best"),
            F.max(F.when(is_current, F.col("community"))).alias("former"),
            F.max(F.when(is_current, gain)).alias("gain_before"),
        )
        .select(
            "node",
            "strength",
            F.when(skip_update, F.col("former"))
            .otherwise(F.col("best.community"))
            .alias("community"),
            "former",
            "gain_before",
            F.col("best.gain").alias("best_gain"),
        )
    )
