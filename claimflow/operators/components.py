"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges `src`-`dst` with its `component` (minimum node ID) and component `size`.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours, then drops
    self-loops. Ranking alternates between ID order, which collapses a star centred on its minimum ID in
    one step, and hash order, which shortens any chain by a constant factor (Bögeholz, Brand and Todor,
    ICDE 2020). The iteration count is logarithmic in component size, and the edge set shrinks each time.
    """
    label_maps: list[DataFrame] = []
    edges = materialize(edges.select("src", "dst"))
    while not label_maps or not edges.isEmpty():
        label_maps.append(
            materialize(_label_by_first_neighbour(edges, len(label_maps)))
        )
        previous_edges = edges
        edges = materialize(_contract_edges(edges, label_maps[-1]))
        release(previous_edges)

    labels = label_maps[-1]
    for previous_labels in reversed(label_maps[:-1]):
        joined = join_lookup(
            previous_labels, labels.toDF("label", "later_label"), "label", "left"
        )
        labels = joined.select(
            "node", F.coalesce("later_label", "label").alias("label")
        )
    labels = materialize(labels)
    release(edges, *label_maps)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels, components, "label").drop("label")


def _label_by_first_neighbour(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        rank = F.xxhash64(node_col, F.lit(iteration)) if iteration % 2 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))

    min_endpoint = F.least(sort_key("src"), sort_key("dst"))
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("end")
    )
    return endpoints.groupBy("node").agg(F.min("end").id.alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    src_labelled = join_lookup(edges, labels.toDF("src", "left"), "src")
    return (
        join_lookup(src_labelled, labels.toDF("dst", "right"), "dst")
        .where(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("src"),
            F.greatest("left", "right").alias("dst"),
        )
        .distinct()
    )
