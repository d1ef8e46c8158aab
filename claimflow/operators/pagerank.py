"""Weighted PageRank.

Teleport and dangling-node mass is routed through a virtual pool node, so each iteration is a single join and
sum with no global total to collect. Nodes get numeric IDs to avoid shuffling strings. The pool links to every
node, so its outgoing edges are spread across replicas with negative IDs to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.lookup import join_lookup
from claimflow.session import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from claimflow.storage.scratch import materialize, release

_DANGLING_POOL_ID = -1
_SCORE_ROW_BYTES = 24
_CHECKPOINT_INTERVAL = 4


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return `nodes` with their PageRank `score` after `iterations` steps from a uniform start. Scores sum to 1.

    `nodes` must have distinct, non-null IDs in `node`. `edges` has the columns `src`, `dst` and `weight`, and is
    read several times. A dangling node (no outgoing edges) distributes its score evenly across all nodes.
    """
    spark = nodes.sparkSession
    out_weights = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    pool_fraction = F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping)
    indexed_nodes = materialize(
        nodes.join(out_weights, "node", "left").withColumns(
            {"number": F.monotonically_increasing_id(), "pooled": pool_fraction}
        )
    )
    num_nodes, initial_pool_score = indexed_nodes.agg(
        F.count("*"), F.avg("pooled")
    ).first()
    if not num_nodes:
        return nodes.withColumn("score", F.lit(0.0))

    num_replicas = SHUFFLE_PARTITIONS.of(spark)
    can_broadcast = num_nodes * _SCORE_ROW_BYTES < BROADCAST_BYTES.of(spark)
    transitions = materialize(
        _links(indexed_nodes, edges, damping, num_nodes, num_replicas)
    )
    node_id = F.col("number")
    sender_id = F.explode(
        F.sequence(
            F.when(node_id == _DANGLING_POOL_ID, -num_replicas).otherwise(node_id),
            node_id,
        )
    ).alias("sender")
    next_score = F.sum(F.col("share") * F.col("score")).alias("score")

    pool = spark.range(1).select(F.lit(_DANGLING_POOL_ID), F.lit(initial_pool_score))
    scores = indexed_nodes.select("number", F.lit(1 / num_nodes).alias("score")).union(
        pool
    )
    last_checkpoint = scores
    for iteration in range(1, iterations + 1):
        senders = scores.select(sender_id, "score")
        scores = (
            transitions.join(
                F.broadcast(senders) if can_broadcast else senders, "sender"
            )
            .groupBy("number")
            .agg(next_score)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            release(last_checkpoint)
            last_checkpoint = scores
    return indexed_nodes.join(scores, "number").select(*nodes.columns, "score")


def _links(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    num_nodes: int,
    num_replicas: int,
) -> DataFrame:
    """Build the transition matrix: the `share` of each `sender`'s score passed to node `number` per iteration."""

    def transition(node_id: Column, share: Column) -> Column:
        return F.struct(node_id.alias("number"), share.alias("share"))

    sources = nodes.select("node", "number", "outflow").toDF("src", "sender", "outflow")
    targets = nodes.select(F.col("node").alias("dst"), "number", "pooled")
    edge_transitions = join_lookup(
        join_lookup(edges, sources, "src"), targets, "dst"
    ).select(
        "sender",
        "number",
        "pooled",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    pool_transitions = nodes.select(
        _DANGLING_POOL_ID - F.pmod(F.hash("number"), F.lit(num_replicas)),
        "number",
        "pooled",
        F.lit(1 / num_nodes),
    )
    # The pool tracks the pooled fraction of all current scores, so it also gets that fraction of each contribution.
    share = F.col("share")
    node_and_pool = F.array(
        transition(F.col("number"), share),
        transition(F.lit(_DANGLING_POOL_ID), share * F.col("pooled")),
    )
    return (
        edge_transitions.union(pool_transitions)
        .select("sender", F.inline(node_and_pool))
        .groupBy("sender", "number")
        .agg(F.sum("share").alias("share"))
    )
