"""Set similarity self-join with a minimum overlap threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.dedup import top_per_key
from claimflow.operators.lookup import join_lookup
from claimflow.session import SHUFFLE_PARTITIONS
from claimflow.storage.scratch import materialize

HUB_SETS = 64


def find_overlapping_sets(
    memberships: DataFrame, min_shared: int, hub_threshold: int = HUB_SETS
) -> DataFrame:
    """Return all pairs of sets that share at least `min_shared` members, with exact counts.

    `memberships` must contain distinct, non-null (`owner`, `member`) pairs and is read several times. The
    result has the owners `a` < `b`, the overlap count `shared`, and the set sizes `size_a` and `size_b`.

    A hub (a member of more than `hub_threshold` sets) generates a quadratic number of pairs, so each set
    excludes its `min_shared - 1` most frequent hubs from candidate generation. No qualifying pair is lost:
    its least frequent shared member ranks too low to be excluded from either set. Excluded hubs are then
    checked for candidate pairs only. This is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).
    """
    hubs = materialize(
        memberships.groupBy("member")
        .agg(F.count("*").alias("reach"))
        .where(F.col("reach") > hub_threshold)
    )
    hub_memberships = join_lookup(memberships, hubs, "member")
    excluded_hubs = top_per_key(
        hub_memberships,
        ["owner"],
        [F.desc("reach"), "member"],
        min_shared - 1,
        "position",
    )
    owners = materialize(
        memberships.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .join(
            excluded_hubs.groupBy("owner").agg(F.collect_list("member").alias("aside")),
            "owner",
            "left",
        )
        .withColumn("aside", F.coalesce("aside", F.array()))
    )
    prefix_hubs = join_lookup(hub_memberships, owners, "owner").where(
        ~F.array_contains("aside", F.col("member"))
    )

    non_hub_memberships = join_lookup(memberships, hubs, "member", "left_anti")
    pairs = _pairs(non_hub_memberships).union(
        _pairs_in_blocks(prefix_hubs, hub_threshold)
    )
    pair_counts = materialize(pairs.groupBy("a", "b").agg(F.count("*").alias("found")))
    with_owner_a = join_lookup(pair_counts, owners.toDF("a", "size_a", "aside_a"), "a")
    candidates = (
        join_lookup(with_owner_a, owners.toDF("b", "size_b", "aside_b"), "b")
        .withColumn("unchecked", F.array_union("aside_a", "aside_b"))
        .where(F.col("found") + F.size("unchecked") >= min_shared)
    )
    other_owner = F.when(
        F.array_contains("aside_a", F.col("member")), F.col("b")
    ).otherwise(F.col("a"))
    probes = candidates.withColumn("member", F.explode_outer("unchecked")).withColumn(
        "owner", other_owner
    )
    return (
        join_lookup(probes, hub_memberships, ["owner", "member"], "left")
        .groupBy("a", "b", "found", "size_a", "size_b")
        .agg((F.col("found") + F.count("reach")).alias("shared"))
        .where(F.col("shared") >= min_shared)
        .select("a", "b", "shared", "size_a", "size_b")
    )


def _pairs(memberships: DataFrame) -> DataFrame:
    left, right = (
        memberships.select("member", F.col("owner").alias(side)) for side in "ab"
    )
    return left.join(right, "member").where(F.col("a") < F.col("b")).select("a", "b")


def _pairs_in_blocks(memberships: DataFrame, block_size: int) -> DataFrame:
    """Generate the same pairs as `_pairs`, salting the self-join to spread each member across tasks."""
    num_partitions = SHUFFLE_PARTITIONS.of(memberships.sparkSession)
    num_blocks = F.least(F.ceil(F.col("reach") / block_size), F.lit(num_partitions))
    left = memberships.select(
        "member",
        F.col("owner").alias("a"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
    )
    right = memberships.select(
        "member",
        F.col("owner").alias("b"),
        F.pmod(F.xxhash64("owner"), num_blocks).alias("block"),
    )
    return (
        left.join(right, ["member", "block"])
        .where(F.col("a") < F.col("b"))
        .select("a", "b")
    )
