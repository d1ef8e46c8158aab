"""Provider network analysis based on patient claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import sum_or_zero
from claimflow.operators.communities import symmetrize_edges, detect_communities
from claimflow.operators.lookup import join_lookup
from claimflow.operators.overlap import find_overlapping_sets
from claimflow.operators.pagerank import page_rank
from claimflow.operators.timeline import Timeline
from claimflow.storage.scratch import materialize

MIN_SHARED_PATIENTS = 3
REFERRAL_DAYS = 30
RANK_ITERATIONS = 20


def count_shared_patients(
    silver: DataFrame, min_shared: int = MIN_SHARED_PATIENTS
) -> DataFrame:
    """Return provider pairs with at least `min_shared` patients in common, and their Jaccard similarity as `overlap`."""
    pairs = find_overlapping_sets(_provider_patient_pairs(silver), min_shared)
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return pairs.withColumn("overlap", jaccard).toDF(
        "provider_a",
        "provider_b",
        "shared_patients",
        "patients_a",
        "patients_b",
        "overlap",
    )


def detect_provider_communities(
    silver: DataFrame, min_shared: int = MIN_SHARED_PATIENTS, resolution: float = 1.0
) -> DataFrame:
    """Assign each provider that has patients to a community in the shared-patient network.

    `community_id` is the community's smallest NPI and `community_size` its number of providers; an isolated
    provider forms its own community. `partners` is the provider's degree, and `inside_share` is the fraction
    of its edge weight that stays within its community. A low share indicates a bridge between communities.
    """
    provider_patients = _provider_patient_pairs(silver)
    pairs = find_overlapping_sets(provider_patients, min_shared)
    edges = materialize(pairs.select("a", "b", "shared").toDF("src", "dst", "weight"))
    members = detect_communities(edges, resolution=resolution).select(
        "node", "community"
    )

    community_stats = members.groupBy("community").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    members_with_stats = join_lookup(members, community_stats, "community").select(
        F.col("node").alias("src"), "community", "least", "size"
    )
    edges_by_community = (
        join_lookup(
            symmetrize_edges(edges), members.toDF("dst", "other_community"), "dst"
        )
        .groupBy("src", "other_community")
        .agg(F.count("*").alias("partners"), F.sum("weight").alias("weight"))
    )
    internal_weight = F.when(
        F.col("community") == F.col("other_community"), F.col("weight")
    )
    provider_stats = (
        edges_by_community.join(members_with_stats, "src")
        .groupBy(F.col("src").alias("owner"), "least", "size")
        .agg(
            F.sum("partners").alias("partners"),
            (sum_or_zero(internal_weight) / F.sum("weight")).alias("inside_share"),
        )
    )
    all_providers = provider_patients.select("owner").distinct()
    return all_providers.join(provider_stats, "owner", "left").select(
        F.col("owner").alias("provider_npi"),
        F.coalesce("least", "owner").alias("community_id"),
        F.coalesce("size", F.lit(1)).alias("community_size"),
        F.zeroifnull("partners").alias("partners"),
        "inside_share",
    )


def rank_by_referrals(
    silver: DataFrame,
    max_gap_days: int = REFERRAL_DAYS,
    iterations: int = RANK_ITERATIONS,
) -> DataFrame:
    """Compute each provider's PageRank in the referral graph.

    A referral is inferred when a patient's next claim is with a different provider within `max_gap_days`.
    """
    claims = materialize(
        silver.select("patient_id", "service_date", "claim_id", "provider_npi").dropna(
            subset="provider_npi"
        )
    )
    timeline = Timeline.of(
        claims.dropna(subset="patient_id"), ["patient_id"], ["service_date", "claim_id"]
    ).with_previous("before", F.struct("provider_npi", "service_date"))
    is_referral = (F.col("before.provider_npi") != F.col("provider_npi")) & (
        F.datediff("service_date", "before.service_date") <= max_gap_days
    )
    referrals = materialize(
        timeline.rows.where(is_referral)
        .groupBy(
            F.col("before.provider_npi").alias("src"),
            F.col("provider_npi").alias("dst"),
        )
        .agg(F.count("*").alias("weight"))
    )
    zero = F.lit(0)
    providers = (
        claims.select("provider_npi", zero, zero)
        .union(referrals.select("dst", "weight", zero))
        .union(referrals.select("src", zero, "weight"))
        .toDF("node", "arriving", "leaving")
        .groupBy("node")
        .agg(F.sum("arriving").alias("moves_in"), F.sum("leaving").alias("moves_out"))
    )
    return page_rank(providers, referrals, iterations).withColumnRenamed(
        "node", "provider_npi"
    )


def _provider_patient_pairs(silver: DataFrame) -> DataFrame:
    """Return distinct provider-patient pairs, with the provider as `owner` and the patient as `member`."""
    return materialize(
        silver.select("provider_npi", "patient_id")
        .toDF("owner", "member")
        .dropna()
        .distinct()
    )
