"""Provider peer comparisons and audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.dedup import top_per_key
from claimflow.operators.groups import rank_distinct_values, with_group_minimum
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialize

OUTLIER_Z_SCORE = 3
SAMPLE_SIZE = 30

SERVICE_KEY = ["patient_id", "provider_npi", "procedure_code", "service_date"]


def rank_providers_among_peers(silver: DataFrame, providers: DataFrame) -> DataFrame:
    """Rank every provider in `providers` by claim volume and denial rate within its specialty and state."""
    claim_metrics = silver.groupBy("provider_npi").agg(
        F.count("*").alias("claim_count"),
        (F.sum("is_denied") / F.count("*")).alias("denial_share"),
    )
    # A struct join key makes the joins below null-safe on specialty and state.
    metrics = materialize(
        providers.join(claim_metrics, "provider_npi", "left").fillna({"claim_count": 0})
    ).withColumn("peers", F.struct("specialty", "state"))
    peer_totals = metrics.groupBy("peers").agg(
        F.count("*").alias("peer_count"), F.sum("claim_count").alias("peer_claims")
    )
    volume_ranks = rank_distinct_values(
        metrics, "peers", "claim_count", "volume_rank", descending=True
    )
    denial_ranks = rank_distinct_values(metrics, "peers", "denial_share", "denial_rank")
    return (
        metrics.join(volume_ranks.join(peer_totals, "peers"), ["peers", "claim_count"])
        .join(denial_ranks, ["peers", "denial_share"], "left")
        .select(
            *providers.columns,
            "claim_count",
            "denial_share",
            "peer_count",
            "volume_rank",
            "denial_rank",
            F.try_divide("claim_count", "peer_claims").alias("market_share"),
        )
    )


def score_denial_outliers(
    silver: DataFrame, z_threshold: float = OUTLIER_Z_SCORE
) -> DataFrame:
    """Compute a z-score of each provider's denials against the count expected from its procedure and plan mix."""
    provider_mix_counts = materialize(
        silver.groupBy("provider_npi", "procedure_code", "insurance_plan").agg(
            F.count("*").alias("claims"),
            F.count_if(F.col("claim_status") == "DENIED").alias("denied"),
        )
    ).withColumn("mix", F.struct("procedure_code", "insurance_plan"))
    denial_rates = materialize(
        provider_mix_counts.groupBy("mix").agg(
            (F.sum("denied") / F.sum("claims")).alias("rate")
        )
    )

    claim_count, rate = F.col("claims"), F.col("rate")
    expected_denials = F.sum(claim_count * rate)
    z_score = F.try_divide(
        F.sum("denied") - expected_denials,
        F.sqrt(F.sum(claim_count * rate * (1 - rate))),
    )
    return (
        join_lookup(
            provider_mix_counts.dropna(subset="provider_npi"), denial_rates, "mix"
        )
        .groupBy("provider_npi")
        .agg(
            F.sum(claim_count).alias("claim_count"),
            F.sum("denied").alias("denials"),
            expected_denials.alias("expected_denials"),
            F.round(z_score, 6).alias("z_score"),
        )
        .withColumn("is_outlier", (F.col("z_score") > z_threshold).eqNullSafe(True))
    )


def find_duplicate_services(silver: DataFrame) -> DataFrame:
    """Find claims that rebill a service under a different claim ID, and link each to the original claim."""
    is_paid = (F.col("approved_amount") > 0).eqNullSafe(True)
    claims = silver.dropna(subset=SERVICE_KEY).withColumn("is_paid", is_paid)
    ordering_struct = F.struct("ingested_at", "claim_id", "billed_amount", "is_paid")
    return (
        with_group_minimum(claims, SERVICE_KEY, ordering_struct, "original")
        .where(F.col("claim_id") != F.col("original.claim_id"))
        .select(
            "claim_id",
            F.col("original.claim_id").alias("original_claim_id"),
            *SERVICE_KEY,
            "claim_status",
            "billed_amount",
            (F.col("billed_amount") == F.col("original.billed_amount")).alias(
                "same_amount"
            ),
            (F.col("is_paid") & F.col("original.is_paid")).alias("both_paid"),
        )
    )


def sample_claims_for_audit(
    silver: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to `size` random claims per provider, with weights that sum to the provider's claim count.

    Claims are ordered by a seeded hash of their ID, so the sample is deterministic for a given seed.
    """
    claims = silver.where(F.col("provider_npi").isNotNull())
    claim_counts = claims.groupBy("provider_npi").agg(
        F.count("*").alias("provider_claims")
    )
    sample = top_per_key(
        claims,
        ["provider_npi"],
        [F.xxhash64(F.lit(seed), "claim_id"), "claim_id"],
        size,
        "draw_no",
    )
    weight = F.col("provider_claims") / F.least("provider_claims", F.lit(size))
    return sample.join(claim_counts, "provider_npi").select(
        "provider_npi",
        "draw_no",
        "provider_claims",
        weight.alias("weight"),
        "claim_id",
        "billed_amount",
    )
