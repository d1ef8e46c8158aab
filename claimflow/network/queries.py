"""Run the network analysis jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.network import providers
from claimflow.network.identity import resolve_identities
from claimflow.views import read_patients, read_silver


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registered patient id to a person id, so that each person is counted once."""
    return resolve_identities(read_patients(spark, data_dir))


def provider_shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of providers that share patients."""
    return providers.count_shared_patients(
        read_silver(spark, data_dir, "provider_npi", "patient_id")
    )


def provider_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of providers that share patients."""
    return providers.detect_provider_communities(
        read_silver(spark, data_dir, "provider_npi", "patient_id")
    )


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by PageRank in the inferred referral graph."""
    silver = read_silver(
        spark, data_dir, "claim_id", "patient_id", "provider_npi", "service_date"
    )
    return providers.rank_by_referrals(silver)
