"""Tests for shuffle volume when building and validating gold tables from a large silver table."""

from pyspark.sql import functions as F

from claimflow.gold import aggregates
from claimflow.gold.publish import CLAIMS_SUMMARY
from claimflow.quality import rules
from claimflow.silver.claims import silver_claims
from claimflow.storage.scratch import materialize
from tests.compare import collect_columns, collect_rows
from tests.traffic import (
    LARGE_UNSKEWED_SETTINGS,
    PADDING_LENGTH,
    traffic,
    make_wide_claims,
)


def test_claims_summary_shuffles_each_claim_once(spark, configure, path):
    silver_df = materialize(silver_claims(make_wide_claims(spark, range(2000))))
    configure(LARGE_UNSKEWED_SETTINGS)
    with traffic(spark) as metrics:
        CLAIMS_SUMMARY.rebuild(silver_df, path)
    assert 0 < metrics["shuffled"] < 1.5 * 2000 * PADDING_LENGTH
    assert collect_rows(CLAIMS_SUMMARY.read(spark, path)) == collect_rows(
        aggregates.build_claims_summary(silver_df)
    )


def test_unique_rule_shuffles_wide_keys_only_when_duplicated(spark, configure):
    claims_df = make_wide_claims(spark, [*range(2000), 1, 1, 2]).withColumn(
        "key", F.struct("id", "insurance_plan")
    )
    configure(LARGE_UNSKEWED_SETTINGS)
    with traffic(spark) as metrics:
        assert collect_columns(
            rules.evaluate(claims_df, [rules.unique("unique", "key")], "gold"),
            "evaluated",
            "failed",
        ) == [(2003, 5)]
    assert 0 < metrics["shuffled"] < 2000 * PADDING_LENGTH / 4
