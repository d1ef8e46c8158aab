"""Quality rules that detect stale, partially written or duplicated data in the stored gold tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.measures import sum_or_zero
from claimflow.gold.publish import GOLD_TABLES, GoldTable
from claimflow.quality import rules
from claimflow.quality.privacy import require_anonymous
from claimflow.quality.rules import Rule
from claimflow.session import run_concurrently
from claimflow.storage.folders import Location
from claimflow.storage.tables import many_partition_settings

# Relative tolerance for floating-point sums, which vary with summation order.
SUM_TOLERANCE = 1e-9


def gold_rules(
    table: GoldTable, silver_claims: int, silver_billed: float
) -> list[Rule]:
    """Build the rules for one gold table. They expect its key columns in an additional `key` struct."""
    patient_count = F.col(table.patients_column)
    claim_count = F.col(table.claims_column)
    return [
        rules.unique(f"{table.name}.key_unique", "key"),
        rules.expect(
            f"{table.name}.patients_within_claims",
            patient_count.between(0, claim_count),
        ),
        rules.expect(f"{table.name}.billed_positive", F.col(table.billed_column) > 0),
        rules.total_equals(
            f"{table.name}.claims_match_silver", table.claims_column, silver_claims
        ),
        rules.total_equals(
            f"{table.name}.billed_matches_silver",
            table.billed_column,
            silver_billed,
            SUM_TOLERANCE,
        ),
    ]


def require_anonymous_gold(spark: SparkSession, gold_path: str) -> None:
    """Raise QualityError if any gold data file, even one written externally, has a patient-identifying column."""
    paths = {table.name: table.path(gold_path) for table in GOLD_TABLES}
    non_empty_paths = {
        name: path
        for name, path in paths.items()
        if Location(spark, f"{path}/[!_.]*").has_matches()
    }
    readers = [
        partial(spark.read.parquet, path, mergeSchema=True)
        for path in non_empty_paths.values()
    ]
    with many_partition_settings(spark):
        require_anonymous(
            dict(zip(non_empty_paths, run_concurrently(spark, readers), strict=True))
        )


def check_gold(silver: DataFrame, gold_path: str) -> DataFrame:
    """Validate all gold tables under `gold_path` against `silver` and return the rule results.

    A PII column raises QualityError immediately instead of lowering the score.
    """
    steps = [
        silver.agg(F.count("*"), sum_or_zero("billed_amount")).first,
        lambda: require_anonymous_gold(silver.sparkSession, gold_path),
    ]
    silver_totals, _ = run_concurrently(silver.sparkSession, steps)

    def check_table(table: GoldTable) -> DataFrame:
        gold_df = table.read(silver.sparkSession, gold_path).withColumn(
            "key", F.struct(*table.key)
        )
        return rules.evaluate(gold_df, gold_rules(table, *silver_totals), "gold")

    return reduce(DataFrame.unionByName, map(check_table, GOLD_TABLES))
