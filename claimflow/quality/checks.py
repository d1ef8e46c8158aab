"""Hard checks that a batch must pass before it is written to silver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import percent


class QualityError(ValueError):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class BatchProfile:
    """Row count and denial rate of a validated batch. The rate is None for an empty batch."""

    rows: int
    denial_rate_pct: float | None


def hard_check_counts() -> dict[str, Column]:
    """Return an aggregate expression per hard check that counts violations in parsed claims."""
    return {
        "null_claim_ids": F.count_if(F.col("claim_id").isNull()),
        "null_service_dates": F.count_if(F.col("service_date").isNull()),
        "negative_amounts": F.count_if(F.col("billed_amount") <= 0),
    }


def check_batch(batch: DataFrame) -> BatchProfile:
    """Run the hard checks and profile the batch in one pass. Raise QualityError listing every failed check.

    A null amount counts as non-positive.
    """
    violation_counts = hard_check_counts()
    metrics = (
        batch.withColumn("billed_amount", F.zeroifnull("billed_amount"))
        .agg(
            F.count("*").alias("rows"),
            percent(F.sum("is_denied"), F.count("*")).alias("denial_rate_pct"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
        .first()
    )
    failures = [
        f"{name} in {metrics[name]} rows" for name in violation_counts if metrics[name]
    ]
    if failures:
        raise QualityError(
            f"the batch of {metrics.rows} claims was not loaded: {', '.join(failures)}"
        )
    return BatchProfile(metrics.rows, metrics.denial_rate_pct)
