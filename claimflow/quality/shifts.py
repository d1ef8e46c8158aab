"""Distribution drift in feed values, which passes rule and schema checks but often signals an upstream error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import month_start, sum_or_zero
from claimflow.functions.parsing import finite_number
from claimflow.functions.text import standard_code
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialize

DRIFT_ALERT_THRESHOLD = 0.1


def claim_features() -> dict[str, Column]:
    """Return coarse categorical features of a bronze row. `billed_digits` catches a sender switching to cents."""
    billed = F.abs(finite_number("billed_amount")).try_cast("long")
    return {
        "status": F.col("status"),
        "insurance_plan": F.col("insurance_plan"),
        "source": F.col("_source"),
        "diagnosis_chapter": F.substring(standard_code("diagnosis_code"), 1, 1),
        "billed_digits": F.length(billed.cast("string")).cast("string"),
    }


def compute_monthly_shifts(
    df: DataFrame,
    features: Mapping[str, Column],
    alert_threshold: float = DRIFT_ALERT_THRESHOLD,
) -> DataFrame:
    """Compare each string feature's distribution per ingest month with the previous month's, if that month had rows.

    `shifted_share` is the total variation distance: the share of rows that would have to change value to match
    the previous distribution. Null counts as a value. `largest_gain` is the largest increase in one value's share.
    """
    month = F.col("ingest_month")
    group_keys = ["ingest_month", "trait"]
    counts = (
        df.select(
            month_start("ingest_date").alias("ingest_month"),
            *(features[name].alias(name) for name in features),
        )
        .unpivot("ingest_month", list(features), "trait", "value")
        .groupBy(*group_keys, "value")
        .count()
    )
    is_current = F.col("months_later") == 0
    paired_counts = materialize(
        counts.withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months(month, "months_later").alias("ingest_month"), "trait", "value"
        )
        .agg(
            sum_or_zero(F.when(is_current, F.col("count"))).alias("now"),
            sum_or_zero(F.when(~is_current, F.col("count"))).alias("before"),
        )
    )
    totals = paired_counts.groupBy(group_keys).agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("previous_row_count")
    )
    share_change = F.col("now") / F.col("row_count") - F.col("before") / F.col(
        "previous_row_count"
    )
    return (
        join_lookup(
            paired_counts,
            totals.where(F.least("row_count", "previous_row_count") > 0),
            group_keys,
        )
        .groupBy(totals.columns)
        .agg(
            (F.sum(F.abs(share_change)) / 2).alias("shifted_share"),
            F.max(share_change).alias("largest_gain"),
        )
        .withColumn("alert", F.round("shifted_share", 9) > alert_threshold)
    )
