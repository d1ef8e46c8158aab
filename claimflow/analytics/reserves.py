"""Reserve estimates for incurred but not reported (IBNR) claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.measures import month_index
from claimflow.silver.history import arrival_triangle
from claimflow.storage.scratch import materialize

OPEN_MONTHS = 24


def unreported_claims(
    bronze: DataFrame, as_of: dt.date, open_months: int = OPEN_MONTHS
) -> DataFrame:
    """Estimate IBNR claim counts and billed amounts for each of the `open_months` before the month of `as_of`.

    Uses the chain-ladder method: from one lag month to the next, a service month's claims are expected to
    develop like those of older months. Development factors are based on claim counts, since one very large
    bill would distort them. Only rows ingested before the month of `as_of` are used.

    Factors are fitted on all service months; `open_months` only filters the output. They are applied for
    lags up to the age of the feed, since longer lags come from misdated claims.
    """
    ingested = bronze.where(F.col("ingest_date") < as_of.replace(day=1))
    age = F.col("age")
    reporting_lag = F.greatest("lag_months", F.lit(0))
    last_month = month_index(F.lit(as_of)) - 1
    feed_age = ingested.agg(last_month - month_index(F.min("ingest_date"))).scalar()
    # From here on there is at most one row per service month and lag month.
    cumulative_triangle = materialize(
        arrival_triangle(ingested)
        .withColumn("age", last_month - month_index("service_month"))
        .where(age >= 0)
        .withColumn("step", F.explode(F.sequence(reporting_lag, age)))
        .groupBy("service_month", "age", "step")
        .agg(
            F.sum("claim_count").alias("reported_claims"),
            F.sum("total_billed").alias("reported_billed"),
            F.sum(F.when(reporting_lag < F.col("step"), F.col("claim_count"))).alias(
                "reported_before"
            ),
        )
    )
    later_steps_window = Window.orderBy(F.desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    development_factors = (
        cumulative_triangle.groupBy("step")
        .agg((F.sum("reported_claims") / F.sum("reported_before")).alias("growth"))
        .withColumn("growth", F.when(F.col("step") <= feed_age, F.col("growth")))
        .select(
            "step",
            F.coalesce(F.product("growth").over(later_steps_window), F.lit(1.0)).alias(
                "to_final"
            ),
        )
    )
    factor_to_ultimate = F.col("to_final")
    return (
        cumulative_triangle.where((F.col("step") == age) & (age < open_months))
        .join(development_factors, "step")
        .select(
            "service_month",
            "reported_claims",
            "reported_billed",
            (1 / factor_to_ultimate).alias("completion"),
            (F.col("reported_claims") * (factor_to_ultimate - 1)).alias(
                "unreported_claims"
            ),
            (F.col("reported_billed") * (factor_to_ultimate - 1)).alias(
                "unreported_billed"
            ),
        )
    )
