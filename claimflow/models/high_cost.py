"""Predict which patients will be in the top cost decile over the next six months.

The model is trained on a cohort from six months earlier, whose labels are known by the cutoff.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import month_index, sum_or_zero
from claimflow.models.evaluation import compute_roc_aucs, report_quality
from claimflow.models.linear import LinearModel
from claimflow.operators.lookup import join_lookup
from claimflow.operators.quantiles import order_statistics, start_of_top
from claimflow.storage.folders import Location
from claimflow.storage.scratch import materialize

TOP_PERCENT = 10
HORIZON_MONTHS = 6
PRIOR_MONTHS = 12
RECENT_MONTHS = 3

_MEASURES = (
    "prior_billed",
    "prior_claims",
    "older_claims",
    "recent_claims",
    "active_months",
    "idle_months",
    "diagnoses",
)


def predict_high_cost_risk(
    silver: DataFrame, cutoff: dt.date, model_path: str
) -> DataFrame:
    """Return the risk score and actual outcome of each patient with claims in the year before the month of `cutoff`.

    Saves the model with its AUC and that of a baseline, the prior year's billed amount.
    """
    features = {f"log_{name}": F.log1p(name) for name in _MEASURES}
    cohorts = _label_high_cost(materialize(_build_cohorts(silver, cutoff))).withColumns(
        features
    )
    model = LinearModel.fit(
        cohorts.where("is_training"),
        list(features),
        "high_cost",
        is_logistic=True,
        penalty=0.01,
    )
    scored = cohorts.where(~F.col("is_training")).select(
        "patient_id",
        "prior_claims",
        "prior_billed",
        "next_billed",
        "high_cost",
        model.prediction().alias("risk"),
    )

    spark = silver.sparkSession
    Location(spark, f"{model_path}/model.json").write_text(
        json.dumps(asdict(model), indent=2)
    )
    aucs = compute_roc_aucs(scored, "high_cost", ["risk", "prior_billed"])
    report_quality(
        spark, model_path, {"auc": aucs["risk"], "baseline_auc": aucs["prior_billed"]}
    )
    return scored


def _build_cohorts(silver: DataFrame, cutoff: dt.date) -> DataFrame:
    """Compute patient features and subsequent billing as of the cutoff and, for training, one horizon earlier."""

    def months_ago_between(first: int, last: int) -> Column:
        return F.col("months_ago").between(first, last)

    cutoff_shift = F.when(F.col("is_training"), HORIZON_MONTHS).otherwise(0)
    billed = F.col("billed_amount")
    in_history = F.col("months_ago") > 0
    return (
        silver.dropna(subset="patient_id")
        .withColumn("is_training", F.explode(F.lit([True, False])))
        .withColumn(
            "months_ago",
            month_index(F.lit(cutoff)) - cutoff_shift - month_index("service_date"),
        )
        .where(F.col("months_ago") > -HORIZON_MONTHS)
        .groupBy("is_training", "patient_id")
        .agg(
            F.count_if(months_ago_between(1, PRIOR_MONTHS)).alias("prior_claims"),
            F.sum(F.when(months_ago_between(1, PRIOR_MONTHS), billed)).alias(
                "prior_billed"
            ),
            F.count_if(F.col("months_ago") > PRIOR_MONTHS).alias("older_claims"),
            F.count_if(months_ago_between(1, RECENT_MONTHS)).alias("recent_claims"),
            F.size(F.collect_set(F.when(in_history, F.col("months_ago")))).alias(
                "active_months"
            ),
            F.min(F.when(in_history, F.col("months_ago") - 1)).alias("idle_months"),
            F.count_distinct(F.when(in_history, F.col("diagnosis_code"))).alias(
                "diagnoses"
            ),
            sum_or_zero(F.when(~in_history, billed)).alias("next_billed"),
        )
        .where(F.col("prior_claims") > 0)
        .withColumn("next_cents", F.rint(F.col("next_billed") * 100))
    )


def _label_high_cost(cohorts: DataFrame) -> DataFrame:
    """Label patients whose subsequent billing is positive and, in cents, meets their cohort's top-decile threshold."""
    thresholds = order_statistics(
        cohorts, ["is_training"], "next_cents", {"bar": start_of_top(TOP_PERCENT)}
    )
    is_high_cost = (F.col("next_billed") > 0) & (
        F.col("next_cents") >= F.col("bar.value")
    )
    return join_lookup(cohorts, materialize(thresholds), "is_training").withColumn(
        "high_cost", is_high_cost.cast("int")
    )
