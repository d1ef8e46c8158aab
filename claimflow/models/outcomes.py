"""Claim denial and approved amount models, trained on claims before a cutoff and evaluated on later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.models.claim_model import INPUT_COLUMNS, ClaimModel
from claimflow.models.evaluation import compute_roc_aucs, report_quality
from claimflow.storage.scratch import materialize


def denial_risk(silver: DataFrame, cutoff: dt.date, model_path: str) -> DataFrame:
    """Train on adjudicated claims before `cutoff`, and predict the denial probability of each later claim.

    Saves the model with its AUC and that of a baseline, the denial rate of the claim's procedure.
    """
    status = F.col("claim_status")
    is_before_cutoff = F.col("service_date") < cutoff
    denied = F.when(status != "PENDING", (status == "DENIED").cast("int"))
    claims = materialize(
        silver.select("claim_id", *INPUT_COLUMNS, denied.alias("denied"))
    )

    training_df = claims.where(is_before_cutoff & F.col("denied").isNotNull())
    scored = ClaimModel.train(training_df, F.col("denied"), True, model_path).score(
        claims.where(~is_before_cutoff)
    )

    aucs = compute_roc_aucs(scored, "denied", ["prediction", "procedure_mean"])
    metrics = {"auc": aucs["prediction"], "baseline_auc": aucs["procedure_mean"]}
    report_quality(silver.sparkSession, model_path, metrics)
    return scored.select(
        "claim_id", "denied", F.col("prediction").alias("denial_probability")
    )


def approved_amounts(silver: DataFrame, cutoff: dt.date, model_path: str) -> DataFrame:
    """Train on settled claims before `cutoff`, and predict approved amounts for later settled and all pending claims.

    Saves the model with its mean absolute error and that of a baseline, the overall approved-to-billed ratio.
    """
    status = F.col("claim_status")
    is_before_cutoff = F.col("service_date") < cutoff
    billed = F.col("billed_amount")
    actual = F.col("actual_approved")
    is_settled = status.isin("APPROVED", "ADJUSTED") & (F.col("approved_amount") > 0)
    claims = materialize(
        silver.where(is_settled | (status == "PENDING")).select(
            "claim_id",
            *INPUT_COLUMNS,
            F.when(is_settled, F.col("approved_amount")).alias("actual_approved"),
        )
    )

    is_training = is_before_cutoff & actual.isNotNull()
    model = ClaimModel.train(
        claims.where(is_training),
        F.least(actual / billed, F.lit(1.0)),
        False,
        model_path,
    )
    scored = model.score(claims.where(~is_training)).withColumn(
        "predicted_approved", F.col("prediction") * billed
    )

    approved_ratio = (
        claims.where(is_training).agg(F.sum(actual) / F.sum(billed)).scalar()
    )
    metrics = scored.withColumn("baseline", billed * approved_ratio).agg(
        F.avg(F.abs(F.col("predicted_approved") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("baseline") - actual)).alias("baseline_mean_absolute_error"),
    )
    report_quality(silver.sparkSession, model_path, metrics.first().asDict())
    return scored.select(
        "claim_id", "billed_amount", "actual_approved", "predicted_approved"
    )
