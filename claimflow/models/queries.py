"""Train and evaluate the models on a data directory. Models are saved to scratch space unless a path is given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimflow.models import outcomes
from claimflow.models.forecast import forecast_volume
from claimflow.models.high_cost import predict_high_cost_risk
from claimflow.storage.scratch import scratch_path
from claimflow.views import read_silver

# Train/test split: models train on service dates before this day and are evaluated on the rest.
CUTOFF = dt.date(2025, 7, 1)


def denial_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Predict the denial probability of claims on or after `cutoff`, to prioritize them for review."""
    return outcomes.denial_risk(
        read_silver(spark, data_dir),
        cutoff,
        path or scratch_path(spark, "denial_model"),
    )


def approved_amount_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Predict approved amounts for pending claims and for settled claims on or after `cutoff`, for reserving."""
    return outcomes.approved_amounts(
        read_silver(spark, data_dir),
        cutoff,
        path or scratch_path(spark, "amount_model"),
    )


def high_cost_patient_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Predict each patient's risk of being in the top cost decile, for disease management."""
    silver = read_silver(
        spark, data_dir, "patient_id", "service_date", "diagnosis_code", "billed_amount"
    )
    return predict_high_cost_risk(
        silver, cutoff, path or scratch_path(spark, "high_cost_model")
    )


def diagnosis_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Return forecast and actual claim volumes per diagnosis for the next quarter."""
    return forecast_volume(
        read_silver(spark, data_dir, "diagnosis_code", "service_date"), cutoff
    )
