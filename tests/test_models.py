"""Tests for the models: holdout performance against baselines, target leakage, and edge-case inputs."""

import datetime as dt
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimflow.models import outcomes, queries
from claimflow.models.claim_model import ClaimModel
from claimflow.models.forecast import forecast_volume
from claimflow.models.high_cost import predict_high_cost_risk
from claimflow.models.queries import CUTOFF
from claimflow.storage.scratch import materialize
from claimflow.views import read_silver
from tests.compare import assert_same_rows, expected_records, collect_columns

pytestmark = pytest.mark.slow


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def read_quality_report(path: str) -> dict:
    return json.loads(Path(path, "quality.json").read_text())


@pytest.fixture(scope="module")
def claims(large_dir) -> pd.DataFrame:
    return pd.DataFrame(expected_records("bronze_to_silver", large_dir)).set_index(
        "claim_id"
    )


@pytest.fixture(scope="module")
def odd_silver(spark, odd_dir):
    return materialize(read_silver(spark, odd_dir))


def override_from_cutoff(silver_df, **overrides):
    is_holdout = F.col("service_date") >= CUTOFF
    return silver_df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_saved_denial_model_reproduces_scores_and_ignores_holdout_labels(
    spark, odd_silver, path
):
    risks = dict(
        collect_columns(
            outcomes.denial_risk(odd_silver, CUTOFF, path),
            "claim_id",
            "denial_probability",
        )
    )
    assert risks and all(0 <= risk <= 1 for risk in risks.values())
    rescored_df = ClaimModel.load(spark, path).score(
        odd_silver.where(F.col("service_date") >= CUTOFF)
    )
    assert dict(
        collect_columns(rescored_df, "claim_id", "prediction")
    ) == pytest.approx(risks)

    relabeled_df = override_from_cutoff(
        odd_silver, claim_status="DENIED", is_denied=1, approved_amount=0.0
    )
    retrained_scores_df = outcomes.denial_risk(relabeled_df, CUTOFF, f"{path}_changed")
    assert dict(
        collect_columns(retrained_scores_df, "claim_id", "denial_probability")
    ) == pytest.approx(risks, rel=1e-4)


def test_predicted_amounts_are_bounded_by_billed_amount_on_edge_cases(odd_silver, path):
    amounts = collect_columns(
        outcomes.approved_amounts(odd_silver, CUTOFF, path),
        "predicted_approved",
        "billed_amount",
    )
    assert amounts and all(0 <= predicted <= billed for predicted, billed in amounts)


def test_high_cost_risk_ignores_holdout_claims(odd_silver, path):
    modified_df = override_from_cutoff(
        odd_silver, billed_amount=1e6, diagnosis_code="I10"
    )
    risks, modified_risks = (
        dict(
            collect_columns(
                predict_high_cost_risk(silver_df, CUTOFF, path), "patient_id", "risk"
            )
        )
        for silver_df in (odd_silver, modified_df)
    )
    assert risks and all(0 <= risk <= 1 for risk in risks.values())
    assert modified_risks == pytest.approx(risks, rel=1e-4)


def test_forecast_ignores_holdout_claims(odd_silver):
    forecasts = (
        forecast_volume(silver_df, CUTOFF).select(
            "diagnosis_code", "month", "forecast_count"
        )
        for silver_df in (odd_silver, odd_silver.where(F.col("service_date") < CUTOFF))
    )
    assert_same_rows(*forecasts)


def test_historical_claims_affect_forecast_and_high_cost_risk(spark, sample_dir, path):
    recent_df = materialize(read_silver(spark, sample_dir))
    historical_df = recent_df.where("diagnosis_code < 'F'").withColumn(
        "service_date", F.lit(dt.date(2021, 1, 1))
    )
    for predict in (
        lambda silver_df: collect_columns(
            forecast_volume(silver_df, CUTOFF), "forecast_count"
        ),
        lambda silver_df: collect_columns(
            predict_high_cost_risk(silver_df, CUTOFF, path), "risk"
        ),
    ):
        assert predict(recent_df.union(historical_df)) != pytest.approx(
            predict(recent_df), rel=1e-3
        )
