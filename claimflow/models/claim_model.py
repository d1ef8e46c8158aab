"""Predict a claim outcome between 0 and 1, such as denial or the approved fraction of the bill.

Procedure, plan and provider are target-encoded, with rare values smoothed towards the overall mean.
A linear model combines these encodings with the billed amount and a late-filing flag.
The encodings are joined from lookup tables, so the number of providers is not limited by memory.
No adjudication results of the claim itself are used as features.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.parsing import utc_date
from claimflow.models.linear import LinearModel
from claimflow.operators.lookup import join_lookup
from claimflow.session import run_concurrently
from claimflow.storage.folders import Location
from claimflow.storage.tables import read_table, write_table

CATEGORIES = ("procedure", "plan", "provider")
INPUT_COLUMNS = (
    "procedure_code",
    "insurance_plan",
    "provider_npi",
    "billed_amount",
    "service_date",
    "ingested_at",
)

# Smoothing weight: a category's own mean outweighs the overall mean once it has more than this many claims.
PRIOR_CLAIMS = 30
LATE_FILING_DAYS = 90

_FEATURES = (
    *(f"{category}_effect" for category in CATEGORIES),
    "relative_bill",
    "excess_bill",
    "filed_late",
)


@dataclass(frozen=True)
class ClaimModel:
    """A model stored under `path` as one aggregate table per category, plus `model.json` for the other parameters."""

    path: str
    mean_outcome: float
    is_binary: bool
    linear: LinearModel | None = None

    @classmethod
    def train(
        cls, claims: DataFrame, outcome: Column, is_binary: bool, path: str
    ) -> ClaimModel:
        """Train and save a model that predicts `outcome`. Scans `claims` several times."""
        spark = claims.sparkSession
        training_df = _with_categories(claims).withColumn(
            "outcome", outcome.cast("double")
        )

        def write_totals(category: str) -> None:
            totals = training_df.groupBy(category).agg(
                F.count("*").alias(f"{category}_claims"),
                F.sum("outcome").alias(f"{category}_total"),
                F.avg(F.log("billed_amount")).alias(f"{category}_log_bill"),
            )
            write_table(totals.dropna(subset=category), f"{path}/{category}")

        def compute_overall_mean() -> float:
            return training_df.agg(F.avg("outcome")).first()[0] or 0.0

        mean_outcome, *_ = run_concurrently(
            spark,
            [
                compute_overall_mean,
                *(partial(write_totals, name) for name in CATEGORIES),
            ],
        )
        features = cls(path, mean_outcome, is_binary)._with_features(
            training_df, own_outcome=F.col("outcome")
        )
        linear = LinearModel.fit(
            features, _FEATURES, "outcome", is_binary, penalty=1e-4
        )
        params = {"mean_outcome": mean_outcome, "linear": asdict(linear)}
        Location(spark, f"{path}/model.json").write_text(json.dumps(params, indent=2))
        return cls(path, mean_outcome, is_binary, linear)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClaimModel:
        params = json.loads(Location(spark, f"{path}/model.json").read_text())
        linear = LinearModel(**params["linear"])
        return cls(path, params["mean_outcome"], linear.is_logistic, linear)

    def score(self, claims: DataFrame) -> DataFrame:
        """Add `prediction` and the baseline `procedure_mean`, the procedure's unsmoothed training mean.

        Null and unseen categories fall back to the overall mean.
        """
        procedure_mean = F.coalesce(
            F.col("procedure_total") / F.col("procedure_claims"),
            F.lit(self.mean_outcome),
        )
        return self._with_features(_with_categories(claims)).select(
            *claims.columns,
            _clamp(self.linear.prediction(), 0.0, 1.0).alias("prediction"),
            procedure_mean.alias("procedure_mean"),
        )

    def _with_features(
        self, claims: DataFrame, own_outcome: Column | None = None
    ) -> DataFrame:
        """Add the features. In training, `own_outcome` enables leave-one-out encoding to avoid target leakage."""

        def target_encode(category: str) -> Column:
            total = F.col(f"{category}_total")
            count = F.col(f"{category}_claims")
            if own_outcome is not None:
                total, count = total - own_outcome, count - 1
            smoothed_mean = (F.zeroifnull(total) + PRIOR_CLAIMS * self.mean_outcome) / (
                F.zeroifnull(count) + PRIOR_CLAIMS
            )
            return (
                -F.log(1 / _clamp(smoothed_mean, 1e-6, 1 - 1e-6) - 1)
                if self.is_binary
                else smoothed_mean
            )

        for category in CATEGORIES:
            claims = join_lookup(
                claims,
                read_table(claims.sparkSession, f"{self.path}/{category}"),
                category,
                "left",
            )
        relative_bill = _clamp(
            F.zeroifnull(F.log("billed_amount") - F.col("procedure_log_bill")),
            -2.0,
            2.0,
        )
        filed_late = (
            F.datediff(utc_date("ingested_at"), "service_date") > LATE_FILING_DAYS
        )
        return claims.withColumns(
            {f"{category}_effect": target_encode(category) for category in CATEGORIES}
            | {
                "relative_bill": relative_bill,
                "excess_bill": F.greatest(relative_bill, F.lit(0.0)),
                "filed_late": filed_late.eqNullSafe(True).cast("double"),
            }
        )


def _with_categories(claims: DataFrame) -> DataFrame:
    # Normalize case, since some senders submit plan names in upper case.
    values = (F.col("procedure_code"), F.upper("insurance_plan"), F.col("provider_npi"))
    return claims.withColumns(dict(zip(CATEGORIES, values, strict=True)))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), value))
