"""Forecast monthly claim volumes per diagnosis.

Total volume follows a linear trend, and each diagnosis is assumed to keep its share of it. Per-diagnosis
annual seasonality and share drift are added with shrinkage, so rare diagnoses get a stable forecast and
frequent ones get their full seasonal pattern. The entire history is used, with exponentially decaying
weights for older months.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import lookup_constant, month_index, sum_or_zero
from claimflow.storage.scratch import materialize

# Half-lives of the recency weights, in months: for a diagnosis's share and seasonality, and for the overall trend.
HALF_LIFE = 24
TREND_HALF_LIFE = 9

# Shrinkage priors: the weighted claim count at which observed seasonality or share drift is shrunk by half.
SEASON_PRIOR = 30
SHARE_PRIOR = 300


def forecast_volume(
    silver: DataFrame, first_month: dt.date, horizon: int = 3
) -> DataFrame:
    """Forecast `horizon` months starting at `first_month`, using only earlier claims.

    Each row also includes the actual count and a naive baseline, the count for the last month of history.
    """
    offset = F.col("offset")
    monthly_counts = materialize(
        silver.dropna(subset="diagnosis_code")
        .groupBy(
            "diagnosis_code",
            (month_index("service_date") - month_index(F.lit(first_month))).alias(
                "offset"
            ),
        )
        .count()
    )
    totals_by_month = dict(
        monthly_counts.where(offset < 0).groupBy("offset").sum("count").collect()
    ) or {-1: 1}
    past_months = np.array(sorted(totals_by_month))
    future_months = np.arange(horizon)
    totals = np.array([totals_by_month[month] for month in past_months], dtype=float)
    recency_weights = 0.5 ** ((past_months[-1] - past_months) / HALF_LIFE)
    past_basis, future_basis = _build_orthogonal_basis(
        past_months, future_months, recency_weights * totals
    )

    def sum_weighted_claims(weights: np.ndarray) -> Column:
        weight_by_month = dict(zip(past_months.tolist(), weights.tolist(), strict=True))
        return sum_or_zero(lookup_constant(weight_by_month, offset) * F.col("count"))

    def count_claims_in_month(month: int) -> Column:
        return sum_or_zero(F.when(offset == month, F.col("count")))

    share = sum_weighted_claims(recency_weights) / float(recency_weights @ totals)
    coefficients = (
        F.try_divide(
            sum_weighted_claims(recency_weights * term),
            share * float(recency_weights * totals @ term**2) + prior,
        )
        for term, prior in zip(
            past_basis, (SEASON_PRIOR, SEASON_PRIOR, SHARE_PRIOR), strict=True
        )
    )
    diagnosis_stats = monthly_counts.groupBy("diagnosis_code").agg(
        (F.min(offset) < 0).alias("has_history"),
        share.alias("share"),
        F.array(*coefficients).alias("strengths"),
        count_claims_in_month(-1).alias("baseline_count"),
        F.array(*map(count_claims_in_month, range(horizon))).alias("actual_counts"),
    )

    def get_month_value(values: np.ndarray) -> Column:
        return F.get(F.lit(values.tolist()), offset)

    factor = sum(
        (
            F.get("strengths", index) * get_month_value(term)
            for index, term in enumerate(future_basis)
        ),
        1,
    )
    forecast = (
        F.col("share")
        * get_month_value(_forecast_linear_trend(past_months, totals, future_months))
        * F.greatest(factor, F.lit(0.0))
    )
    return (
        diagnosis_stats.where("has_history")
        .select("*", F.posexplode("actual_counts").alias("offset", "actual_count"))
        .select(
            "diagnosis_code",
            F.add_months(F.lit(first_month.replace(day=1)), offset).alias("month"),
            "actual_count",
            "baseline_count",
            forecast.alias("forecast_count"),
        )
    )


def _build_orthogonal_basis(
    past_months: np.ndarray, future_months: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Return annual cosine and sine terms and a linear drift term, evaluated over the past and future months.

    Each term is orthogonalized against a constant and the preceding terms, so its coefficient can be
    estimated independently.
    """
    months = np.concatenate([past_months, future_months])
    basis = [np.ones(len(months))]
    for term in (np.cos(months * np.pi / 6), np.sin(months * np.pi / 6), months / 8):
        for previous in basis:
            weighted = weights * previous[: len(past_months)]
            term = term - previous * (weighted @ term[: len(past_months)]) / max(
                weighted @ previous[: len(past_months)], 1.0
            )
        basis.append(term)
    return np.hsplit(np.array(basis[1:]), [len(past_months)])


def _forecast_linear_trend(
    past_months: np.ndarray, totals: np.ndarray, future_months: np.ndarray
) -> np.ndarray:
    """Forecast total claims. Months are weighted by recency and volume, so a few misdated claims cannot skew the fit."""
    weights = np.sqrt(
        totals * 0.5 ** ((past_months[-1] - past_months) / TREND_HALF_LIFE)
    )
    if np.count_nonzero(weights > 1e-3 * weights.max()) < 2:
        return np.full(len(future_months), totals[weights.argmax()])
    return np.polyval(
        np.polyfit(past_months, totals, 1, w=weights), future_months
    ).clip(min=0)
