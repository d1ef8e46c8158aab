"""Compute and report model evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.storage.folders import Location

log = logging.getLogger(__name__)

# Scores are bucketed in steps of 0.01 percent of 1 + score, so only a histogram has to be sorted.
_BUCKETS_PER_LOG_UNIT = 10_000


def compute_roc_aucs(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> dict[str, float | None]:
    """Compute the ROC AUC of each non-negative score column against a 0/1 label, in one pass.

    Rows with a null label are ignored. The AUC is None unless both classes are present.
    """
    histogram = (
        df.dropna(subset=label_col)
        .unpivot(label_col, list(score_cols), "name", "score")
        .groupBy(
            "name", F.floor(F.log1p("score") * _BUCKETS_PER_LOG_UNIT).alias("step")
        )
        .agg(
            *(
                F.count_if(F.col(label_col) == value).cast("double").alias(name)
                for name, value in [("yes", 1), ("no", 0)]
            )
        )
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy("name").orderBy("step")) - F.col("no") / 2
    )
    aucs = (
        histogram.withColumn("wins", F.col("yes") * negatives_below)
        .groupBy("name")
        .agg(F.try_divide(F.sum("wins"), F.sum("yes") * F.sum("no")))
    )
    return dict.fromkeys(score_cols) | dict(aucs.collect())


def report_quality(
    spark: SparkSession, model_path: str, metrics: Mapping[str, float | None]
) -> None:
    """Log how a model and its baseline did on held-out rows, and keep that beside the model as `quality.json`."""
    log.info("quality of the model at %s: %s", model_path, metrics)
    Location(spark, f"{model_path}/quality.json").write_text(
        json.dumps(metrics, indent=2)
    )
