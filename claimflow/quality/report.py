"""Publishing and scoring of rule results, and the quality gate between silver and gold."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimflow.quality.checks import QualityError
from claimflow.quality.suites import DEFAULT_LIMITS, Limits, run_suite
from claimflow.silver.claims import silver_claims
from claimflow.storage.folders import Location
from claimflow.storage.tables import read_table, overwrite_table

log = logging.getLogger(__name__)

# Minimum percentage of silver rules that must pass for gold to be loaded.
GOLD_THRESHOLD = 90.0

_HTML_COLUMNS = ("layer", "rule", "row_count", "evaluated", "failed")


def validate_layers(
    bronze: DataFrame,
    silver: DataFrame,
    report_path: str,
    limits: Limits = DEFAULT_LIMITS,
    batch_date: dt.date | None = None,
) -> DataFrame:
    """Run the bronze and silver suites, publish one report even if rules fail, and return the rule results.

    If `batch_date` is given, the row count limits apply to that day's ingested rows and the claims derived from them.
    """
    bronze_limits = silver_limits = limits
    if batch_date:
        batch = bronze.where(F.col("ingest_date") == batch_date)
        bronze_limits = replace(limits, batch_rows=batch.count())
        silver_limits = replace(
            limits, batch_rows=silver_claims(batch, ["claim_id"]).count()
        )
    results = run_suite(bronze, "bronze", bronze_limits).unionByName(
        run_suite(silver, "silver", silver_limits)
    )
    return publish_report(results, report_path)


def publish_report(results: DataFrame, report_path: str) -> DataFrame:
    """Write rule results, one row per rule, to the `results` table and `report.html` under `report_path`."""
    return publish_results(results.sparkSession, results.collect(), report_path)


def publish_results(
    spark: SparkSession, results: Sequence[Row], report_path: str
) -> DataFrame:
    """Publish results already collected to the driver. See `publish_report`."""
    Location(spark, f"{report_path}/report.html").write_text(_render_html(results))
    results_df = spark.createDataFrame(
        pa.Table.from_pylist([result.asDict() for result in results])
    )
    return overwrite_table(results_df.coalesce(1), f"{report_path}/results")


def compute_pass_percentage(results: Sequence[Row]) -> float:
    """Return the percentage of rules that passed."""
    return 100 * sum(result.success for result in results) / len(results)


def failed_rules(results: Sequence[Row]) -> str:
    return ", ".join(sorted(result.rule for result in results if not result.success))


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    return read_table(spark, f"{report_path}/results")


def layer_scores(results: DataFrame, threshold: float = GOLD_THRESHOLD) -> DataFrame:
    """Compute each layer's pass percentage. Only silver can block gold, and a score equal to `threshold` passes."""
    score = 100 * F.col("passed") / F.col("rules")
    return (
        results.groupBy("layer")
        .agg(
            F.max("row_count").alias("row_count"),
            F.count("*").cast("int").alias("rules"),
            F.count_if("success").cast("int").alias("passed"),
            F.array_sort(
                F.collect_list(F.when(~F.col("success"), F.col("rule")))
            ).alias("failures"),
        )
        .select(
            "layer",
            "row_count",
            "rules",
            "passed",
            score.alias("score"),
            F.array_join("failures", ",").alias("failed_rules"),
            ((F.col("layer") == "silver") & (score < threshold)).alias("blocks_gold"),
        )
    )


def require_gold_quality(results: DataFrame, threshold: float = GOLD_THRESHOLD) -> None:
    """Raise `QualityError` if silver has no results or scores below `threshold`."""
    silver_summary = (
        layer_scores(results, threshold).where(F.col("layer") == "silver").first()
    )
    if silver_summary is None:
        raise QualityError("gold is blocked: the report has no results for silver")
    if silver_summary.blocks_gold:
        raise QualityError(
            f"gold is blocked: silver scored {silver_summary.score:.1f}, under {threshold:g} (failed: {silver_summary.failed_rules})"
        )


def passes_gate(silver_results: Sequence[Row], threshold: float) -> bool:
    """Return whether enough silver rules passed to load gold. If not, log a warning listing the failed rules."""
    passes = compute_pass_percentage(silver_results) >= threshold
    if not passes:
        log.warning(
            "gold is held back: silver scored %s (%s)",
            compute_pass_percentage(silver_results),
            failed_rules(silver_results),
        )
    return passes


def require_all_passed(results: DataFrame) -> None:
    """Raise `QualityError` listing the failed rules, if there are any."""
    if failed := failed_rules(results.collect()):
        raise QualityError(f"rules failed: {failed}")


def _render_html(results: Sequence[Row]) -> str:
    def render_row(tag: str, cells: Sequence[object]) -> str:
        return (
            "<tr>"
            + "".join(f"<{tag}>{escape(str(cell))}</{tag}>" for cell in cells)
            + "</tr>"
        )

    failures_first = sorted(
        results, key=lambda result: (result.layer, result.success, result.rule)
    )
    lines = [
        '<!doctype html><meta charset="utf-8"><title>Claims data quality</title>',
        f"<h1>{sum(result.success for result in results)} of {len(results)} rules passed</h1>",
        "<table>",
        render_row("th", [*_HTML_COLUMNS, "outcome"]),
        *(
            render_row(
                "td",
                [
                    *(result[name] for name in _HTML_COLUMNS),
                    "passed" if result.success else "FAILED",
                ],
            )
            for result in failures_first
        ),
        "</table>",
    ]
    return "\n".join(lines) + "\n"
