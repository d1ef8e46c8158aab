"""Data quality suites for bronze and silver claims."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import exact_date, finite_number
from claimflow.functions.text import PII_COLUMNS, REDACTED
from claimflow.quality import rules
from claimflow.quality.rules import Rule
from claimflow.silver.claims import STATUSES


@dataclass(frozen=True)
class Limits:
    """Suite thresholds and allowed values. Defaults cover the ICD-10 format, claim statuses and typical volumes.

    `max_rows` may be None for no upper limit. If `batch_rows` (the size of the latest batch) is given,
    the row count limits apply to it instead of the whole table.
    """

    min_billed: float = 0
    max_billed: float = 1_000_000
    min_rows: int = 1_000
    max_rows: int | None = 10_000_000
    batch_rows: int | None = None
    diagnosis_pattern: str = r"[A-Z]\d{2,3}(\.\d{1,4})?"
    statuses: Sequence[str] = STATUSES
    source: str = "FHIR_R4"


DEFAULT_LIMITS = Limits()

SILVER_RULE_COLUMNS = (
    "claim_id",
    "service_date",
    "billed_amount",
    "diagnosis_code",
    "claim_status",
    *PII_COLUMNS,
)


def bronze_rules(limits: Limits = DEFAULT_LIMITS) -> list[Rule]:
    """Return the rules for raw claims. Unparseable billed amounts and service dates count as failures."""
    billed = finite_number("billed_amount")
    approved = finite_number("approved_amount")
    has_billed = F.col("billed_amount").isNotNull()
    return [
        rules.not_null("id_not_null", "id"),
        rules.not_null("service_date_not_null", "service_date"),
        rules.expect(
            "service_date_format",
            exact_date("service_date").isNotNull(),
            F.col("service_date").isNotNull(),
        ),
        rules.expect(
            "billed_between",
            billed.between(limits.min_billed, limits.max_billed),
            has_billed,
        ),
        rules.expect("billed_positive", billed > 0, has_billed),
        rules.matches("diagnosis_format", "diagnosis_code", limits.diagnosis_pattern),
        rules.in_set("status_in_set", "status", limits.statuses),
        rules.in_set("source_is_fhir", "_source", [limits.source]),
        rules.expect(
            "approved_within_billed",
            approved <= billed,
            billed.isNotNull() & (approved > 0),
        ),
        rules.row_count_between(
            "row_count", limits.min_rows, limits.max_rows, limits.batch_rows
        ),
    ]


def silver_rules(limits: Limits = DEFAULT_LIMITS) -> list[Rule]:
    """Return the rules for cleaned claims."""
    billed = F.col("billed_amount")
    return [
        rules.not_null("claim_id_not_null", "claim_id"),
        rules.unique("claim_id_unique", "claim_id"),
        rules.not_null("service_date_not_null", "service_date"),
        rules.expect(
            "billed_between", billed.between(limits.min_billed, limits.max_billed)
        ),
        rules.expect("billed_positive", billed > 0),
        rules.matches("diagnosis_format", "diagnosis_code", limits.diagnosis_pattern),
        rules.expect("status_in_set", F.col("claim_status").isin(*limits.statuses)),
        rules.expect("name_redacted", F.col("patient_name") == REDACTED),
        rules.expect("dob_redacted", F.col("patient_dob") == REDACTED),
        rules.row_count_between(
            "row_count", limits.min_rows, limits.max_rows, limits.batch_rows
        ),
    ]


SUITES = {"bronze": bronze_rules, "silver": silver_rules}


def run_suite(
    claims: DataFrame,
    layer: str,
    limits: Limits = DEFAULT_LIMITS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate a layer's rules on `claims`. For custom rules, call `rules.evaluate`."""
    return rules.evaluate(claims, SUITES[layer](limits), layer, by)


def build_failure_alerts(
    bronze: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build one alert per failed rule and daily batch. Alerts contain counts, never claim values."""
    return (
        run_suite(bronze, "bronze", limits, by=["ingest_date"])
        .where(~F.col("success"))
        .select(
            "ingest_date",
            "rule",
            "layer",
            F.col("row_count").alias("batch_rows"),
            "evaluated",
            "failed",
        )
    )
