"""Recover rejected claims whose values are parseable but not in the format that silver requires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import matching_labels
from claimflow.functions.parsing import is_full_match
from claimflow.operators.layout import repartition_if_small
from claimflow.silver.claims import silver_claims


def repair_rows(bronze_df: DataFrame) -> DataFrame:
    """Repair formatting errors and list the changed columns in `repairs`. Valid rows pass through unchanged.

    Only unambiguous formats are repaired. Ambiguous values such as `01/03/2025` and `1,234` stay rejected.
    """
    repaired_values = _repaired_values()
    repaired_columns = matching_labels(
        {name: value.isNotNull() for name, value in repaired_values.items()}
    )
    return bronze_df.withColumns(
        {name: F.coalesce(value, name) for name, value in repaired_values.items()}
        | {"repairs": F.array_join(repaired_columns, ",")}
    )


def recovered_versions(bronze_df: DataFrame) -> DataFrame:
    """Return the repaired rows that would enter silver as a new claim or supersede all originally valid versions."""
    repaired_df = repair_rows(repartition_if_small(bronze_df, "id"))
    return silver_claims(repaired_df, added={"repairs": F.col("repairs")}).where(
        F.col("repairs") != ""
    )


def _repaired_values() -> dict[str, Column]:
    """Map each repairable column to an expression for its corrected string, which is null if no repair applies."""
    amount = F.col("billed_amount")
    service_date = F.col("service_date")
    status = F.col("status")
    has_thousands_separator = is_full_match(amount, r"\d{1,3}(?:,\d{3})++\.\d++")
    date_from_compact = F.when(
        is_full_match(service_date, r"\d{8}"),
        F.regexp_replace(service_date, "(....)(..)(..)", "$1-$2-$3"),
    )
    date_from_timestamp = F.when(
        is_full_match(service_date, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"),
        F.substring(service_date, 1, 10),
    )
    return {
        "billed_amount": F.when(has_thousands_separator, F.replace(amount, F.lit(","))),
        "service_date": F.coalesce(date_from_compact, date_from_timestamp),
        "status": F.when(F.trim(status) != status, F.trim(status)),
    }
