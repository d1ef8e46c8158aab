"""Text normalization and PII redaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "REDACTED"
PII_COLUMNS = ("patient_name", "patient_dob")


def standard_code(code: Column | str) -> Column:
    """Uppercase a diagnosis, procedure or test code and trim surrounding spaces. Tabs are preserved."""
    return F.trim(F.upper(code))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim surrounding spaces. Accents are preserved."""
    return F.lower(F.trim(name))


def redacted_columns() -> dict[str, Column]:
    """Map each PII column to the redaction placeholder, for use with `withColumns`."""
    return dict.fromkeys(PII_COLUMNS, F.lit(REDACTED))
