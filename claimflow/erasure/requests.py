"""Identify the patients who have requested erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_patient_id(column: str = "patient_id") -> Column:
    """Uppercase and trim a patient ID so that formatting variants match. Blank IDs become null."""
    return F.nullif(F.trim(F.upper(column)), F.lit(""))


def get_requesting_patients(requests: DataFrame) -> DataFrame:
    """Return each requester's normalized patient ID (`person`) and earliest request date (`first_asked`)."""
    valid_requests = requests.withColumn("person", normalize_patient_id()).dropna(
        subset="person"
    )
    return valid_requests.groupBy("person").agg(
        F.min("requested_on").alias("first_asked")
    )
