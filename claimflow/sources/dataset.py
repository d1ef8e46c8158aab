"""Read source feeds and reference tables from a data directory, where each is stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow import schemas
from claimflow.sources.files import read_file_table
from claimflow.storage.tables import read_table

TABLE_SCHEMAS = {
    "raw_claims": schemas.BRONZE_CLAIMS,
    "claim_files": schemas.DELIVERED_FILES,
    "fhir_bundles": schemas.DELIVERED_FILES,
    "hl7_messages": schemas.HL7_FILES,
    "lab_files": schemas.DELIVERED_FILES,
    "fhir_patients": schemas.PATIENT_RESOURCES,
    "providers": schemas.PROVIDERS,
    "diagnosis_codes": schemas.DIAGNOSIS_CODES,
    "procedure_codes": schemas.PROCEDURE_CODES,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}
FEEDS = ("claim_files", "fhir_bundles", "hl7_messages", "lab_files")


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its predefined schema."""
    return read_table(spark, input_path(data_dir, name), TABLE_SCHEMAS[name])


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed from the data directory, with one row per delivered file."""
    return read_file_table(spark, input_path(data_dir, name), TABLE_SCHEMAS[name])
