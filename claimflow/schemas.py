"""Source data schemas. Readers always pass them explicitly to avoid the cost of schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def text_struct(*names: str) -> StructType:
    """Build a struct of nullable string fields."""
    return StructType([StructField(name, StringType()) for name in names])


# Claim field names as they appear in the source. Bronze column names are the lowercase equivalents.
CLAIM_FIELDS = (
    "id",
    "resourceType",
    "patient_id",
    "status",
    "service_date",
    "provider_name",
    "provider_npi",
    "diagnosis_code",
    "diagnosis_description",
    "procedure_code",
    "procedure_description",
    "billed_amount",
    "approved_amount",
    "patient_responsibility",
    "insurance_plan",
    "patient_name",
    "patient_dob",
    "_source",
    "_ingested_at",
)
CLAIM_AMOUNTS = ("billed_amount", "approved_amount", "patient_responsibility")
CLAIM_COLUMNS = tuple(field.lower() for field in CLAIM_FIELDS)

BRONZE_CLAIMS = text_struct(*CLAIM_COLUMNS).add("ingest_date", DateType())

PATIENT_RESOURCES = (
    text_struct("id", "resourcetype")
    .add("name", ArrayType(text_struct("family").add("given", ArrayType(StringType()))))
    .add("gender", StringType())
    .add("birthdate", StringType())
    .add("address", ArrayType(text_struct("city", "state", "country")))
    .add("telecom", ArrayType(text_struct("system", "value")))
    .add("run_date", DateType())
)

LAB_LINES = text_struct(
    "result_id",
    "patient_id",
    "test_code",
    "result_value",
    "unit",
    "ref_low",
    "ref_high",
    "collected_at",
    "comment",
)

PROVIDERS = text_struct("provider_npi", "provider_name", "specialty", "state")
DIAGNOSIS_CODES = text_struct("diagnosis_code", "diagnosis_description").add(
    "chronic", BooleanType()
)
PROCEDURE_CODES = text_struct("procedure_code", "procedure_description")
ERASURE_REQUESTS = (
    StructType()
    .add("request_id", LongType())
    .add("patient_id", StringType())
    .add("requested_on", DateType())
)


def _delivered_files_schema(text_column: str) -> StructType:
    return (
        StructType()
        .add("file_id", LongType())
        .add("file_name", StringType())
        .add("run_date", DateType())
        .add(text_column, StringType())
    )


DELIVERED_FILES = _delivered_files_schema("body")
HL7_FILES = _delivered_files_schema("message")


@dataclass(frozen=True)
class SchemaChange:
    """A column-level schema difference: `added`, `missing` or `type_changed`."""

    column: str
    change: str
    expected_type: str | None
    found_type: str | None


def diff_schemas(expected: StructType, found: StructType) -> list[SchemaChange]:
    """Compare two schemas by column name. No data is read."""
    expected_types, found_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (expected, found)
    )
    changes = []
    for name in expected_types | found_types:
        expected_type = expected_types.get(name)
        found_type = found_types.get(name)
        if expected_type != found_type:
            change = (
                "type_changed"
                if expected_type and found_type
                else "missing" if expected_type else "added"
            )
            changes.append(SchemaChange(name, change, expected_type, found_type))
    return changes
