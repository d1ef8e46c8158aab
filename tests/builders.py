"""Builders for small test inputs. All patients, providers and claims are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.schemas import BRONZE_CLAIMS, DELIVERED_FILES, PATIENT_RESOURCES
from claimflow.silver.claims import silver_claims

day = dt.date.fromisoformat

RUN_DATE = day("2025-03-10")
LAB_HEADER = "result_id,patient_id,test_code,result_value,unit,ref_low,ref_high,collected_at,comment"


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_claim(claim_id: str | None = "C1", **overrides) -> dict:
    """Build a bronze claim row from valid defaults and any field `overrides`."""
    defaults = {
        "id": claim_id,
        "resourcetype": "Claim",
        "patient_id": "P1",
        "status": "APPROVED",
        "service_date": "2025-03-01",
        "provider_name": "North Clinic",
        "provider_npi": "N1",
        "diagnosis_code": "E11.9",
        "diagnosis_description": "Diabetes",
        "procedure_code": "X1",
        "procedure_description": "Check-up",
        "billed_amount": "100.00",
        "approved_amount": "80.00",
        "insurance_plan": "Basic",
        "_source": "FHIR_R4",
        "_ingested_at": "2025-03-10T08:00:00",
        "ingest_date": RUN_DATE,
    }
    return defaults | overrides


def make_bronze(spark: SparkSession, *claims: dict) -> DataFrame:
    return frame(spark, BRONZE_CLAIMS, claims)


def make_silver(spark: SparkSession, *claims: dict) -> DataFrame:
    return silver_claims(make_bronze(spark, *claims))


def make_claim_file(*claims: dict) -> str:
    """Serialize `claims` as the JSON body of a delivered claim file."""
    records = [
        {name: value for name, value in row.items() if name != "ingest_date"}
        for row in claims
    ]
    return json.dumps(records, indent=2).replace('"resourcetype"', '"resourceType"')


def make_files(
    spark: SparkSession,
    *bodies: str | None,
    first_id: int = 1,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    rows = [
        (file_id, f"file-{file_id}", run_date, body)
        for file_id, body in enumerate(bodies, first_id)
    ]
    return frame(spark, DELIVERED_FILES, rows)


def make_hl7_message(
    event: str = "A01",
    time: str = "20250301080000",
    patient: str = "P1",
    facility: str = "N1",
    ward: str = "ICU",
) -> str:
    """Build an HL7 message with a control ID derived from its content, so identical calls simulate redelivery."""
    return "\n".join(
        [
            rf"MSH|^~\&|WARD|{facility}|DESK|MAIN|{time}||ADT^{event}|{patient}-{event}-{time}|P|2.5",
            f"EVN|{event}|{time}",
            f"PID|1||{patient}^^^REG||Example^Ada||19800102|F|||Sampletown^^West^^ZZ",
            f"PV1|1|I|{ward}^7^B|E||D1^Test^Tom",
            "DG1|1||E11.9^Diabetes|",
        ]
    )


def patient(
    patient_id: str | None = "P1",
    family: str | None = "Example",
    phone: str = "555",
    **overrides,
) -> dict:
    defaults = {
        "id": patient_id,
        "resourcetype": "Patient",
        "name": [{"family": family, "given": ["Ada"]}],
        "gender": "female",
        "birthdate": "1980-01-02",
        "address": [{"city": "Sampletown", "state": "West", "country": "ZZ"}],
        "telecom": [{"system": "phone", "value": phone}],
        "run_date": RUN_DATE,
    }
    return defaults | overrides


def make_patient_resources(spark: SparkSession, *patients: dict) -> DataFrame:
    return frame(spark, PATIENT_RESOURCES, patients)


def data_files(path: str) -> set[Path]:
    """Return a table's Parquet files. File names are unique to each write."""
    return set(Path(path).rglob("*.parquet"))
