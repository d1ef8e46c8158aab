"""Parse patient JSON files containing either an array of FHIR Patient resources or a single resource."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from claimflow.functions.documents import parse_objects
from claimflow.schemas import PATIENT_RESOURCES
from claimflow.sources.files import repartition_files

_JSON_NAMES = {"resourcetype": "resourceType", "birthdate": "birthDate"}


def parse_patient_files(files: DataFrame) -> DataFrame:
    """Return one nested row per resource. A malformed file yields one row with a null ID, which the load rejects."""
    source_fields = (field for field in PATIENT_RESOURCES if field.name != "run_date")
    resource_schema = StructType(
        [
            StructField(_JSON_NAMES.get(field.name, field.name), field.dataType)
            for field in source_fields
        ]
    )
    resources = F.coalesce(
        parse_objects(F.col("body"), resource_schema), F.array(F.lit(None))
    )
    patients_df = repartition_files(files).select(F.inline(resources), "run_date")
    return patients_df.select(*resource_schema.names, "run_date").toDF(
        *PATIENT_RESOURCES.names
    )
