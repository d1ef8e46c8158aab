"""Parse FHIR R4 bundles. References are local to a bundle, so they are resolved within each row without a join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from claimflow.functions.documents import (
    extract_elements,
    extract_fields,
    parse_elements,
    parse_object,
    extract_string,
    parse_tagged_objects,
)
from claimflow.functions.parsing import exact_date, finite_number
from claimflow.schemas import CLAIM_COLUMNS, text_struct
from claimflow.sources.files import repartition_files

_PATIENT_URL = "Patient/"
_LINEAGE_COLUMNS = ("file_id", "file_name", "run_date")

# Read all leaf fields and array elements as strings, so a type mismatch affects only that value.
_STRING_ARRAY = ArrayType(StringType())
_CODING = text_struct("code", "display")
_CONCEPT = StructType().add("coding", _STRING_ARRAY)
_INSURANCE = text_struct("focal").add("coverage", text_struct("display"))
_DIAGNOSIS = text_struct("sequence").add("diagnosisCodeableConcept", _CONCEPT)
_ITEM = (
    StructType()
    .add("productOrService", _CONCEPT)
    .add("net", text_struct("value"))
    .add("diagnosisSequence", _STRING_ARRAY)
)
_RESOURCE = (
    text_struct("resourceType", "id", "status")
    .add("patient", text_struct("reference"))
    .add("billablePeriod", text_struct("start"))
    .add("provider", text_struct("display").add("identifier", text_struct("value")))
    .add("total", text_struct("value"))
    .add("insurance", _STRING_ARRAY)
    .add("diagnosis", _STRING_ARRAY)
    .add("item", _STRING_ARRAY)
)
_ENTRY = text_struct("fullUrl").add("resource", _RESOURCE)
_BUNDLE = text_struct("resourceType").add("entry", _STRING_ARRAY)


def is_bundle(body: Column) -> Column:
    """Return whether the file body is a complete JSON object with resource type Bundle."""
    return _parse_bundle(body).isNotNull()


def extract_bundle_resources(files: DataFrame) -> DataFrame:
    """Return one row per resource object in each parseable bundle, with file lineage, `resource_no` and tagged JSON."""
    is_object = F.col("body").rlike(r"^\s*+\{")
    top_level_fields = F.transform(
        parse_tagged_objects(F.col("body")),
        lambda document: extract_fields(document, "resourceType", "entry"),
    )
    bundle = F.when(
        is_object,
        _first_match(
            top_level_fields,
            lambda fields: extract_string(fields.resourceType) == "Bundle",
        ),
    )
    resources = F.posexplode_outer(tagged_resources(bundle.entry)).alias(
        "resource_no", "resource"
    )
    return (
        repartition_files(files)
        .select(*_LINEAGE_COLUMNS, resources)
        .dropna(subset="resource")
    )


def tagged_resources(entries_json: Column, has_tags: bool = True) -> Column:
    """Extract the resource objects from a bundle's `entry`, given as tagged JSON or as JSON that needs no tags."""
    entries = extract_elements(entries_json)
    resources = F.transform(
        entries,
        lambda entry: extract_fields(entry, "resource", has_tags=has_tags).resource,
    )
    return F.coalesce(
        F.filter(resources, lambda resource: resource.startswith("{")), F.array()
    )


def bundle_claims(files: DataFrame) -> DataFrame:
    """Flatten each Claim entry into one row with its patient, focal insurance and principal diagnosis."""
    flat_columns = _flat_claim_columns()
    return (
        _claim_entries(files)
        .withColumns(flat_columns)
        .select(*_LINEAGE_COLUMNS, "entry_no", *flat_columns)
    )


def bundles_to_bronze(files: DataFrame) -> DataFrame:
    """Map bundled claims to the bronze schema, so the same silver rules apply as for claim files.

    A Claim resource is an unadjudicated request, so `active` maps to `PENDING`. Other statuses pass through
    and are rejected by silver. The procedure comes from the first item, and the run date determines the version.
    """
    flat_columns = _flat_claim_columns()
    claim = F.col("claim")
    procedure = _first_coding(_parse_first(claim.item, _ITEM).productOrService)
    fields = flat_columns | {
        "id": claim.id,
        "resourcetype": claim.resourceType,
        "status": F.when(claim.status == "active", "PENDING").otherwise(claim.status),
        "diagnosis_description": _find_diagnosis(claim.diagnosis, F.lit(1)).display,
        "procedure_code": procedure.code,
        "procedure_description": procedure.display,
        "_source": F.lit("FHIR_R4"),
        "_ingested_at": F.col("run_date"),
    }
    string_columns = (
        fields.get(name, F.lit(None)).cast("string").alias(name)
        for name in CLAIM_COLUMNS
    )
    return _claim_entries(files).select(
        *string_columns, F.col("run_date").alias("ingest_date")
    )


def bundle_claim_items(files: DataFrame) -> DataFrame:
    """Return one row per claim line item, with its procedure, amount and referenced diagnosis."""
    exploded_items = F.posexplode(parse_elements(F.col("claim.item"), _ITEM)).alias(
        "index", "item"
    )
    items_df = _claim_entries(files).select(
        "file_id", "entry_no", "claim.id", "claim.diagnosis", exploded_items
    )
    item = F.col("item")
    procedure = _first_coding(item.productOrService)
    diagnosis_sequence = F.get(item.diagnosisSequence, 0).try_cast("double")
    return items_df.select(
        "file_id",
        "entry_no",
        (F.col("index") + 1).alias("item_no"),
        F.col("id").alias("claim_id"),
        procedure.code.alias("procedure_code"),
        procedure.display.alias("procedure_description"),
        finite_number(item.net.value).alias("net_amount"),
        _find_diagnosis(F.col("diagnosis"), diagnosis_sequence).code.alias(
            "diagnosis_code"
        ),
    )


def _flat_claim_columns() -> dict[str, Column]:
    claim = F.col("claim")
    reference = claim.patient.reference
    id_from_reference = F.substr(reference, F.lit(len(_PATIENT_URL) + 1))
    id_from_entry = _first_match(
        F.col("patients"), lambda entry: entry.fullUrl == reference
    ).id
    focal_insurance = _first_match(
        parse_elements(claim.insurance, _INSURANCE),
        lambda insurance: insurance.focal == "true",
    )
    return {
        "claim_id": claim.id,
        "status": claim.status,
        "patient_id": F.when(
            reference.startswith(_PATIENT_URL), id_from_reference
        ).otherwise(id_from_entry),
        "service_date": exact_date(F.substring(claim.billablePeriod.start, 1, 10)),
        "provider_npi": claim.provider.identifier.value,
        "provider_name": claim.provider.display,
        "insurance_plan": focal_insurance.coverage.display,
        "diagnosis_code": _find_diagnosis(claim.diagnosis, F.lit(1)).code,
        "billed_amount": finite_number(claim.total.value),
        "item_count": F.coalesce(F.array_size(claim.item), F.lit(0)),
    }


def _claim_entries(files: DataFrame) -> DataFrame:
    """Return one row per Claim entry, with the URLs and IDs of the patients in its bundle."""
    bundles_df = repartition_files(files).select(
        *_LINEAGE_COLUMNS,
        parse_elements(_parse_bundle(F.col("body")).entry, _ENTRY).alias("entries"),
    )
    patients = F.transform(
        F.filter("entries", lambda entry: entry.resource.resourceType == "Patient"),
        lambda entry: F.struct(
            entry.fullUrl.alias("fullUrl"), entry.resource.id.alias("id")
        ),
    )
    # With a non-outer explode, Spark would infer a filter for empty arrays that parses every bundle a second time.
    entries_df = bundles_df.withColumn("patients", patients).select(
        *_LINEAGE_COLUMNS,
        "patients",
        F.posexplode_outer("entries").alias("index", "entry"),
    )
    return entries_df.where(F.col("entry.resource.resourceType") == "Claim").select(
        *_LINEAGE_COLUMNS,
        "patients",
        (F.col("index") + 1).alias("entry_no"),
        F.col("entry.resource").alias("claim"),
    )


def _parse_bundle(body: Column) -> Column:
    return _first_match(
        F.array(parse_object(body, _BUNDLE)),
        lambda document: document.resourceType == "Bundle",
    )


def _find_diagnosis(diagnoses: Column, sequence: Column) -> Column:
    diagnosis = _first_match(
        parse_elements(diagnoses, _DIAGNOSIS),
        lambda entry: entry.sequence.try_cast("double") == sequence,
    )
    return _first_coding(diagnosis.diagnosisCodeableConcept)


def _first_coding(concept: Column) -> Column:
    return _parse_first(concept.coding, _CODING)


def _parse_first(json_strings: Column, schema: StructType) -> Column:
    return F.get(parse_elements(F.slice(json_strings, 1, 1), schema), 0)


def _first_match(array: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.get(F.filter(array, predicate), 0)
