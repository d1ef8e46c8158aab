"""Checks for PII and PHI exposure. Findings never include the sensitive values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import matching_labels
from claimflow.functions.text import PII_COLUMNS, REDACTED, normalize_name
from claimflow.operators.lookup import join_lookup
from claimflow.quality.checks import QualityError

SEARCHED_COLUMNS = (*PII_COLUMNS, "diagnosis_description", "procedure_description")
AUDITED_COLUMNS = ("claim_id", "patient_id", "provider_npi", *SEARCHED_COLUMNS)

# Shorter names match inside ordinary words and produce too many false positives.
MIN_NAME_LENGTH = 3


def require_masked(silver: DataFrame) -> None:
    """Raise QualityError if any name or birth date in silver is not `REDACTED`."""
    unmasked_counts = silver.agg(
        *(
            F.count_if(~F.col(name).eqNullSafe(REDACTED)).alias(name)
            for name in PII_COLUMNS
        )
    )
    violations = [
        f"{name} in {count} rows"
        for name, count in unmasked_counts.first().asDict().items()
        if count
    ]
    if violations:
        raise QualityError(f"silver is not masked: {', '.join(violations)}")


def require_anonymous(tables: Mapping[str, DataFrame]) -> None:
    """Raise QualityError if any table has a patient-identifying column."""
    forbidden_columns = {"patient_id", *PII_COLUMNS}
    violations = [
        f"{name}.{column}"
        for name, df in tables.items()
        for column in df.columns
        if column.lower() in forbidden_columns
    ]
    if violations:
        raise QualityError(f"gold must not identify patients: {', '.join(violations)}")


def find_phi_leaks(silver: DataFrame, patients: DataFrame) -> DataFrame:
    """Find claims whose text columns contain their own patient's family name or birth date."""

    def build_finding(column: str, kind: str) -> Column:
        labels = F.struct(
            F.lit(column).alias("column_name"), F.lit(kind).alias("phi_kind")
        )
        return F.when(_contains_phi(column, kind), labels)

    findings = F.array(
        *(
            build_finding(column, kind)
            for column in SEARCHED_COLUMNS
            for kind in ("name", "birth_date")
        )
    )
    return (
        join_lookup(silver, _phi_search_terms(patients), "patient_id")
        .select("claim_id", F.inline(findings), "provider_npi")
        .where(F.col("phi_kind").isNotNull())
    )


def scrub_descriptions(
    silver: DataFrame,
    patients: DataFrame,
    diagnosis_codes: DataFrame,
    procedure_codes: DataFrame,
) -> DataFrame:
    """Replace descriptions containing PHI with the code's reference description, or redact them if there is none.

    The entire text is replaced because a note that names the patient often contains other PHI. `is_scrubbed`
    flags the modified claims.
    """
    claims = join_lookup(silver, _phi_search_terms(patients), "patient_id", "left")
    scrubbed_columns = {}
    for code_type, code_lookup in {
        "diagnosis": diagnosis_codes,
        "procedure": procedure_codes,
    }.items():
        code = f"{code_type}_code"
        description = f"{code_type}_description"
        reference = f"listed_{code_type}"
        claims = join_lookup(
            claims,
            code_lookup.select(code, F.col(description).alias(reference)),
            code,
            "left",
        )
        has_phi = _contains_phi(description, "name") | _contains_phi(
            description, "birth_date"
        )
        scrubbed_columns[description] = F.when(
            has_phi, F.coalesce(reference, F.lit(REDACTED))
        ).otherwise(F.col(description))
    return (
        claims.withColumns({"sent": F.array(*scrubbed_columns)} | scrubbed_columns)
        .withColumn("is_scrubbed", F.array(*scrubbed_columns) != F.col("sent"))
        .select(*silver.columns, "is_scrubbed")
    )


def find_demographic_conflicts(
    fhir_patients: DataFrame, hl7_patients: DataFrame
) -> DataFrame:
    """Return each patient's demographic fields that differ between FHIR and HL7. Nulls never count as conflicts."""

    def differs(field: str) -> Column:
        return normalize_name(f"fhir.{field}") != normalize_name(f"hl7.{field}")

    gender = F.col("fhir.gender")
    sex = F.col("hl7.sex")
    conflicts = {
        field: differs(field) for field in ("family_name", "given_name", "city")
    } | {
        "birth_date": F.col("fhir.birth_date") != F.col("hl7.birth_date"),
        "gender": ((gender == "male") & (sex == "F"))
        | ((gender == "female") & (sex == "M")),
    }
    joined_df = fhir_patients.alias("fhir").join(
        hl7_patients.alias("hl7"), "patient_id"
    )
    return joined_df.select(
        "patient_id",
        F.explode(matching_labels(conflicts)).alias("field_name"),
        F.col("hl7.file_id").alias("hl7_file_id"),
        F.col("fhir.run_date").alias("fhir_run_date"),
    )


def _phi_search_terms(patients: DataFrame) -> DataFrame:
    """Return each patient's `name` and `birth_date` as search strings."""
    name = F.when(
        F.length(F.trim("family_name")) >= MIN_NAME_LENGTH,
        normalize_name("family_name"),
    )
    return patients.select(
        "patient_id", name.alias("name"), F.col("birth_date").cast("string")
    )


def _contains_phi(text_column: str, phi_column: str) -> Column:
    return (F.col(text_column) != REDACTED) & F.lower(text_column).contains(
        F.col(phi_column)
    )
