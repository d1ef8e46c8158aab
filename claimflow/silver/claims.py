"""Transform bronze claims to silver: parse, standardise, filter, mask and deduplicate to the latest version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import (
    COMPACT_DATE,
    ISO_DATE,
    exact_date,
    finite_number,
    iso_timestamp,
)
from claimflow.functions.text import PII_COLUMNS, redacted_columns, standard_code
from claimflow.operators.dedup import first_per_key
from claimflow.operators.layout import is_small, repartition_if_small
from claimflow.operators.sieve import split_possible_duplicates

# Valid claim statuses.
STATUSES = ("APPROVED", "DENIED", "PENDING", "ADJUSTED")

FIELD_PARSERS = {"text": F.col, "number": finite_number}
# Schema evolution: fields added to the claim feed that silver can optionally include.
NEW_FIELDS = {"prior_auth_id": "text", "copay_amount": "number"}

SILVER_COLUMNS = (
    "claim_id",
    "patient_id",
    "service_date",
    "service_year",
    "service_month",
    "provider_name",
    "provider_npi",
    "diagnosis_code",
    "diagnosis_description",
    "procedure_code",
    "procedure_description",
    "claim_status",
    "is_denied",
    "billed_amount",
    "approved_amount",
    "patient_responsibility",
    "insurance_plan",
    "patient_name",
    "patient_dob",
    "ingested_at",
)

# Rank a claim's versions by latest ingestion time, then highest billed amount, then the other columns ascending.
_DESCENDING_COLUMNS = ("ingested_at", "billed_amount")
_DEDUP_ORDER_COLUMNS = (
    *_DESCENDING_COLUMNS,
    "provider_npi",
    "patient_id",
    "service_date",
    "provider_name",
    "diagnosis_code",
    "diagnosis_description",
    "procedure_code",
    "procedure_description",
    "claim_status",
    "is_denied",
    "approved_amount",
    "insurance_plan",
)
# Derived columns are added after the shuffle. Each maps to the last sort column needed to determine its value.
_DETERMINED_BY = {
    "service_year": "service_date",
    "service_month": "service_date",
    "patient_responsibility": "approved_amount",
}


def parse_claims(bronze: DataFrame, date_layout: str = ISO_DATE) -> DataFrame:
    """Parse bronze values and standardise codes. No rows are dropped; unparseable values become null."""
    return bronze.withColumns(_typed_columns(date_layout))


@cache
def _typed_columns(date_layout: str) -> dict[str, Column]:
    return {
        "claim_id": F.col("id"),
        "service_date": exact_date("service_date", date_layout),
        "diagnosis_code": standard_code("diagnosis_code"),
        "procedure_code": standard_code("procedure_code"),
        "claim_status": F.upper("status"),
        # The flag is case-sensitive: "denied" gets the status DENIED but is not flagged.
        "is_denied": F.col("status").eqNullSafe("DENIED").cast("int"),
        "billed_amount": finite_number("billed_amount"),
        "approved_amount": finite_number("approved_amount"),
        "ingested_at": iso_timestamp("_ingested_at"),
    }


def validation_rules() -> dict[str, Column]:
    """Return the conditions a parsed row must meet, keyed by rejection reason. They never evaluate to null."""
    return {
        "null_id": F.col("claim_id").isNotNull(),
        "bad_billed_amount": F.coalesce("billed_amount", F.lit(0.0)) > 0,
        "bad_service_date": F.col("service_date").isNotNull(),
        "bad_status": F.coalesce("claim_status", F.lit("")).isin(*STATUSES),
    }


@cache
def is_valid() -> Column:
    """Return a predicate that is true when a parsed row passes all validation rules."""
    return reduce(and_, validation_rules().values())


def valid_claims(bronze: DataFrame, date_layout: str = ISO_DATE) -> DataFrame:
    """Parse claims and return all valid versions, without deduplicating."""
    return parse_claims(bronze, date_layout).where(is_valid())


def dedup_order(columns: Sequence[str] = SILVER_COLUMNS) -> list[Column]:
    """Return the sort order that ranks the version to keep first, truncated to what `columns` needs.

    Versions tied up to the last requested column are equal in all requested columns, so later tie-breakers are
    omitted and Spark need not read or shuffle them. Columns outside the silver schema are the final tie-breakers.
    """
    added = [name for name in columns if name not in SILVER_COLUMNS]
    sort_columns = [*_DEDUP_ORDER_COLUMNS, *added]
    required_columns = {_DETERMINED_BY.get(name, name) for name in columns}
    last_index = max(
        (index for index, name in enumerate(sort_columns) if name in required_columns),
        default=0,
    )
    return [_sort_order(name) for name in sort_columns[: last_index + 1]]


@cache
def _sort_order(name: str) -> Column:
    return F.desc(name) if name in _DESCENDING_COLUMNS else F.asc(name)


def deduplicate_claims(
    bronze: DataFrame,
    columns: Sequence[str],
    per: Sequence[str] = (),
    date_layout: str = ISO_DATE,
) -> DataFrame:
    """Return `columns` of each claim's top-ranked valid row. `per` adds parsed columns to the deduplication key.

    Invalid rows are ranked last and dropped afterwards, because filtering them at the scan would parse every
    amount and date twice.

    Most claims have no duplicates. When full rows of a large table are requested, those claims skip the shuffle
    and the rest are deduplicated and rebalanced by month, so the result can be written without repartitioning.
    """
    if is_small(bronze) or not set(SILVER_COLUMNS) <= set(columns):
        return _top_ranked_versions(bronze, columns, per, date_layout)
    possible_duplicates, unique_rows = split_possible_duplicates(
        bronze.dropna(subset="id"), ["id"]
    )
    deduplicated = _top_ranked_versions(
        possible_duplicates, columns, per, date_layout
    ).hint("rebalance", "service_year", "service_month")
    return (
        valid_claims(unique_rows, date_layout)
        .withColumns(_derived_columns())
        .select(*columns)
        .union(deduplicated)
    )


def _top_ranked_versions(
    bronze: DataFrame, columns: Sequence[str], per: Sequence[str], date_layout: str
) -> DataFrame:
    versions = parse_claims(
        repartition_if_small(bronze.dropna(subset="id"), "id"), date_layout
    ).withColumn("_valid", is_valid())
    order = [
        F.desc("_valid"),
        *dedup_order([name for name in columns if name not in per]),
    ]
    deduplicated = first_per_key(versions, ["claim_id", *per], order).where("_valid")
    return deduplicated.withColumns(_derived_columns()).select(*columns)


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "service_year": F.year("service_date"),
        "service_month": F.month("service_date"),
        "patient_responsibility": F.col("billed_amount")
        - F.coalesce("approved_amount", F.lit(0.0)),
        **redacted_columns(),
    }


def silver_claims(
    bronze: DataFrame,
    columns: Sequence[str] = SILVER_COLUMNS,
    date_layout: str = ISO_DATE,
    added: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the silver table from bronze: each claim's latest valid version, cleaned and masked.

    Selecting fewer `columns` gives the same values with a narrower scan and shuffle. `added` defines
    extra columns as expressions over bronze, to support schema evolution in the feed.
    """
    if added:
        bronze = bronze.withColumns(dict(added))
    return deduplicate_claims(
        bronze, [*columns, *(added or ())], date_layout=date_layout
    )


def new_field_columns(new_fields: Mapping[str, str]) -> dict[str, Column]:
    """Build the `added` column expressions from a mapping of new field names to types (`text` or `number`)."""
    return {
        name: FIELD_PARSERS[field_type](name) for name, field_type in new_fields.items()
    }


def rejected_rows(
    bronze: DataFrame, date_layout: str = ISO_DATE, lineage: Sequence[str] = ()
) -> DataFrame:
    """Return bronze rows that fail validation, with raw values and all rejection reasons, excluding PII columns."""
    raw_columns = (
        "id",
        "patient_id",
        "provider_npi",
        "status",
        "service_date",
        "billed_amount",
        "_ingested_at",
    )
    parsed = parse_claims(
        bronze.withColumn("sent", F.struct(*raw_columns)), date_layout
    )
    reasons = F.concat_ws(
        ",",
        *(
            F.when(~condition, reason)
            for reason, condition in validation_rules().items()
        ),
    )
    return parsed.where(~is_valid()).select(
        "sent.*", "ingest_date", reasons.alias("reasons"), *lineage
    )


def deduplicate_claims_by_key(
    bronze: DataFrame, date_layout: str = COMPACT_DATE
) -> DataFrame:
    """Return one masked row per claim, patient and raw service date, as a lightweight alternative to the full load.

    Status is not validated. Dates that do not match `date_layout` become null, and their rows are kept.
    """
    keys = ["claim_id", "patient_id", "service_date_text"]
    billable = (
        repartition_if_small(bronze, "id")
        .select(
            F.col("id").alias("claim_id"),
            "patient_id",
            F.col("service_date").alias("service_date_text"),
            standard_code("diagnosis_code").alias("diagnosis_code"),
            finite_number("billed_amount").alias("billed_amount"),
        )
        .where(validation_rules()["null_id"] & validation_rules()["bad_billed_amount"])
    )
    return (
        first_per_key(billable, keys, [F.desc("billed_amount"), "diagnosis_code"])
        .withColumns(
            {"service_date": exact_date("service_date_text", date_layout)}
            | redacted_columns()
        )
        .select(*keys, "service_date", *PII_COLUMNS, "diagnosis_code", "billed_amount")
    )
