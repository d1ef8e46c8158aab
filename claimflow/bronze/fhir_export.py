"""Ingest a FHIR export of mixed claim, patient and bundle files, routing by content rather than file name."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.bronze.landing import (
    FILE_KEY,
    finalize_ingestion,
    ledger_path,
    find_unprocessed_files,
    find_files_without_rows,
)
from claimflow.functions.documents import (
    restore_number_literals,
    tag_if_string,
    parse_exact_objects,
    extract_fields,
    needs_tags,
    extract_string,
    parse_tagged_objects,
    untag_strings,
)
from claimflow.session import run_concurrently
from claimflow.sources.bundles import tagged_resources
from claimflow.sources.claim_json import parse_claim_files
from claimflow.sources.files import repartition_files
from claimflow.sources.raw_folder import read_raw_files, receipts_path
from claimflow.storage.scratch import materialized
from claimflow.storage.tables import append_rows, read_table, table_exists

TABLES = ("claims", "bundle_claims", "patients", "other_resources")


def ingest_export(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    run_date: dt.date | None = None,
) -> None:
    """Append each resource from the new files in `source_dir` to one of the four `TABLES` under `bronze_dir`.

    A file is readable if it contains a single JSON object or array of objects. Each object is a resource, but
    a Bundle is expanded into its entries' resources. Outside a bundle, an untyped resource is treated as a claim.

    `claims` uses the bronze claims schema. The other tables store each full resource as JSON in `body`.
    `files_ledger` records every file, and `files_quarantine` stores the unreadable ones.
    """
    tracking_prefix = f"{bronze_dir}/files"
    files = read_raw_files(spark, source_dir, run_date, receipts_path(tracking_prefix))
    pending_files, run_dates = find_unprocessed_files(
        files, ledger_path(tracking_prefix)
    )
    if not run_dates and table_exists(spark, ledger_path(tracking_prefix)):
        return
    with materialized(_route_resources(pending_files)) as routed:

        def append_to_table(table: str) -> None:
            date_column = "ingest_date" if table == "claims" else "run_date"
            table_rows = routed.where(F.col("destination") == table).drop("destination")
            new_rows = find_files_without_rows(
                table_rows, f"{bronze_dir}/{table}", date_column, run_dates
            )
            append_rows(
                parse_claim_files(new_rows) if table == "claims" else new_rows,
                f"{bronze_dir}/{table}",
                [date_column],
            )

        run_concurrently(spark, [partial(append_to_table, table) for table in TABLES])
        unreadable_files = routed.where(F.col("destination").isNull()).select(
            *FILE_KEY, "body"
        )
        finalize_ingestion(pending_files, unreadable_files, tracking_prefix, run_dates)


def read_export_outcomes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each file in the ledger with its `outcome` and its resource count per table."""
    table_dfs = (
        read_table(spark, f"{bronze_dir}/{table}").select(
            "file_id", F.lit(table).alias("table")
        )
        for table in TABLES
    )
    count_exprs = (F.count_if(F.col("table") == table).alias(table) for table in TABLES)
    resource_counts = (
        reduce(DataFrame.unionByName, table_dfs).groupBy("file_id").agg(*count_exprs)
    )
    ledger = read_table(spark, ledger_path(f"{bronze_dir}/files")).select(
        "file_id", "file_name", "outcome"
    )
    return ledger.join(resource_counts, "file_id", "left").fillna(0)


def _parse_resources(body: Column, has_tags: bool) -> Column:
    """Parse a file into an array of (`resource` JSON, tagged `kind`, `is_bundled`) structs, or null if unreadable."""

    def parse_header(resource: Column) -> Column:
        header = extract_fields(resource, "resourceType", "entry", has_tags=has_tags)
        return F.struct(resource.alias("text"), header.alias("head"))

    def build_record(resource: Column, is_bundled: bool) -> Column:
        text = resource.text
        kind = resource["head"].resourceType
        text, kind = (
            (untag_strings(text), kind)
            if has_tags
            else (restore_number_literals(text), tag_if_string(kind))
        )
        return F.struct(
            text.alias("resource"),
            kind.alias("kind"),
            F.lit(is_bundled).alias("is_bundled"),
        )

    def expand_resource(root: Column) -> Column:
        kind = root["head"].resourceType
        entries = tagged_resources(root["head"].entry, has_tags)
        bundled_records = F.transform(
            F.transform(entries, parse_header), lambda entry: build_record(entry, True)
        )
        is_bundle = (extract_string(kind) if has_tags else kind) == "Bundle"
        return F.when(is_bundle, bundled_records).otherwise(
            F.array(build_record(root, False))
        )

    return F.flatten(
        F.transform(
            F.transform(
                parse_tagged_objects(body) if has_tags else parse_exact_objects(body),
                parse_header,
            ),
            expand_resource,
        )
    )


def _route_resources(files: DataFrame) -> DataFrame:
    """Return one row per resource with its `destination` table, plus one null-destination row per unreadable file.

    Tagging rewrites every string twice, so it is only applied to files that would be misparsed without it.
    """
    body = F.col("body")
    resources = F.when(
        needs_tags(body), _parse_resources(body, has_tags=True)
    ).otherwise(_parse_resources(body, has_tags=False))
    parsed = (
        repartition_files(files)
        .withColumn("resources", resources)
        .withColumn("is_unreadable", F.isnull("resources"))
    )
    exploded = parsed.withColumn(
        "body", F.when(F.col("is_unreadable"), F.col("body"))
    ).select(*FILE_KEY, "is_unreadable", "body", F.inline_outer("resources"))
    resource_type = extract_string(F.col("kind"))
    is_bundled = F.col("is_bundled")
    destination = (
        F.when(F.col("is_unreadable"), None)
        .when(resource_type == "Patient", "patients")
        .when(is_bundled & (resource_type == "Claim"), "bundle_claims")
        .when(~is_bundled & (F.isnull("kind") | (resource_type == "Claim")), "claims")
        .otherwise("other_resources")
    )
    return exploded.where(
        F.col("is_unreadable") | F.col("resource").isNotNull()
    ).select(
        *FILE_KEY,
        destination.alias("destination"),
        resource_type.alias("resource_type"),
        F.coalesce("resource", "body").alias("body"),
    )
