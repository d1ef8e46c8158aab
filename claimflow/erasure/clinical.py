"""Erase patients from the bronze HL7 messages and the incrementally loaded clinical tables.

Only partitions containing their rows are rewritten. Erasure is idempotent, so an interrupted run can be
completed by rerunning it. Source files remain marked as loaded, so later runs do not re-ingest the erased rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.bronze.landing import FILE_KEY
from claimflow.clinical.incremental import ClinicalTables
from claimflow.erasure.layers import warn_about_orphaned_folders
from claimflow.erasure.requests import normalize_patient_id, get_requesting_patients
from claimflow.functions import hl7
from claimflow.operators.lookup import join_lookup
from claimflow.session import run_concurrently
from claimflow.storage.partitioned import PartitionedTable
from claimflow.storage.scratch import materialized
from claimflow.storage.tables import table_schema

_PATIENT_ID_FIELD = 3


def erase_clinical_rows(requests: DataFrame, clinical_path: str) -> None:
    """Delete the requesting patients' visits, diagnoses, lab results and personal data. Missing tables are skipped."""
    spark = requests.sparkSession

    def erase_from_table(table: PartitionedTable, requesters: DataFrame) -> None:
        table.recover()
        delete_matching_rows(
            table, table.read().withColumn("person", normalize_patient_id()), requesters
        )

    with materialized(get_requesting_patients(requests).select("person")) as requesters:
        tables = ClinicalTables(spark, clinical_path).with_patient_ids()
        run_concurrently(
            spark, [partial(erase_from_table, table, requesters) for table in tables]
        )


def erase_messages(requests: DataFrame, segments_path: str) -> None:
    """Delete every message with a requesting patient's PID segment from the bronze segments table, if it exists."""
    table = PartitionedTable(requests.sparkSession, segments_path, ["run_date"])
    if not table.exists():
        return
    table.recover()
    segments = table.read()
    patient_id = hl7.value(F.array_prepend("fields", "PID"), _PATIENT_ID_FIELD)
    pid_segments = (
        segments.where("segment_type = 'PID'")
        .withColumn("patient_id", patient_id)
        .withColumn("person", normalize_patient_id())
    )
    with (
        materialized(get_requesting_patients(requests).select("person")) as requesters,
        materialized(
            join_lookup(pid_segments, requesters, "person").select(FILE_KEY).distinct()
        ) as file_keys,
    ):
        delete_matching_rows(table, segments, file_keys)


def delete_matching_rows(
    table: PartitionedTable, table_df: DataFrame, delete_keys: DataFrame
) -> None:
    """Delete from `table` the rows of `table_df` that match `delete_keys`, joining on all columns of `delete_keys`."""
    partitions = table.partitions_of(
        join_lookup(table_df, delete_keys, delete_keys.columns, "left_semi")
    )
    retained = join_lookup(
        table_df.where(table.within(partitions)),
        delete_keys,
        delete_keys.columns,
        "left_anti",
    )
    table.rewrite(
        partitions, retained.select(table_schema(table.spark, table.path).names)
    )
    warn_about_orphaned_folders(table)
