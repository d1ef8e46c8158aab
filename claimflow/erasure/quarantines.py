"""Erase patients from quarantined files and lines.

Unparseable records have no patient column, so a whole file or line is deleted if its text or file name mentions
a requesting patient's ID. The source file remains marked as loaded, so later runs do not re-ingest it. Erasure
is idempotent, so an interrupted run can be completed by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.bronze.landing import get_quarantine_table
from claimflow.clinical.incremental import ClinicalTables
from claimflow.erasure.clinical import delete_matching_rows
from claimflow.erasure.files import find_files_mentioning_patients
from claimflow.storage.partitioned import PartitionedTable
from claimflow.storage.scratch import materialized


def erase_quarantined_files(requests: DataFrame, bronze_path: str) -> None:
    """Delete unreadable files that mention a requesting patient from a bronze table's quarantine, if it exists."""
    _erase_mentions(
        requests, get_quarantine_table(requests.sparkSession, bronze_path), "body"
    )


def erase_clinical_quarantines(requests: DataFrame, clinical_path: str) -> None:
    """Delete quarantined HL7 messages and lab lines that mention a requesting patient. Missing tables are skipped."""
    tables = ClinicalTables(requests.sparkSession, clinical_path)
    _erase_mentions(requests, tables.quarantine("hl7"), "body")
    _erase_mentions(requests, tables.quarantine("lab"), "line")


def _erase_mentions(
    requests: DataFrame, table: PartitionedTable, text_column: str
) -> None:
    if not table.exists():
        return
    table.recover()
    df = table.read()
    file_name = F.col("file_name") if "file_name" in df.columns else F.lit("")
    # Use a content hash in place of the feed name so that each line of a file is matched independently.
    keyed = df.withColumn(
        "feed", F.sha2(F.concat_ws("\n", file_name, text_column), 256)
    )
    matches = find_files_mentioning_patients(
        requests,
        keyed.withColumns({"file_name": file_name, "body": F.col(text_column)}),
    )
    with materialized(matches.select("feed").distinct()) as delete_keys:
        delete_matching_rows(table, keyed, delete_keys)
