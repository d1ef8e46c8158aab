"""Incremental loads of the visit, patient, diagnosis and lab tables.

After every run the tables match a full load of all files received so far. A run first appends its messages to
the deliveries table and then recomputes the affected rows, so every step is idempotent. Its files are marked
as loaded last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.bronze.landing import FILE_KEY, list_files, find_unprocessed_files
from claimflow.clinical import encounters
from claimflow.clinical.labs import parse_lab_results
from claimflow.functions.measures import month_partition_key
from claimflow.functions.parsing import utc_date
from claimflow.operators.dedup import Columns
from claimflow.operators.upsert import INSERTED, semi_join_keys, anti_join_keys
from claimflow.schemas import LAB_LINES
from claimflow.session import run_concurrently
from claimflow.sources.csv_files import malformed_csv_lines
from claimflow.sources.files import repartition_files
from claimflow.storage.keyed import KeyedTable
from claimflow.storage.partitioned import PartitionedTable
from claimflow.storage.scratch import materialized
from claimflow.storage.tables import append_new_rows, read_table, table_exists

# Table name -> (key columns, timestamp column used for monthly partitioning).
TABLES = {
    "visits": (["file_id"], "event_time"),
    "patients": (["patient_id"], "event_time"),
    "diagnoses": (["file_id", "diagnosis_no"], "event_time"),
    "labs": (["result_id"], "collected_at"),
}
_MONTH_COLUMN = "stored_month"

Changes = dict[str, Counter[str]]


class ClinicalTables:
    """Manages the four `TABLES`, their quarantine tables and the loaded-file logs under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.path}/{name}").drop(_MONTH_COLUMN)

    def with_patient_ids(self) -> list[PartitionedTable]:
        """Return the tables that hold patient IDs (`TABLES` and deliveries), skipping any not yet written."""
        tables = (
            PartitionedTable(self.spark, f"{self.path}/{name}", [_MONTH_COLUMN])
            for name in (*TABLES, "deliveries")
        )
        return [table for table in tables if table.exists()]

    def quarantine(self, feed: str) -> PartitionedTable:
        """Return a feed's quarantine table: rejected messages for `hl7`, malformed lines for `lab`."""
        return PartitionedTable(
            self.spark, f"{self.path}/{feed}_quarantine", [_MONTH_COLUMN]
        )

    def load(
        self, hl7_files: DataFrame, lab_files: DataFrame, diagnosis_codes: DataFrame
    ) -> Changes:
        """Merge unprocessed files and return the inserted, updated and removed row counts per table."""
        steps = [
            lambda: self.load_messages(hl7_files, diagnosis_codes),
            lambda: self.load_labs(lab_files),
        ]
        message_changes, lab_changes = run_concurrently(self.spark, steps)
        return {name: Counter() for name in TABLES} | message_changes | lab_changes

    def load_labs(self, files: DataFrame) -> Changes:
        """Upsert lab results, keeping the record from the latest file regardless of which run loaded it."""
        with self._new_files(files, "lab") as new_files:
            if new_files is None:
                return {}
            malformed_lines = malformed_csv_lines(new_files, LAB_LINES).join(
                new_files.select("file_id", "run_date"), "file_id"
            )
            self._add(malformed_lines, "lab_quarantine")
            return {
                "labs": self._merge(
                    "labs", parse_lab_results(new_files), order=[F.desc("file_id")]
                )
            }

    def load_messages(self, files: DataFrame, diagnosis_codes: DataFrame) -> Changes:
        """Merge HL7 messages, keeping the first delivery of each. A late-arriving file can supersede a stored one."""
        with self._new_files(files, "hl7") as new_files, ExitStack() as stack:
            if new_files is None:
                return {}
            incoming = stack.enter_context(
                materialized(
                    encounters.parse_message_events(repartition_files(new_files))
                )
            )
            append_steps = [
                lambda: self._add(incoming, "deliveries"),
                lambda: self._add(
                    encounters.get_rejected_messages(new_files), "hl7_quarantine"
                ),
            ]
            run_concurrently(self.spark, append_steps)

            deliveries = self.read("deliveries").withColumn(
                "message", encounters.message_dedup_key()
            )
            candidates = semi_join_keys(
                deliveries,
                incoming.select(encounters.message_dedup_key().alias("message")),
                ["message"],
            )
            candidates = stack.enter_context(materialized(candidates))
            deduplicated = stack.enter_context(
                materialized(encounters.deduplicate_messages(candidates))
            )
            duplicates = anti_join_keys(candidates, deduplicated, ["file_id"])

            def merge_diagnoses() -> Changes:
                upserts, removed = (
                    encounters.extract_diagnoses(df, diagnosis_codes)
                    for df in (deduplicated, duplicates)
                )
                return {"diagnoses": self._merge("diagnoses", upserts, removed=removed)}

            def merge_visits_and_patients() -> Changes:
                visit_counts = self._merge(
                    "visits",
                    encounters.extract_visits(deduplicated),
                    removed=duplicates,
                )
                return {
                    "visits": visit_counts,
                    "patients": self._merge_patients(candidates),
                }

            diagnosis_changes, other_changes = run_concurrently(
                self.spark, [merge_diagnoses, merge_visits_and_patients]
            )
            return diagnosis_changes | other_changes

    def _merge_patients(self, affected_deliveries: DataFrame) -> Counter[str]:
        """Recompute every patient referenced by `affected_deliveries`, deleting those with no remaining visits."""
        patient_ids = affected_deliveries.select("patient_id").dropna().distinct()
        visits = semi_join_keys(self.read("visits"), patient_ids, ["patient_id"])
        messages = semi_join_keys(
            self.read("deliveries"), patient_ids, ["patient_id"]
        ).join(visits, "file_id", "left_semi")
        removed_ids = patient_ids.join(
            visits.select("patient_id").distinct(), "patient_id", "left_anti"
        )
        return self._merge(
            "patients", encounters.extract_patients(messages), removed=removed_ids
        )

    def _merge(
        self,
        name: str,
        df: DataFrame,
        order: Columns = (),
        removed: DataFrame | None = None,
    ) -> Counter[str]:
        keys, timestamp_column = TABLES[name]
        table = KeyedTable(self.spark, f"{self.path}/{name}", keys, [_MONTH_COLUMN])
        df = df.withColumn(
            _MONTH_COLUMN, month_partition_key(utc_date(timestamp_column))
        )
        if not table.exists():
            return Counter(
                {INSERTED: table.create(df, lambda written: written.count())}
            )
        with materialized(df) as batch, ExitStack() as stack:
            if removed is not None:
                removed = stack.enter_context(materialized(removed.select(keys)))
            return table.merge(batch, order, removed)

    def _add(self, df: DataFrame, name: str) -> None:
        append_new_rows(
            df.withColumn(_MONTH_COLUMN, month_partition_key("run_date")),
            f"{self.path}/{name}",
            _MONTH_COLUMN,
        )

    @contextmanager
    def _new_files(self, files: DataFrame, feed: str) -> Iterator[DataFrame | None]:
        """Yield the unprocessed files, or None if there is nothing to do. Mark them as loaded if the block succeeds."""
        file_log_path = f"{self.path}/{feed}_files_loaded"
        new_files, run_dates = find_unprocessed_files(files, file_log_path)
        if run_dates or not table_exists(self.spark, file_log_path):
            yield new_files
            list_files(new_files.select(FILE_KEY), file_log_path)
        else:
            yield None
