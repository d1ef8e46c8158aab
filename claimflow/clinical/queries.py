"""Clinical load jobs for a data directory. Loads write their tables to scratch storage and read them back."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.clinical import encounters, labs, patients
from claimflow.clinical.incremental import ClinicalTables
from claimflow.operators.upsert import INSERTED, REMOVED, UPDATED
from claimflow.sources.dataset import read_feed, read_input
from claimflow.storage.scratch import scratch_path
from claimflow.storage.tables import append_rows, read_table, overwrite_table

SECOND_BATCH_DATE_RANGE = (dt.date(2026, 1, 1), dt.date(2026, 1, 31))


def fhir_patients_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient table, with one current row per patient."""
    return patients.load_patients(
        read_input(spark, data_dir, "fhir_patients"), scratch_path(spark, "patients")
    )


def fhir_patient_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's current and historical phone numbers and email addresses."""
    return patients.extract_patient_contacts(
        read_input(spark, data_dir, "fhir_patients")
    )


def hl7_visits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load admissions, discharges and updates, deduplicating resent messages."""
    return encounters.load_visits(
        read_feed(spark, data_dir, "hl7_messages"), scratch_path(spark, "visits")
    )


def hl7_patients_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest hospital-reported details for each patient."""
    details = encounters.parse_latest_patient_details(
        read_feed(spark, data_dir, "hl7_messages")
    )
    return overwrite_table(details, scratch_path(spark, "hl7_patients"))


def hl7_diagnoses_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hospital-reported diagnoses, validated against the diagnosis code list."""
    diagnoses = encounters.parse_validated_diagnoses(
        read_feed(spark, data_dir, "hl7_messages"),
        read_input(spark, data_dir, "diagnosis_codes"),
    )
    return overwrite_table(diagnoses, scratch_path(spark, "hl7_diagnoses"))


def lab_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lab table, replacing earlier results with their corrections."""
    return labs.load_lab_results(
        read_feed(spark, data_dir, "lab_files"), scratch_path(spark, "lab_results")
    )


def lab_delta_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results that differ enough from the patient's previous result to suggest a swapped sample."""
    return labs.find_delta_check_failures(
        labs.parse_lab_results(read_feed(spark, data_dir, "lab_files"))
    )


def clinical_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table metrics for four incremental runs: the earliest files, one month, the rest, and that month again."""
    tables = ClinicalTables(spark, scratch_path(spark, "clinical"))
    run_log_path = scratch_path(spark, "runs")
    hl7_files = read_feed(spark, data_dir, "hl7_messages")
    lab_files = read_feed(spark, data_dir, "lab_files")
    codes = read_input(spark, data_dir, "diagnosis_codes")
    run_date = F.col("run_date")
    start, end = SECOND_BATCH_DATE_RANGE
    for run_no, batch_filter in enumerate(
        [
            run_date < start,
            run_date.between(start, end),
            run_date > end,
            run_date.between(start, end),
        ],
        1,
    ):
        metrics = (
            tables.read(name).agg(
                F.lit(run_no).alias("run_no"),
                F.lit(name).alias("table_name"),
                *(
                    F.lit(changes[action]).cast("long").alias(action)
                    for action in (INSERTED, UPDATED, REMOVED)
                ),
                F.count("*").alias("row_count"),
                F.count_distinct("patient_id").alias("patient_count"),
            )
            for name, changes in tables.load(
                hl7_files.where(batch_filter), lab_files.where(batch_filter), codes
            ).items()
        )
        append_rows(reduce(DataFrame.unionByName, metrics), run_log_path)
    return read_table(spark, run_log_path)
