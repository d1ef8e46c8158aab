"""Extract visits, patients and diagnoses from HL7 admission, discharge and update messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import hl7
from claimflow.functions.parsing import (
    COMPACT_DATE,
    COMPACT_TIME,
    exact_date,
    parse_strict_timestamp,
)
from claimflow.functions.text import standard_code
from claimflow.operators.dedup import first_per_key
from claimflow.operators.lookup import join_lookup
from claimflow.sources.files import repartition_files
from claimflow.sources.hl7_messages import readable_messages
from claimflow.storage.tables import overwrite_with_quarantine

ADMISSION = "A01"
DISCHARGE = "A03"
UPDATE = "A08"

_EVENT_COLUMNS = (
    "file_id",
    "facility",
    "control_id",
    "patient_id",
    "event_type",
    "event_time",
)


def parse_message_events(files_df: DataFrame) -> DataFrame:
    """Parse each readable message into one row of event metadata, including duplicates. Supports streaming.

    The PID, PV1 and DG1 segments are passed through unparsed; Spark prunes any that the caller does not use.
    """
    segments_df = readable_messages(files_df).select(
        "file_id",
        "run_date",
        hl7.split_fields(hl7.first_segment("body", hl7.HEADER)).alias("msh"),
        hl7.split_fields(hl7.first_segment("body", "EVN")).alias("evn"),
        hl7.first_segment("body", "PID").alias("pid"),
        hl7.first_segment("body", "PV1").alias("pv1"),
        hl7.all_segments("body", "DG1").alias("dg1"),
    )
    fields_df = segments_df.withColumn(
        "pid_pieces", hl7.split_fields("pid")
    ).withColumns(
        {
            "facility": hl7.header_value("msh", 4),
            "control_id": hl7.header_value("msh", 10),
            "patient_id": hl7.value("pid_pieces", 3),
            "event_type": hl7.header_value("msh", 9, 2),
            "occurred": hl7.value("evn", 2),
            "sent": hl7.header_value("msh", 7),
        }
    )
    event_time = F.coalesce(
        parse_strict_timestamp("occurred", COMPACT_TIME),
        parse_strict_timestamp("sent", COMPACT_TIME),
    )
    return fields_df.withColumn("event_time", event_time).select(
        *_EVENT_COLUMNS, "run_date", "pid", "pv1", "dg1"
    )


def message_dedup_key() -> Column:
    """Return the deduplication key. A message missing its facility or control ID is treated as unique."""
    is_key_incomplete = F.col("facility").isNull() | F.col("control_id").isNull()
    return F.struct(
        "facility",
        "control_id",
        F.when(is_key_incomplete, F.col("file_id")).alias("file_id"),
    )


def deduplicate_messages(events_df: DataFrame) -> DataFrame:
    """Keep the first delivery of each message from `parse_message_events`, then drop rows with no patient ID."""
    dedup_keys = [
        message_dedup_key()[name] for name in ("facility", "control_id", "file_id")
    ]
    return first_per_key(events_df, dedup_keys, ["file_id"]).dropna(subset="patient_id")


def get_valid_messages(files_df: DataFrame) -> DataFrame:
    return deduplicate_messages(parse_message_events(repartition_files(files_df)))


def get_rejected_messages(files_df: DataFrame) -> DataFrame:
    """Return rejected files with a `reason` column of `unreadable` or `no_patient`."""
    patient_id = hl7.value(hl7.split_fields(hl7.first_segment("body", "PID")), 3)
    is_readable = hl7.starts_with_header("body").eqNullSafe(True)
    reason = F.when(~is_readable, "unreadable").when(patient_id.isNull(), "no_patient")
    return files_df.withColumn("reason", reason).dropna(subset="reason")


def parse_visit_events(files_df: DataFrame) -> DataFrame:
    return extract_visits(get_valid_messages(files_df))


def parse_latest_patient_details(files_df: DataFrame) -> DataFrame:
    return extract_patients(get_valid_messages(files_df))


def parse_validated_diagnoses(
    files_df: DataFrame, diagnosis_codes_df: DataFrame
) -> DataFrame:
    return extract_diagnoses(get_valid_messages(files_df), diagnosis_codes_df)


def extract_visits(messages_df: DataFrame) -> DataFrame:
    """Return one typed visit row per valid message, including the patient location and doctor."""
    return messages_df.withColumn("pv1", hl7.split_fields("pv1")).select(
        *_EVENT_COLUMNS,
        hl7.value("pv1", 2).alias("patient_class"),
        hl7.value("pv1", 3, 1).alias("ward"),
        hl7.value("pv1", 3, 2).alias("room"),
        hl7.value("pv1", 3, 3).alias("bed"),
        hl7.value("pv1", 4).alias("admission_type"),
        hl7.value("pv1", 6).alias("doctor_id"),
    )


def load_visits(files_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the visit table, quarantine rejected messages and return the table."""
    return overwrite_with_quarantine(
        parse_visit_events(files_df), get_rejected_messages(files_df), path
    )


def extract_patients(messages_df: DataFrame) -> DataFrame:
    """Return one row per patient, parsed from the PID segment of their latest valid message."""
    latest_df = (
        messages_df.groupBy("patient_id")
        .agg(
            F.max(F.struct("event_time", "file_id", "pid")).alias("latest"),
            F.count("*").alias("message_count"),
        )
        .withColumn("pid", hl7.split_fields("latest.pid"))
    )
    return latest_df.select(
        "patient_id",
        "latest.file_id",
        "latest.event_time",
        hl7.value("pid", 5, 1).alias("family_name"),
        hl7.value("pid", 5, 2).alias("given_name"),
        exact_date(hl7.value("pid", 7), COMPACT_DATE).alias("birth_date"),
        hl7.value("pid", 8).alias("sex"),
        hl7.value("pid", 11, 1).alias("city"),
        hl7.value("pid", 11, 3).alias("state"),
        hl7.value("pid", 11, 5).alias("country"),
        "message_count",
    )


def extract_diagnoses(
    messages_df: DataFrame, diagnosis_codes_df: DataFrame
) -> DataFrame:
    """Explode valid messages into one row per DG1 segment and check codes and descriptions against the lookup."""
    event_columns = ["patient_id", "event_type", "event_time"]
    diagnoses_df = (
        messages_df.select(
            "file_id", *event_columns, F.posexplode("dg1").alias("index", "segment")
        )
        .withColumn("dg1", hl7.split_fields("segment"))
        .select(
            "file_id",
            (F.col("index") + 1).alias("diagnosis_no"),
            *event_columns,
            standard_code(hl7.value("dg1", 3, 1)).alias("diagnosis_code"),
            hl7.value("dg1", 3, 2).alias("diagnosis_description"),
        )
    )
    lookup_df = diagnosis_codes_df.select(
        "diagnosis_code", F.col("diagnosis_description").alias("listed")
    )
    code_check = (
        F.when(F.col("listed").isNull(), "unknown_code")
        .when(F.col("diagnosis_description") == F.col("listed"), "ok")
        .otherwise("other_description")
    )
    joined_df = join_lookup(diagnoses_df, lookup_df, "diagnosis_code", "left")
    return joined_df.select(*diagnoses_df.columns, code_check.alias("code_check"))
