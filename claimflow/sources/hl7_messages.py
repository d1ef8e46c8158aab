"""Parse and mask HL7 v2 files, each containing one message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import hl7
from claimflow.functions.text import REDACTED
from claimflow.sources.files import repartition_files

# PID segment fields that contain PII: name, birth date, address and phone.
PII_PID_FIELDS = (5, 7, 11, 13)


def readable_messages(files: DataFrame) -> DataFrame:
    return files.where(hl7.starts_with_header("body"))


def message_segments(files: DataFrame) -> DataFrame:
    """Return one row per segment with its raw fields, including segments of unknown type."""
    segments_df = readable_messages(repartition_files(files)).select(
        "file_id",
        "file_name",
        "run_date",
        F.posexplode(hl7.segments("body")).alias("index", "segment"),
    )
    return segments_df.select(
        "file_id",
        "file_name",
        (F.col("index") + 1).alias("segment_no"),
        "run_date",
        F.substring_index("segment", "|", 1).alias("segment_type"),
        hl7.fields("segment").alias("fields"),
    ).withColumn("field_count", F.size("fields"))


def mask_messages(files: DataFrame) -> DataFrame:
    """Return parseable messages with the PII fields of every PID segment redacted and all other fields unchanged."""

    def is_pid(segment: Column) -> Column:
        return segment.startswith("PID|")

    def mask_field(field: Column, index: Column) -> Column:
        return F.when(index.isin(*PII_PID_FIELDS), REDACTED).otherwise(field)

    def mask_segment(segment: Column) -> Column:
        masked = F.array_join(F.transform(hl7.split_fields(segment), mask_field), "|")
        return F.when(is_pid(segment), masked).otherwise(segment)

    def add_masked_count(acc: Column, field_count: Column) -> Column:
        return sum(((field_count > index).cast("int") for index in PII_PID_FIELDS), acc)

    pid_field_counts = F.transform(
        F.filter("segments", is_pid), lambda segment: F.size(hl7.split_fields(segment))
    )
    return (
        readable_messages(repartition_files(files))
        .select("file_id", hl7.segments("body").alias("segments"))
        .select(
            "file_id",
            F.array_join(F.transform("segments", mask_segment), "\n").alias(
                "masked_message"
            ),
            F.aggregate(pid_field_counts, F.lit(0), add_masked_count).alias(
                "masked_fields"
            ),
        )
    )
