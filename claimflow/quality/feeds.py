"""Feed monitoring: missing deliveries, duplicate files, and schema drift in claim fields and HL7 segments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import hl7
from claimflow.functions.documents import json_type, members_of, parse_tagged_objects
from claimflow.functions.measures import lookup_constant, sum_or_zero
from claimflow.operators.groups import with_group_minimum
from claimflow.schemas import CLAIM_AMOUNTS, CLAIM_FIELDS
from claimflow.sources.files import union_feeds, repartition_files
from claimflow.sources.hl7_messages import readable_messages
from claimflow.storage.scratch import materialize

EXPECTED_CLAIM_TYPES = {
    field: "number" if field in CLAIM_AMOUNTS else "string" for field in CLAIM_FIELDS
}

# Expected field count for each segment of an admission, discharge or update message.
EXPECTED_SEGMENTS = {"MSH": 12, "EVN": 2, "PID": 11, "PV1": 6, "DG1": 4}


def count_daily_arrivals(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count files and bytes per feed and day, from its first delivery to its last, including days with no files."""
    file_sizes = union_feeds(feeds).withColumn(
        "bytes", F.zeroifnull(F.octet_length("body"))
    )
    metrics = {
        "file_count": F.count("*"),
        "empty_files": F.count_if(F.col("bytes") == 0),
        "total_bytes": sum_or_zero("bytes"),
    }
    deliveries = file_sizes.groupBy("feed", "run_date").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )

    # Fill date gaps by exploding each delivery date into one row per day until the next delivery.
    next_delivery = F.lead("run_date").over(
        Window.partitionBy("feed").orderBy("run_date")
    )
    date_spine = deliveries.withColumn(
        "gap", F.coalesce(F.datediff(next_delivery, "run_date"), F.lit(1))
    ).withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    has_delivery = F.col("offset") == 0
    return date_spine.select(
        "feed",
        F.date_add("run_date", "offset").alias("run_date"),
        *(
            F.when(has_delivery, F.col(name)).otherwise(0).alias(name)
            for name in metrics
        ),
        has_delivery.alias("passed"),
    )


def find_redelivered_files(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return files whose content duplicates a file with a lower ID in the same feed. Empty files are ignored.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    non_empty_files = union_feeds(feeds).where(F.col("body") != "").drop("file_name")
    digests = non_empty_files.withColumns(
        {"digest": F.unhex(F.sha2("body", 256)), "bytes": F.octet_length("body")}
    ).drop("body")
    return (
        with_group_minimum(
            materialize(digests),
            ["feed", "digest"],
            F.struct("file_id", "run_date"),
            "original",
        )
        .where(F.col("file_id") != F.col("original.file_id"))
        .select(
            "feed",
            "file_id",
            "run_date",
            F.col("original.file_id").alias("original_file_id"),
            F.datediff("run_date", "original.run_date").alias("days_later"),
            "bytes",
        )
    )


def detect_claim_field_drift(
    files: DataFrame, expected_types: Mapping[str, str] = EXPECTED_CLAIM_TYPES
) -> DataFrame:
    """Report claim fields that are new, missing or of a different JSON type than in `expected_types`, per run date.

    Claims are grouped by schema first, so only the few distinct schemas in each file are compared.
    """
    schema_counts = (
        repartition_files(files)
        .withColumn(
            "claim",
            F.explode(F.transform(parse_tagged_objects(F.col("body")), members_of)),
        )
        .withColumns(
            {
                "names": F.col("claim.name"),
                "types": F.transform("claim.value", json_type),
            }
        )
        .groupBy("run_date", "file_id", "names", "types")
        .count()
    )

    # Append the missing field names last so that arrays_zip pads their types with nulls.
    all_names = F.concat("names", F.array_except(F.lit(list(expected_types)), "names"))
    fields = schema_counts.select(
        "run_date",
        "file_id",
        "count",
        F.inline(F.arrays_zip(all_names, "types")).alias("field_name", "found_type"),
    )
    actual_type = F.col("found_type")
    expected_type = lookup_constant(expected_types, F.col("field_name"))
    change = (
        F.when(actual_type.isNull(), "missing")
        .when(expected_type.isNull(), "added")
        .when((actual_type != expected_type) & (actual_type != "null"), "type_changed")
    )
    return (
        fields.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .groupBy(
            "run_date",
            "field_name",
            "change",
            F.coalesce(actual_type, F.lit("absent")).alias("found_type"),
        )
        .agg(
            F.sum("count").alias("claim_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )


def detect_hl7_segment_drift(
    files: DataFrame, expected_segments: Mapping[str, int] = EXPECTED_SEGMENTS
) -> DataFrame:
    """Report segments that are new, missing or have an unexpected field count, per sending facility."""

    def build_finding(segment_type: Column, change: Column) -> Column:
        return F.struct(segment_type.alias("segment_type"), change.alias("change"))

    def classify_segment(segment: Column) -> Column:
        segment_type = F.substring_index(segment, "|", 1)
        diff_sign = F.signum(
            hl7.field_count(segment) - lookup_constant(expected_segments, segment_type)
        ).cast("int")
        change_labels = {-1: "fewer_fields", 0: "none", 1: "more_fields"}
        return build_finding(
            segment_type,
            F.coalesce(lookup_constant(change_labels, diff_sign), F.lit("new_segment")),
        )

    header = hl7.fields(hl7.first_segment("body", hl7.HEADER))
    schema_counts = (
        readable_messages(repartition_files(files))
        .groupBy(
            F.nullif(F.get(header, 3), F.lit("")).alias("facility"),
            F.transform(hl7.segments("body"), classify_segment).alias("present"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
    )
    missing_segments = F.array_except(
        F.lit(list(expected_segments)), "present.segment_type"
    )
    findings = F.array_union(
        "present",
        F.transform(
            missing_segments, lambda name: build_finding(name, F.lit("missing_segment"))
        ),
    )
    return (
        schema_counts.select(
            "facility", "messages", "first_seen", "last_seen", F.inline(findings)
        )
        .where(F.col("change") != "none")
        .groupBy("facility", "segment_type", "change")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
