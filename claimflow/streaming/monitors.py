"""Running metrics over the live feeds.

Each function accepts batch or streaming DataFrames; streams keep their state in Spark's state store.
`memory_days` bounds that state with a watermark on the delivery date, which is unaffected by sender clock
skew. A duplicate that arrives after its state was evicted is counted again, and backfilling dates behind
the watermark requires a separate stream. For state that never expires, use `lasting` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.clinical.encounters import ADMISSION, DISCHARGE, parse_message_events
from claimflow.functions.parsing import utc_date
from claimflow.silver.claims import (
    is_valid,
    validation_rules,
    parse_claims,
    valid_claims,
)

QUALITY_WINDOW_KEYS = ("window_date", "source")
FACILITY_DAY_KEYS = ("facility", "event_date")
MATCH_COLUMNS = (
    "claim_id",
    "service_date",
    "patient_id",
    "facility",
    "admitted_at",
    "days_after",
)

MIN_VALID_PERCENT = 90
MATCH_DAYS = 7

# Placeholder ID that hospitals assign to all unidentified patients.
UNIDENTIFIED_PATIENT = "PAT00000000"

_REASON_COUNT_COLUMNS = {
    "null_id": "null_ids",
    "bad_billed_amount": "bad_amounts",
    "bad_service_date": "bad_dates",
    "bad_status": "bad_statuses",
}


def quality_windows(
    bronze: DataFrame, min_valid_percent: int = MIN_VALID_PERCENT
) -> DataFrame:
    """Count valid and invalid rows per source and UTC ingestion date, setting `alert` below `min_valid_percent`."""
    window_date = F.coalesce(utc_date("ingested_at"), "ingest_date")
    return (
        parse_claims(bronze)
        .groupBy(window_date.alias("window_date"), F.col("_source").alias("source"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_valid()).alias("valid_rows"),
            *(
                F.count_if(~condition).alias(_REASON_COUNT_COLUMNS[reason])
                for reason, condition in validation_rules().items()
            ),
        )
        .withColumn(
            "alert", F.col("valid_rows") * 100 < F.col("row_count") * min_valid_percent
        )
    )


def admission_counts(hl7_files: DataFrame, memory_days: int | None = None) -> DataFrame:
    """Count admissions, discharges and other events per facility and UTC date, deduplicating resent messages."""
    return daily_counts(
        _deduplicate(counted_events(hl7_files), "run_date", memory_days)
    )


def confirmed_claims(
    bronze: DataFrame,
    hl7_files: DataFrame,
    days: int = MATCH_DAYS,
    memory_days: int | None = None,
) -> DataFrame:
    """Join claims to admissions with the same patient and provider, on the service date or up to `days` earlier.

    Both sides are deduplicated first, so each match is emitted once.
    """
    claims = _deduplicate(matchable_claims(bronze), "ingest_date", memory_days)
    matched = matches(
        claims,
        _deduplicate(matchable_admissions(hl7_files), "run_date", memory_days),
        days,
    )
    if memory_days is not None:
        state_ttl = F.expr(f"INTERVAL {memory_days:d} DAYS")
        matched = matched.where(
            F.col("ingest_date").between(
                F.col("run_date") - state_ttl, F.col("run_date") + state_ttl
            )
        )
    return matched.select(*MATCH_COLUMNS)


def counted_events(hl7_files: DataFrame) -> DataFrame:
    events = parse_message_events(hl7_files).dropna(subset=["patient_id", "event_time"])
    return events.select(
        "facility", "control_id", "patient_id", "event_type", "event_time", "run_date"
    )


def daily_counts(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate deduplicated `counted_events` into counts per facility and UTC date, plus any `extra_aggs`."""
    event_type = F.col("event_type")
    admissions = F.count_if(event_type == ADMISSION)
    discharges = F.count_if(event_type == DISCHARGE)
    return events.groupBy("facility", utc_date("event_time").alias("event_date")).agg(
        admissions.alias("admissions"),
        discharges.alias("discharges"),
        (F.count("*") - admissions - discharges).alias("other_events"),
        F.max("event_time").alias("last_event_time"),
        *extra_aggs,
    )


def matchable_claims(bronze: DataFrame) -> DataFrame:
    claim_versions = valid_claims(bronze).where(
        F.col("patient_id") != UNIDENTIFIED_PATIENT
    )
    facility = F.col("provider_npi").alias("facility")
    return claim_versions.select(
        "claim_id", "service_date", "patient_id", facility, "ingest_date"
    )


def matchable_admissions(hl7_files: DataFrame) -> DataFrame:
    is_admission = (F.col("patient_id") != UNIDENTIFIED_PATIENT) & (
        F.col("event_type") == ADMISSION
    )
    events = counted_events(hl7_files).where(is_admission)
    return events.select(
        "patient_id", "facility", F.col("event_time").alias("admitted_at"), "run_date"
    )


def matches(claims: DataFrame, admissions: DataFrame, days: int) -> DataFrame:
    """Range join deduplicated claims to deduplicated admissions, adding `days_after`.

    Dates are grouped into bins as wide as an admission's match window, so each window overlaps at most two.
    The bin is part of the join key, which splits a skewed patient and facility pair into many small groups.
    """

    def to_date_bin(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (days + 1))

    admission_date = utc_date("admitted_at")
    date_bins = F.sequence(
        to_date_bin(admission_date), to_date_bin(F.date_add(admission_date, days))
    )
    binned_admissions = admissions.withColumn("block", F.explode(date_bins))
    return (
        claims.withColumn("block", to_date_bin(F.col("service_date")))
        .join(binned_admissions, ["patient_id", "facility", "block"])
        .withColumn("days_after", F.datediff("service_date", admission_date))
        .where(F.col("days_after").between(0, days))
    )


def _deduplicate(
    rows: DataFrame, watermark_column: str, memory_days: int | None
) -> DataFrame:
    if memory_days is None:
        return rows.drop(watermark_column).dropDuplicates()
    timestamped = rows.withColumn(
        watermark_column, F.col(watermark_column).cast("timestamp")
    )
    watermarked = timestamped.withWatermark(watermark_column, f"{memory_days} days")
    return watermarked.dropDuplicatesWithinWatermark(
        rows.drop(watermark_column).columns
    )
