"""Hospital stays and derived metrics: costs, readmissions and bed occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.clinical.encounters import ADMISSION, DISCHARGE
from claimflow.functions.measures import sum_or_zero
from claimflow.functions.parsing import SECONDS_PER_DAY, utc_date
from claimflow.operators.timeline import Timeline
from claimflow.storage.scratch import materialize

READMISSION_DAYS = 30


def build_stays(visits: DataFrame) -> DataFrame:
    """Build one stay per admission.

    A stay is closed if the patient's next admission or discharge event at that facility is a discharge.
    """
    partition_keys = ["patient_id", "facility"]
    events = materialize(
        visits.where(F.col("event_type").isin(ADMISSION, DISCHARGE))
        .dropna(subset=[*partition_keys, "event_time"])
        .select(*partition_keys, "event_time", "file_id", "event_type", "ward")
    )
    timeline = Timeline.of(events, partition_keys, ["event_time", "file_id"])
    events_with_next = timeline.with_next(
        "next", F.struct("event_type", "event_time")
    ).rows
    return (
        events_with_next.where(F.col("event_type") == ADMISSION)
        .select(
            F.col("file_id").alias("stay_id"),
            *partition_keys,
            "ward",
            F.col("event_time").alias("admitted_at"),
            F.when(
                F.col("next.event_type") == DISCHARGE, F.col("next.event_time")
            ).alias("discharged_at"),
        )
        .withColumn(
            "nights", F.datediff(utc_date("discharged_at"), utc_date("admitted_at"))
        )
    )


def compute_stay_costs(stays: DataFrame, silver: DataFrame) -> DataFrame:
    """Aggregate the patient's claims for each closed stay, from the admission date through the discharge date.

    Claims are pre-aggregated per patient and day, then joined to the days of each stay. This avoids a
    join explosion when one patient ID has many overlapping stays and many claims.
    """
    join_keys = ["patient_id", "service_date"]
    provider_daily_totals = materialize(
        silver.dropna(subset="patient_id")
        .groupBy(*join_keys, F.col("provider_npi").alias("facility"))
        .agg(
            F.count("*").alias("own_claims"),
            F.sum("billed_amount").alias("billed"),
            F.sum("approved_amount").alias("approved"),
        )
    )
    daily_totals = provider_daily_totals.groupBy(join_keys).agg(
        F.sum("own_claims").alias("claims"),
        F.sum("billed").alias("billed"),
        F.sum("approved").alias("approved"),
    )
    return (
        _explode_stay_days(_filter_closed_stays(stays), F.col("nights"), "service_date")
        .join(daily_totals, join_keys, "left")
        .join(
            provider_daily_totals.select(*join_keys, "facility", "own_claims"),
            [*join_keys, "facility"],
            "left",
        )
        .groupBy("stay_id", "patient_id", "facility", "nights")
        .agg(
            sum_or_zero("claims").alias("claim_count"),
            sum_or_zero("own_claims").alias("facility_claims"),
            sum_or_zero("billed").alias("total_billed"),
            sum_or_zero("approved").alias("total_approved"),
        )
    )


def compute_readmissions(
    stays: DataFrame, window_days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the count and rate of readmissions within `window_days` of discharge, per facility and year.

    Avoids a self-join on stays. Each discharge needs only two admissions from the patient's timeline: the
    next one and, if that is at the same facility, the first subsequent one at a different facility.
    """

    def build_event(time_column: str, is_discharge: bool) -> Column:
        return F.struct(
            F.unix_micros(time_column).alias("time"),
            F.lit(is_discharge).alias("is_discharge"),
        )

    def is_within_window(admission_time: Column) -> Column:
        return (
            admission_time - F.col("time") <= window_days * SECONDS_PER_DAY * 1_000_000
        )

    events = stays.select(
        "*",
        F.inline(
            F.array(
                build_event("admitted_at", False), build_event("discharged_at", True)
            )
        ),
    )
    is_admission = ~F.col("is_discharge")
    is_facility_change = F.col("next.facility") != F.col("facility")
    timeline = (
        Timeline.of(
            events.dropna(subset="time"),
            ["patient_id"],
            ["time", "is_discharge", "stay_id"],
            sized_by=stays,
        )
        .with_next("next", F.when(is_admission, F.struct("time", "facility")))
        .with_next(
            "next_change", F.when(is_admission & is_facility_change, F.col("next.time"))
        )
    )
    readmission_count = F.count_if(is_within_window(F.col("next.time")))
    next_other_facility_time = F.when(is_facility_change, F.col("next.time")).otherwise(
        F.col("next_change")
    )
    return (
        timeline.rows.where("is_discharge")
        .groupBy("facility", F.year(utc_date("discharged_at")).alias("discharge_year"))
        .agg(
            F.count("*").alias("discharges"),
            readmission_count.alias("readmitted"),
            F.count_if(is_within_window(next_other_facility_time)).alias(
                "readmitted_elsewhere"
            ),
            (readmission_count / F.count("*")).alias("readmission_rate"),
            F.avg("nights").alias("avg_nights"),
        )
    )


def compute_bed_census(stays: DataFrame) -> DataFrame:
    """Count occupied beds per ward and night from closed stays. Nights with no occupied beds are omitted."""
    return (
        _explode_stay_days(
            stays.where(F.col("nights") > 0), F.col("nights") - 1, "census_date"
        )
        .groupBy("facility", "ward", "census_date")
        .agg(
            F.count("*").alias("occupied_beds"),
            F.count_if(F.col("day_no") == 0).alias("first_nights"),
        )
    )


def _filter_closed_stays(stays: DataFrame) -> DataFrame:
    return stays.where(F.col("discharged_at").isNotNull())


def _explode_stay_days(
    stays: DataFrame, last_day_no: Column, date_column: str
) -> DataFrame:
    """Explode each stay into one row per day, with `day_no` starting at 0 on the admission date."""
    stay_days = stays.withColumn("day_no", F.explode(F.sequence(F.lit(0), last_day_no)))
    return stay_days.withColumn(
        date_column, F.date_add(utc_date("admitted_at"), "day_no")
    )
