"""Patient analytics across source feeds: care episodes, chronic conditions and lab results."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.clinical.encounters import ADMISSION
from claimflow.functions.parsing import utc_date
from claimflow.operators.asof import asof_join
from claimflow.operators.lookup import join_lookup
from claimflow.operators.timeline import Timeline
from claimflow.storage.scratch import materialize

EPISODE_GAP_DAYS = 30
LAB_VALID_DAYS = 90
CARE_GAP_DAYS = 365
ESTABLISHED_AFTER_VISITS = 2


def build_unified_patients(
    patients: DataFrame, silver: DataFrame, visits: DataFrame, labs: DataFrame
) -> DataFrame:
    """Return one row per patient in any feed, omitting name and birth date. Feeds are aggregated before the join."""
    latest_claim = F.max(F.struct("service_date", "claim_id", "insurance_plan"))
    is_admission = F.col("event_type") == ADMISSION
    feeds = [
        patients.select(
            "patient_id", F.lit(True).alias("is_registered"), "gender", "state"
        ),
        silver.groupBy("patient_id").agg(
            F.count("*").alias("claim_count"),
            F.sum("billed_amount").alias("total_billed"),
            latest_claim.service_date.alias("last_service_date"),
            latest_claim.insurance_plan.alias("latest_plan"),
        ),
        visits.groupBy("patient_id").agg(
            F.count_if(is_admission).alias("admissions"),
            F.max(F.when(is_admission, F.col("event_time"))).alias("last_admitted_at"),
        ),
        labs.groupBy("patient_id").agg(
            F.count("*").alias("lab_results"),
            F.count_if("is_abnormal").alias("abnormal_results"),
        ),
    ]
    full_join = partial(DataFrame.join, on="patient_id", how="full")
    return (
        reduce(full_join, (feed.dropna(subset="patient_id") for feed in feeds))
        .fillna(0)
        .fillna(False)
    )


def build_care_episodes(
    silver: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize claims into episodes per patient and diagnosis, splitting on gaps longer than `gap_days`."""
    group_keys = ["patient_id", "diagnosis_code"]
    claims = materialize(
        silver.dropna(subset=group_keys).select(
            *group_keys, "service_date", "claim_id", "provider_npi", "billed_amount"
        )
    )
    is_same_episode = (
        F.datediff("service_date", "previous_date") <= gap_days
    ).eqNullSafe(True)
    timeline = (
        Timeline.of(claims, group_keys, ["service_date", "claim_id"])
        .with_previous("previous_date", F.col("service_date"))
        .with_running_count("episode_no", ~is_same_episode)
    )
    return timeline.rows.groupBy(
        *group_keys, F.col("episode_no").cast("int").alias("episode_no")
    ).agg(
        F.min("service_date").alias("start_date"),
        F.max("service_date").alias("end_date"),
        F.count("*").alias("claim_count"),
        F.count_distinct("provider_npi").alias("provider_count"),
        F.sum("billed_amount").alias("total_billed"),
    )


def compute_comorbidity_pairs(
    silver: DataFrame, diagnosis_codes: DataFrame
) -> DataFrame:
    """Compute patient counts and lift for each pair of co-occurring chronic conditions.

    Each patient is first reduced to a set of conditions, whose size is bounded by the code list regardless
    of claim volume. Patients are then counted per distinct set, and only those sets are exploded into pairs.
    """
    chronic_codes = _filter_chronic_codes(diagnosis_codes).select(
        "diagnosis_code", F.col("diagnosis_code").alias("condition")
    )
    condition_sets = materialize(
        join_lookup(
            silver.dropna(subset="patient_id"), chronic_codes, "diagnosis_code", "left"
        )
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("condition")).alias("conditions"))
        .groupBy("conditions")
        .count()
    )
    patients_per_code = (
        condition_sets.select(F.explode("conditions").alias("code"), "count")
        .groupBy("code")
        .sum("count")
    )
    total_patients = condition_sets.agg(F.sum("count").cast("double")).scalar()
    remaining_conditions = F.slice(
        "conditions", F.col("index") + 2, F.size("conditions")
    )
    return (
        condition_sets.select(
            "conditions", "count", F.posexplode("conditions").alias("index", "code_a")
        )
        .select("code_a", F.explode(remaining_conditions).alias("code_b"), "count")
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("patients_both"))
        .join(patients_per_code.toDF("code_a", "patients_a"), "code_a")
        .join(patients_per_code.toDF("code_b", "patients_b"), "code_b")
        .select("code_a", "code_b", "patients_both", "patients_a", "patients_b")
        .withColumn(
            "lift",
            total_patients
            * F.col("patients_both")
            / F.col("patients_a")
            / F.col("patients_b"),
        )
    )


def compute_chronic_prevalence(
    silver: DataFrame, patients: DataFrame, diagnosis_codes: DataFrame
) -> DataFrame:
    """Compute each chronic condition's total cost and prevalence per 1,000 registered patients, by state and year."""
    group_keys = ["service_year", "diagnosis_code"]
    chronic_codes = _filter_chronic_codes(diagnosis_codes)
    patient_states = patients.select("patient_id", "state")
    populations = patient_states.groupBy(F.col("state").alias("home_state")).agg(
        F.count("*").alias("population")
    )
    return (
        join_lookup(silver, chronic_codes, "diagnosis_code", "left_semi")
        .groupBy("patient_id", *group_keys)
        .agg(F.sum("billed_amount").alias("billed"))
        .join(patient_states, "patient_id")
        .groupBy("state", *group_keys)
        .agg(F.count("*").alias("patients"), F.sum("billed").alias("total_billed"))
        .join(chronic_codes, "diagnosis_code")
        .join(populations, F.col("state").eqNullSafe(F.col("home_state")))
        .select(
            "state",
            *group_keys,
            "diagnosis_description",
            "patients",
            "total_billed",
            "population",
        )
        .withColumn("per_1000", 1000 * F.col("patients") / F.col("population"))
    )


def with_latest_lab(
    silver: DataFrame, labs: DataFrame, valid_days: int = LAB_VALID_DAYS
) -> DataFrame:
    """As-of join each claim to the patient's latest lab result on or up to `valid_days` before the service date."""
    claim_columns = ["claim_id", "patient_id", "service_date"]
    lab_columns = ["result_id", "test_code", "result_value", "is_abnormal"]
    joined = asof_join(
        silver.select(claim_columns),
        labs.select(
            "patient_id",
            "collected_at",
            utc_date("collected_at").alias("lab_date"),
            *lab_columns,
        ),
        key="patient_id",
        point_date="service_date",
        event_date="lab_date",
        latest_first=[F.desc("collected_at"), F.desc("result_id")],
        max_days=valid_days,
    )
    return joined.select(
        *claim_columns,
        *lab_columns,
        F.datediff("service_date", "lab_date").alias("days_before"),
    )


def find_care_gaps(
    silver: DataFrame,
    labs: DataFrame,
    diagnosis_codes: DataFrame,
    as_of: dt.date,
    gap_days: int = CARE_GAP_DAYS,
) -> DataFrame:
    """Find established chronic conditions with no claim and no lab test of any kind in `gap_days` before `as_of`."""
    gap_start = as_of - dt.timedelta(days=gap_days)
    last_lab_dates = (
        labs.select("patient_id", utc_date("collected_at").alias("lab_date"))
        .where(F.col("lab_date") < as_of)
        .groupBy("patient_id")
        .agg(F.max("lab_date").alias("last_lab_date"))
    )
    prior_claims = silver.where(
        F.col("patient_id").isNotNull() & (F.col("service_date") < as_of)
    )
    return (
        join_lookup(
            prior_claims,
            _filter_chronic_codes(diagnosis_codes),
            "diagnosis_code",
            "left_semi",
        )
        .groupBy("patient_id", "diagnosis_code")
        .agg(
            F.count_distinct("service_date").alias("visit_days"),
            F.max("service_date").alias("last_service_date"),
        )
        .where(
            (F.col("visit_days") >= ESTABLISHED_AFTER_VISITS)
            & (F.col("last_service_date") < gap_start)
        )
        .join(last_lab_dates, "patient_id", "left")
        .where(F.col("last_lab_date").isNull() | (F.col("last_lab_date") < gap_start))
    )


def _filter_chronic_codes(diagnosis_codes: DataFrame) -> DataFrame:
    return diagnosis_codes.where("chronic").select(
        "diagnosis_code", "diagnosis_description"
    )
