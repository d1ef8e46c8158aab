"""Disclosure control for data released outside the insurer. Aggregates over small groups can re-identify patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.measures import month_start, integer_divide
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialize

# The customary minimum cell size for published health statistics.
MIN_PATIENTS = 11

# Lower bounds of the bands used to generalize patient utilization. The last band is open-ended.
CLAIM_BANDS = (1, 2, 5, 10, 20)
BILLED_BANDS = (0, 1_000, 5_000, 20_000, 100_000)

# Patient attributes the extract may disclose, suppressed from last to first.
_QUASI_IDENTIFIERS = ("claims_from", "billed_from", "birth_decade", "gender", "state")
_METRIC_COLUMNS = ("claim_count", "patient_count", "total_cost")


def build_public_trends(
    silver: DataFrame, min_patients: int = MIN_PATIENTS
) -> DataFrame:
    """Aggregate monthly claims, patients and cost per diagnosis, suppressing cells below `min_patients` patients.

    `disclosure` is `shown` for a diagnosis that meets the threshold. Each month's remaining claims, including
    uncoded ones, are combined into one row with a null code. That row is `pooled`, or `withheld` with null
    metrics if it is still below the threshold.
    """
    cell_keys = ["month", "diagnosis_code"]
    per_patient_df = materialize(
        silver.groupBy(
            month_start("service_date").alias("month"), "diagnosis_code", "patient_id"
        ).agg(F.count("*").alias("claims"), F.sum("billed_amount").alias("cost"))
    )
    meets_threshold = F.col("patient_count") >= min_patients
    disclosed_df = materialize(
        _aggregate_metrics(
            per_patient_df.dropna(subset="diagnosis_code"), cell_keys
        ).where(meets_threshold)
    )
    pooled_df = _aggregate_metrics(
        join_lookup(per_patient_df, disclosed_df, cell_keys, "left_anti"), ["month"]
    ).select(
        "month",
        *(F.when(meets_threshold, F.col(name)).alias(name) for name in _METRIC_COLUMNS),
        F.when(meets_threshold, "pooled").otherwise("withheld").alias("disclosure"),
    )
    return disclosed_df.withColumn("disclosure", F.lit("shown")).unionByName(
        pooled_df, allowMissingColumns=True
    )


def anonymize_patients(
    silver: DataFrame, patients_df: DataFrame, min_patients: int = MIN_PATIENTS
) -> DataFrame:
    """Build a research extract with one de-identified row per registered patient with claims.

    Claims and billing are generalized to the lower bounds of wide bands. Each disclosed combination is shared by at
    least `min_patients` rows: rarer ones have state, gender, birth decade and then the bands suppressed, in that
    order. `traits_shown` distinguishes suppressed values from missing ones. No rows are dropped.
    """

    def bucketize(value: Column, lower_bounds: Sequence[int]) -> Column:
        return F.greatest(*(F.when(value >= bound, bound) for bound in lower_bounds))

    birth_decade = (integer_divide(F.year("birth_date"), 10) * 10).cast("int")
    patient_traits_df = materialize(
        silver.groupBy("patient_id")
        .agg(
            bucketize(F.count("*"), CLAIM_BANDS).alias("claims_from"),
            bucketize(F.round(F.sum("billed_amount"), 2), BILLED_BANDS).alias(
                "billed_from"
            ),
        )
        .join(patients_df.withColumn("birth_decade", birth_decade), "patient_id")
        .select(F.struct(*_QUASI_IDENTIFIERS).alias("traits"))
    )
    traits_shown = F.col("traits_shown")
    combinations_df = (
        patient_traits_df.groupBy("traits").count().withColumn("traits_shown", F.lit(0))
    )
    for prefix_length in range(len(_QUASI_IDENTIFIERS), 0, -1):
        prefix_window = Window.partitionBy(
            "traits_shown",
            *(f"traits.{name}" for name in _QUASI_IDENTIFIERS[:prefix_length]),
        )
        meets_threshold = F.sum("count").over(prefix_window) >= min_patients
        combinations_df = combinations_df.withColumn(
            "traits_shown",
            F.greatest(traits_shown, F.when(meets_threshold, prefix_length)),
        )
    return join_lookup(
        patient_traits_df, materialize(combinations_df), "traits"
    ).select(
        *(
            F.when(traits_shown > index, F.col(f"traits.{name}")).alias(name)
            for index, name in enumerate(_QUASI_IDENTIFIERS)
        ),
        "traits_shown",
    )


def _aggregate_metrics(per_patient_df: DataFrame, group_keys: list[str]) -> DataFrame:
    totals_df = per_patient_df.groupBy(group_keys).agg(
        F.sum("claims"), F.count_distinct("patient_id"), F.sum("cost")
    )
    return totals_df.toDF(*group_keys, *_METRIC_COLUMNS)
