"""Data profiling for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.measures import sum_or_zero
from claimflow.functions.parsing import (
    exact_date,
    finite_number,
    iso_timestamp,
    is_full_match,
)
from claimflow.operators.layout import repartition_if_small

_NAIVE_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts for each string column and infer the type matching more than half of its non-null values.

    Values are grouped first, so each distinct value is parsed once. The output contains no raw values.
    """
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    unpivoted_df = repartition_if_small(df, columns[0]).unpivot(
        [], list(columns), "column_name", "value"
    )
    value_counts = unpivoted_df.groupBy("column_name", "value").count()
    column_names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    type_checks = {
        "number": finite_number(value).isNotNull(),
        "date": exact_date(value).isNotNull(),
        "timestamp": is_full_match(value, _NAIVE_TIMESTAMP_PATTERN)
        & iso_timestamp(value).isNotNull(),
    }
    type_candidates = (
        F.when(F.col(f"{name}_count") * 2 > F.col("filled"), name)
        for name in type_checks
    )
    return (
        value_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNotNull()).alias("filled"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(F.trim(value) == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            *(
                count_rows_where(condition).alias(f"{name}_count")
                for name, condition in type_checks.items()
            ),
        )
        .withColumn("detected_type", F.coalesce(*type_candidates, F.lit("string")))
        .drop("filled")
    )
