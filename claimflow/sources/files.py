"""The common parser input: one row per delivered file, with `file_id`, `file_name`, `run_date` and `body`."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.operators.layout import estimate_input_bytes
from claimflow.schemas import DELIVERED_FILES
from claimflow.session import SMALL_INPUT_BYTES, core_count
from claimflow.storage.tables import read_table

# Approximate size ratio of a row group of delivered files to a row group of individual claims.
_FILE_TABLE_FACTOR = 32


class NoFilesError(RuntimeError):
    """Raised when no files were delivered for a run date."""


def read_file_table(
    spark: SparkSession, path: str, schema: StructType = DELIVERED_FILES
) -> DataFrame:
    """Read a Parquet table that holds one delivered file per row."""
    return read_table(spark, path, schema).toDF(*DELIVERED_FILES.names)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the files of several feeds, adding a `feed` column with the feed name."""
    labeled_dfs = (
        files.select(F.lit(name).alias("feed"), *DELIVERED_FILES.names)
        for name, files in feeds.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def files_for_run_date(files: DataFrame, run_date: dt.date) -> DataFrame:
    """Return the files for `run_date`, raising `NoFilesError` if there are none."""
    filtered_df = files.where(F.col("run_date") == run_date)
    if filtered_df.isEmpty():
        raise NoFilesError(f"no files were delivered for {run_date}")
    return filtered_df


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition delivered files across all cores, unless the input is already large enough to use them all.

    Parsing is far more expensive than reading, and one row group can hold gigabytes of text. Large inputs
    keep their existing partitioning to avoid a shuffle.
    """
    spark = files.sparkSession
    is_large = estimate_input_bytes(files) >= _FILE_TABLE_FACTOR * SMALL_INPUT_BYTES.of(
        spark
    )
    return files if is_large else files.repartition(core_count(spark), "file_id")
