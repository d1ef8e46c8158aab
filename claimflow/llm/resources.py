"""Limit memory and disk usage when processing full texts. Explicit session settings always take precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.session import default_settings
from claimflow.storage.scratch import materialize

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB by default, since Python workers allocate arrays many times the batch size.

    Spark reads the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(4 * 2**20))


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame with zstd compression and immediate shuffle file cleanup."""
    with default_settings(df.sparkSession, _LOW_DISK_SETTINGS):
        return materialize(df)
