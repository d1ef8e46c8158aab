"""Queries that replay a data folder's tables in micro-batches, run a stream to completion and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.bronze.landing import read_claim_file_outcomes
from claimflow.gold.publish import DIAGNOSIS_TRENDS
from claimflow.session import core_count
from claimflow.sources.dataset import TABLE_SCHEMAS, input_path
from claimflow.storage.scratch import scratch_path
from claimflow.storage.tables import read_table
from claimflow.streaming import lasting, layers, monitors
from claimflow.streaming.runner import Progress, read_current, replay_table

_MIN_PARTITIONS = 16


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream claim files into bronze and return the ingestion outcome of each file."""
    bronze_path = scratch_path(spark, "bronze")
    layers.land_stream(
        _replay_input(spark, data_dir, "claim_files"),
        bronze_path,
        _replay_config(spark),
    ).awaitTermination()
    return read_claim_file_outcomes(spark, bronze_path)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of bronze claims into silver and return the resulting table."""
    silver_path = scratch_path(spark, "silver")
    layers.upsert_stream(
        _replay_input(spark, data_dir, "raw_claims"), silver_path, _replay_config(spark)
    ).awaitTermination()
    return read_table(spark, silver_path)


def stream_gold_diagnosis_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis trends computed incrementally from a stream of bronze claims."""
    silver_path = scratch_path(spark, "silver")
    gold_path = scratch_path(spark, "gold")
    bronze = _replay_input(spark, data_dir, "raw_claims")
    layers.trends_stream(
        bronze, silver_path, gold_path, _replay_config(spark)
    ).awaitTermination()
    return DIAGNOSIS_TRENDS.read(spark, gold_path)


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published data quality metrics for incoming claims, per day and source."""
    path = scratch_path(spark, "quality")
    windows = monitors.quality_windows(_replay_input(spark, data_dir, "raw_claims"))
    _replay_config(spark).publish_changes(
        windows, path, monitors.QUALITY_WINDOW_KEYS
    ).awaitTermination()
    return read_current(spark, path, monitors.QUALITY_WINDOW_KEYS)


def stream_hl7_admission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published admission and discharge counts per facility and day."""
    path = scratch_path(spark, "admission_counts")
    lasting.count_admissions(
        _replay_input(spark, data_dir, "hl7_messages"), path, _replay_config(spark)
    ).awaitTermination()
    return read_current(spark, path, monitors.FACILITY_DAY_KEYS)


def stream_admission_claim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims matched to an admission. Each match is appended as soon as both records have arrived."""
    path = scratch_path(spark, "confirmed_claims")
    bronze = _replay_input(spark, data_dir, "raw_claims")
    messages = _replay_input(spark, data_dir, "hl7_messages")
    lasting.confirm_claims(
        bronze, messages, path, _replay_config(spark)
    ).awaitTermination()
    return read_table(spark, path).drop("batch_id")


def _replay_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    date_column = "ingest_date" if name == "raw_claims" else "run_date"
    stream = replay_table(
        spark, input_path(data_dir, name), TABLE_SCHEMAS[name], date_column
    )
    return stream.withColumnRenamed("message", "body")


def _replay_config(spark: SparkSession) -> Progress:
    """Build a config with state partitions sized for the current cluster, since a replay is never resumed."""
    return Progress(
        scratch_path(spark, "progress"),
        state_partitions=max(core_count(spark), _MIN_PARTITIONS),
    )
