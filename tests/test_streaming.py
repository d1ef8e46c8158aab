"""Tests for streaming queries across restarts, with late-arriving and duplicate rows."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimflow.bronze.landing import read_claim_file_outcomes
from claimflow.gold.publish import DIAGNOSIS_TRENDS, GoldTable
from claimflow.schemas import BRONZE_CLAIMS, DELIVERED_FILES
from claimflow.sources.dataset import input_path
from claimflow.storage.tables import quarantine_path, read_table
from claimflow.streaming import lasting, layers, monitors, runner
from claimflow.streaming.runner import (
    Progress,
    read_current,
    replay_table,
    read_table_stream,
)
from tests.builders import (
    RUN_DATE,
    make_arrow_table,
    make_claim,
    make_claim_file,
    day,
    frame,
    make_hl7_message,
)
from tests.compare import collect_columns
from tests.faults import stop_at


class ParquetStreamSource:
    """A streaming source table that appends one Parquet file per delivery."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count(1)
        self.stream = read_table_stream(spark, str(folder), schema)

    def deliver(self, *rows) -> None:
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def deliver_texts(self, *texts, run_date=RUN_DATE) -> None:
        self.deliver(*((next(self.numbers), "file", run_date, text) for text in texts))


@pytest.fixture
def bronze(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "bronze", BRONZE_CLAIMS)


@pytest.fixture
def files(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "files", DELIVERED_FILES)


@pytest.fixture
def progress(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return Progress(str(tmp_path / "progress"))


def test_replay_emits_each_row_once_across_multiple_batches(spark, odd_dir, progress):
    path = input_path(odd_dir, "raw_claims")
    batch_sizes = []
    stream = replay_table(spark, path, BRONZE_CLAIMS, "ingest_date")
    progress.for_each_batch(
        stream, lambda batch_df: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == read_table(spark, path).count()


def test_landing_is_idempotent_when_uncommitted_batch_is_retried(
    spark, files, progress, path
):
    files.deliver_texts(make_claim_file(make_claim(), make_claim()), "[{")
    with stop_at(layers, "land_files", after=True, seen_as=StreamingQueryException):
        layers.land_stream(files.stream, path, progress).awaitTermination()
    files.deliver_texts(make_claim_file(make_claim(), make_claim()))
    layers.land_stream(files.stream, path, progress).awaitTermination()
    outcomes = collect_columns(
        read_claim_file_outcomes(spark, path), "file_id", "outcome", "bronze_rows"
    )
    assert outcomes == [(1, "landed", 2), (2, "quarantined", 0), (3, "landed", 2)]


def test_trends_retract_claim_from_old_month_after_failure_between_silver_and_gold(
    spark, bronze, progress, tmp_path
):
    silver_path = str(tmp_path / "silver")
    gold_path = str(tmp_path / "gold")

    def run_stream():
        layers.trends_stream(
            bronze.stream, silver_path, gold_path, progress
        ).awaitTermination()

    bronze.deliver(make_claim("A", service_date="2025-01-15"), make_claim("B"))
    run_stream()
    assert collect_columns(
        DIAGNOSIS_TRENDS.read(spark, gold_path), "month", "claim_count"
    ) == [(1, 1), (3, 1)]

    bronze.deliver(
        make_claim("A", _ingested_at="2025-04-01"),
        make_claim("B", billed_amount="999", _ingested_at="2020-01-01"),
    )
    with stop_at(GoldTable, "refresh", seen_as=StreamingQueryException):
        run_stream()
    run_stream()
    assert collect_columns(
        read_table(spark, silver_path), "claim_id", "service_month"
    ) == [("A", 3), ("B", 3)]
    assert collect_columns(
        DIAGNOSIS_TRENDS.read(spark, gold_path), "month", "claim_count", "total_cost"
    ) == [(3, 2, 200.0)]


def test_low_silver_quality_blocks_trends_refresh_until_corrected(
    spark, bronze, progress, tmp_path
):
    silver_path = str(tmp_path / "silver")
    gold_path = str(tmp_path / "gold")

    def ingest_and_collect_trends(*claims):
        bronze.deliver(*claims)
        layers.trends_stream(
            bronze.stream, silver_path, gold_path, progress, threshold=90
        ).awaitTermination()
        return collect_columns(
            DIAGNOSIS_TRENDS.read(spark, gold_path), "month", "claim_count"
        )

    low_quality_claim = make_claim("B", billed_amount="2000000", diagnosis_code="UNK")
    assert ingest_and_collect_trends(make_claim("A")) == [(3, 1)]
    assert ingest_and_collect_trends(
        low_quality_claim, make_claim("C", service_date="2025-01-15")
    ) == [(3, 1)]
    assert read_table(spark, silver_path).count() == 3
    assert ingest_and_collect_trends(make_claim("B", _ingested_at="2025-04-01")) == [
        (1, 1),
        (3, 2),
    ]


def test_late_rows_update_their_window_and_only_changed_windows_are_published(
    spark, bronze, progress, path
):
    def run_stream():
        progress.publish_changes(
            monitors.quality_windows(bronze.stream), path
        ).awaitTermination()

    bronze.deliver(make_claim(_ingested_at="2020-01-01T08:00:00"), make_claim())
    with stop_at(
        runner, "replace_partitions", after=True, seen_as=StreamingQueryException
    ):
        run_stream()
    bronze.deliver(make_claim(None, _ingested_at="2020-01-01T09:00:00"))
    run_stream()
    windows = collect_columns(
        read_current(spark, path, monitors.QUALITY_WINDOW_KEYS),
        "window_date",
        "row_count",
        "alert",
    )
    assert windows == [(day("2020-01-01"), 2, True), (RUN_DATE, 1, False)]
    assert collect_columns(read_table(spark, path), "batch_id") == [0, 0, 1]


def test_messages_are_deduplicated_across_restarts(spark, files, progress, path):
    for messages in (
        [make_hl7_message()],
        [make_hl7_message(), make_hl7_message("A03", "20250301200000")],
    ):
        files.deliver_texts(*messages)
        progress.publish_changes(
            monitors.admission_counts(files.stream), path
        ).awaitTermination()
    assert collect_columns(
        read_current(spark, path, monitors.FACILITY_DAY_KEYS),
        "admissions",
        "discharges",
    ) == [(1, 1)]


def test_stream_join_handles_either_arrival_order_and_duplicates(
    spark, bronze, files, progress, path
):
    matches_df = monitors.confirmed_claims(bronze.stream, files.stream)
    bronze.deliver(make_claim("early"))
    files.deliver_texts(make_hl7_message(patient="P2"))
    progress.append_to(matches_df, path).awaitTermination()

    late_claims = (
        make_claim(date, patient_id="P2", service_date=date)
        for date in ("2025-03-08", "2025-03-09")
    )
    bronze.deliver(make_claim("early"), *late_claims)
    files.deliver_texts(make_hl7_message(), make_hl7_message(patient="P2"))
    progress.append_to(matches_df, path).awaitTermination()
    assert collect_columns(read_table(spark, path), "claim_id", "days_after") == [
        ("2025-03-08", 7),
        ("early", 0),
    ]


def test_messages_are_deduplicated_within_watermark(spark, files, progress, path):
    for run_date in (RUN_DATE, day("2025-03-20")):
        files.deliver_texts(make_hl7_message(), run_date=run_date)
        progress.publish_changes(
            monitors.admission_counts(files.stream, memory_days=30), path
        ).awaitTermination()
    assert collect_columns(
        read_current(spark, path, monitors.FACILITY_DAY_KEYS), "admissions"
    ) == [1]


def test_watermark_evicts_state_from_all_operators_in_join_query(
    spark, bronze, files, progress, path
):
    matches_df = monitors.confirmed_claims(bronze.stream, files.stream, memory_days=30)
    for patient_id, ingest_date in {"P1": RUN_DATE, "P2": day("2025-09-01")}.items():
        bronze.deliver(make_claim(patient_id=patient_id, ingest_date=ingest_date))
        files.deliver_texts(make_hl7_message(patient=patient_id), run_date=ingest_date)
        query = progress.append_to(matches_df, path)
        query.awaitTermination()
    assert collect_columns(read_table(spark, path), "patient_id") == ["P1", "P2"]
    assert [
        operator.numRowsRemoved > 0 for operator in query.lastProgress.stateOperators
    ] == [True] * 3


def test_quarantine_retains_rejected_rows_from_every_batch(
    spark, bronze, progress, path
):
    for _ in range(2):
        bronze.deliver(make_claim(), make_claim(status="VOID"))
        layers.upsert_stream(bronze.stream, path, progress).awaitTermination()
    assert collect_columns(read_table(spark, quarantine_path(path)), "batch_id") == [
        0,
        1,
    ]


def test_persistent_counts_recover_from_failure_and_publish_only_changes(
    spark, files, progress, path
):
    def run_stream():
        lasting.count_admissions(files.stream, path, progress).awaitTermination()

    files.deliver_texts(
        make_hl7_message(), make_hl7_message(), make_hl7_message(facility="")
    )
    with stop_at(lasting, "publish_batch", seen_as=StreamingQueryException):
        run_stream()
    files.deliver_texts(
        make_hl7_message(),
        make_hl7_message(facility=""),
        make_hl7_message("A03", "20250301200000"),
        run_date=day("2030-01-01"),
    )
    run_stream()
    published = collect_columns(
        read_table(spark, path), "batch_id", "facility", "admissions", "discharges"
    )
    assert published == [(0, None, 1, 0), (0, "N1", 1, 0), (1, "N1", 1, 1)]


def test_persistent_join_emits_each_match_once_in_either_arrival_order(
    spark, bronze, files, progress, path
):
    def run_stream():
        lasting.confirm_claims(
            bronze.stream, files.stream, path, progress
        ).awaitTermination()

    bronze.deliver(make_claim("early"))
    files.deliver_texts(make_hl7_message(patient="P2", time="20250228080000"))
    run_stream()
    for _ in range(2):
        bronze.deliver(make_claim("early"), make_claim("late", patient_id="P2"))
        files.deliver_texts(make_hl7_message(time="20250222080000"))
        with stop_at(
            lasting, "publish_batch", after=True, seen_as=StreamingQueryException
        ):
            run_stream()
        run_stream()
    assert collect_columns(read_table(spark, path), "claim_id", "days_after") == [
        ("early", 7),
        ("late", 1),
    ]


def test_read_current_merges_snapshot_with_subsequent_batches(spark, path, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_SNAPSHOT", 2)
    for batch_id, key in enumerate("abbca"):
        runner.publish_batch(
            frame(spark, "key string, value int", [(key, batch_id)]),
            path,
            batch_id,
            ["key"],
        )
    current_df = read_current(spark, path, ["key"])
    assert collect_columns(current_df, "key", "value") == [("a", 4), ("b", 2), ("c", 3)]
    assert [
        file.split("/")[-2] for file in current_df.inputFiles() if "batch_id=" in file
    ] == ["batch_id=4"]
