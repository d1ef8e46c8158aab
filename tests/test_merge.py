"""Tests for loading the silver table and merging batches into it."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimflow.quality.checks import QualityError
from claimflow.silver.claims import SILVER_COLUMNS
from claimflow.silver.load import LoadReport, MergeMode, load_silver, merge_batch
from claimflow.storage import partitioned
from claimflow.storage.folders import Location, ManagedFolder
from claimflow.storage.tables import is_complete, read_table, table_exists
from tests.builders import make_bronze, make_claim, data_files, make_silver
from tests.compare import collect_columns
from tests.faults import stop_at

JANUARY = "2025-01-15"
FEBRUARY = "2025-02-15"
MARCH = "2025-03-15"


@pytest.fixture
def stored(spark, path):
    """Write a silver table with claim A in January and claims B and C in March, and return its path."""
    load_silver(
        make_bronze(
            spark,
            make_claim("A", service_date=JANUARY),
            make_claim("B"),
            make_claim("C"),
        ),
        path,
    )
    return path


def months(spark, path):
    """Return each claim's service month, reading the Parquet files directly as an external consumer would."""
    return collect_columns(spark.read.parquet(path), "claim_id", "service_month")


def test_load_reports_row_counts_and_denial_rate(spark, path):
    assert load_silver(make_bronze(spark), path) == LoadReport(0, 0, None)
    assert tuple(read_table(spark, path).columns) == SILVER_COLUMNS
    bronze_df = make_bronze(
        spark,
        make_claim("A", status="DENIED"),
        make_claim("B"),
        make_claim("C"),
        make_claim("C"),
        make_claim(None),
    )
    assert load_silver(bronze_df, path) == LoadReport(5, 3, 33.33)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (MergeMode.REPLACE, [200.0, 200.0, 200.0, 200.0]),
        (MergeMode.IF_NEWER, [100.0, 100.0, 200.0, 200.0]),
        (MergeMode.LATEST, [100.0, 200.0, 200.0, 200.0]),
    ],
)
def test_merge_mode_controls_upsert_of_older_equal_and_newer_rows(
    spark, stored, mode, expected
):
    ingestion_times = {
        "A": "2025-03-09T08:00:00",
        "B": "2025-03-10T08:00:00",
        "C": "2025-03-11T08:00:00",
        "D": None,
    }
    batch_df = make_silver(
        spark,
        *(
            make_claim(claim_id, billed_amount="200", _ingested_at=ts)
            for claim_id, ts in ingestion_times.items()
        ),
    )
    for _ in range(2):
        merge_batch(batch_df, stored, mode)
        assert collect_columns(
            read_table(spark, stored), "claim_id", "billed_amount"
        ) == list(zip(ingestion_times, expected, strict=True))


def test_partition_change_removes_old_row_without_rewriting_other_partitions(
    spark, stored
):
    march_files = data_files(f"{stored}/service_year=2025/service_month=3")
    changes = []
    merge_batch(
        make_silver(spark, make_claim("A", service_date=FEBRUARY)),
        stored,
        on_change=changes.append,
    )
    assert months(spark, stored) == [("A", 2), ("B", 3), ("C", 3)]
    assert march_files < data_files(stored)
    assert [(change.filled, change.emptied) for change in changes] == [
        ({(2025, 2)}, {(2025, 1)})
    ]


def test_schema_evolution_adds_columns_to_all_partitions_and_retains_them(
    spark, stored
):
    merge_batch(
        make_silver(spark, make_claim("B")).withColumn("copay", F.lit(5.0)), stored
    )
    merge_batch(make_silver(spark, make_claim("D")), stored)
    assert collect_columns(read_table(spark, stored), "claim_id", "copay") == [
        ("A", None),
        ("B", 5.0),
        ("C", None),
        ("D", None),
    ]


def test_merge_rejects_column_type_change(spark, stored):
    files_before = data_files(stored)
    with pytest.raises(TypeError, match="provider_npi is stored as string"):
        merge_batch(
            make_silver(spark, make_claim("D")).withColumn("provider_npi", F.lit(7)),
            stored,
        )
    assert data_files(stored) == files_before


def test_merge_reports_all_failed_hard_checks_and_writes_nothing(
    spark, tmp_path, stored
):
    invalid_columns = {
        "claim_id": F.lit(None).cast("string"),
        "billed_amount": F.lit(0.0),
    }
    invalid_df = make_silver(spark, make_claim()).withColumns(invalid_columns)
    files_before = data_files(tmp_path)
    new_path = str(tmp_path / "new")
    for target_path in (stored, new_path):
        with pytest.raises(
            QualityError, match="null_claim_ids in 1 rows, negative_amounts in 1 rows"
        ):
            merge_batch(invalid_df, target_path)
    assert data_files(tmp_path) == files_before
    assert not table_exists(spark, new_path)


def test_interrupted_initial_load_is_not_marked_complete(spark, path):
    bronze_df = make_bronze(
        spark, make_claim("A", service_date="2024-01-15"), make_claim("B")
    )
    with stop_at(ManagedFolder, "move", when=lambda _, name, __: name.endswith("2025")):
        load_silver(bronze_df, path)
    assert not is_complete(spark, path)
    load_silver(bronze_df, path)
    assert months(spark, path) == [("A", 1), ("B", 3)]
    assert tuple(read_table(spark, path).columns) == SILVER_COLUMNS


@pytest.mark.parametrize(
    ("step", "after"),
    [
        ("write_table", True),
        ("replace_partitions", False),
        ("replace_partitions", True),
    ],
)
def test_interrupted_merge_completes_on_retry(spark, stored, step, after):
    batch_df = make_silver(
        spark,
        make_claim("A", service_date=MARCH),
        make_claim("D", service_date=FEBRUARY),
    )
    with stop_at(partitioned, step, after=after):
        merge_batch(batch_df, stored)
    merge_batch(batch_df, stored)
    assert months(spark, stored) == [("A", 3), ("B", 3), ("C", 3), ("D", 2)]


def test_next_merge_restores_partition_lost_during_overwrite(spark, stored):
    with stop_at(partitioned, "replace_partitions"):
        merge_batch(
            make_silver(
                spark,
                make_claim("A", service_date=MARCH),
                make_claim("B", billed_amount="7"),
            ),
            stored,
        )
    # Spark deletes a partition before moving its replacement into place. Simulate a failure between the two steps.
    shutil.rmtree(Path(stored, "service_year=2025", "service_month=3"))

    changes = []
    merge_batch(
        make_silver(spark, make_claim("D", service_date=FEBRUARY)),
        stored,
        on_change=changes.append,
    )
    merge_batch(make_silver(spark, make_claim("E")), stored, on_change=changes.append)
    assert months(spark, stored) == [("A", 3), ("B", 3), ("C", 3), ("D", 2), ("E", 3)]
    assert [change.touched for change in changes] == [
        {(2025, 1), (2025, 2), (2025, 3)},
        {(2025, 3)},
    ]


def test_partitions_with_only_inserts_or_stale_updates_are_not_rewritten(spark, stored):
    files_before, changes = data_files(stored), []
    stale_claim = make_claim(
        "A", service_date=JANUARY, billed_amount="1", _ingested_at="2020-01-01"
    )
    merge_batch(
        make_silver(spark, stale_claim, make_claim("B"), make_claim("D")),
        stored,
        MergeMode.LATEST,
        changes.append,
    )
    assert (
        files_before < data_files(stored)
        and len(data_files(stored) - files_before) == 1
    )
    assert months(spark, stored) == [("A", 1), ("B", 3), ("C", 3), ("D", 3)]
    assert changes[0].touched == {(2025, 1), (2025, 3)}


@pytest.mark.parametrize("after", [False, True])
def test_next_merge_completes_interrupted_file_move(spark, stored, after):
    with stop_at(Location, "move_files", after=after):
        merge_batch(
            make_silver(
                spark,
                make_claim("B", billed_amount="7"),
                make_claim("D", service_date=FEBRUARY),
            ),
            stored,
        )
    merge_batch(make_silver(spark), stored)
    amounts = collect_columns(spark.read.parquet(stored), "claim_id", "billed_amount")
    assert amounts == [("A", 100), ("B", 7), ("C", 100), ("D", 100)]
