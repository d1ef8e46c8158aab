"""Tests for the daily and incremental loads, including interrupted runs and retries."""

from itertools import product

import pytest

from claimflow.bronze.landing import ledger_path
from claimflow.gold import backlog
from claimflow.gold.publish import compute_gold_totals
from claimflow.plans import daily, incremental, steps
from claimflow.plans.lake import Lake
from claimflow.plans.steps import Policy
from claimflow.quality.report import read_report
from claimflow.quality.suites import Limits
from claimflow.silver.load import merge_batch
from claimflow.sources.files import NoFilesError
from claimflow.storage.tables import read_table
from tests.builders import (
    RUN_DATE,
    make_claim,
    make_claim_file,
    data_files,
    day,
    make_files,
    make_hl7_message,
    make_silver,
)
from tests.compare import collect_columns, collect_rows
from tests.faults import stop_at

NEXT_DATE = day("2025-03-11")

pytestmark = pytest.mark.slow


@pytest.fixture
def lake(path):
    return Lake(path)


@pytest.fixture
def first_files(spark):
    return make_files(
        spark,
        make_claim_file(
            make_claim("A", service_date="2025-01-15"),
            make_claim("B"),
            make_claim(None),
        ),
        "[{",
    )


def with_next_day(files_df, *claims):
    return files_df.union(
        make_files(
            files_df.sparkSession,
            make_claim_file(*claims),
            first_id=10,
            run_date=NEXT_DATE,
        )
    )


def test_daily_load_without_files_fails_before_writing(lake, first_files):
    with pytest.raises(NoFilesError, match=str(NEXT_DATE)):
        daily.run_daily_load(first_files, lake, NEXT_DATE)
    assert data_files(lake.root) == set()


def test_daily_load_recovers_from_interruption_after_each_step(
    spark, lake, first_files
):
    files_df = with_next_day(first_files, make_claim("C"))
    failure_points = [
        (daily, "land_files"),
        (steps, "merge_batch"),
        (backlog, "rebuild_gold"),
        (daily, "finish_run"),
    ]
    for module, step in failure_points:
        with stop_at(module, step, after=True):
            daily.run_daily_load(files_df, lake, RUN_DATE)
    assert collect_rows(daily.run_daily_load(files_df, lake, RUN_DATE)) == [
        (RUN_DATE, 2, 3, 3, 2, 90.0, True, 2, 1, 2)
    ]
    assert collect_columns(read_table(spark, lake.silver), "claim_id") == ["A", "B"]


def test_silver_quality_failure_is_reported_and_leaves_gold_unchanged(
    spark, lake, first_files
):
    files_df = with_next_day(first_files, make_claim("C", diagnosis_code="UNK"))
    daily.run_daily_load(files_df, lake, RUN_DATE)
    gold_files = data_files(lake.gold)
    assert collect_rows(daily.run_daily_load(files_df, lake, NEXT_DATE)) == [
        (NEXT_DATE, 1, 1, 4, 3, 80.0, False, None, None, None)
    ]
    assert data_files(lake.gold) == gold_files
    failed_rules_df = read_report(spark, lake.quality_report(NEXT_DATE)).where(
        "NOT success"
    )
    assert collect_columns(failed_rules_df, "layer", "rule") == list(
        product(["bronze", "silver"], ["diagnosis_format", "row_count"])
    )
    assert collect_columns(read_table(spark, lake.daily_summaries), "run_date") == [
        RUN_DATE,
        NEXT_DATE,
    ]


def test_incremental_load_processes_each_file_once_and_refreshes_catalog_tables(
    spark, lake, first_files
):
    hl7_files_df = make_files(spark, make_hl7_message())

    def run_load(files_df):
        return incremental.run_incremental_load(
            files_df, hl7_files_df, lake, "increments"
        )

    assert run_load(first_files) == 1
    files_df = with_next_day(
        first_files, make_claim("A", service_date="2025-02-15", urgent=True)
    )
    with stop_at(backlog, "refresh_gold"):
        run_load(files_df)
    assert run_load(files_df) == 2
    files_before = data_files(lake.root)
    assert run_load(files_df) is None
    assert data_files(lake.root) == files_before

    silver_df = spark.table("increments.silver_claims")
    assert collect_columns(silver_df, "claim_id", "service_month", "load_run") == [
        ("A", 2, 2),
        ("B", 3, 1),
    ]
    assert collect_columns(spark.table("increments.diagnosis_trends"), "month") == [
        2,
        3,
    ]
    assert collect_columns(compute_gold_totals(spark, lake.gold), "claim_count") == [
        2,
        2,
        2,
    ]
    assert read_table(spark, lake.bronze_claims).count() == 4
    assert collect_columns(
        read_table(spark, ledger_path(lake.bronze_hl7)), "file_id"
    ) == [1]
    added_fields_df = read_table(spark, lake.claim_drift).where("change = 'added'")
    assert collect_columns(added_fields_df, "field_name", "load_run") == [("urgent", 2)]


def test_daily_load_backfills_unmerged_day_including_rejected_rows(
    spark, lake, first_files
):
    files_df = with_next_day(
        first_files, make_claim("C"), make_claim("D", status="VOID")
    )
    with stop_at(daily, "land_files", after=True):
        daily.run_daily_load(files_df, lake, RUN_DATE)
    assert collect_columns(
        daily.run_daily_load(files_df, lake, NEXT_DATE),
        "landed_rows",
        "bronze_rows",
        "silver_rows",
    ) == [(2, 5, 3)]
    assert collect_columns(read_table(spark, lake.rejected_claims), "reasons") == [
        "bad_status",
        "null_id",
    ]


def test_gold_loads_when_silver_exceeds_row_limit_or_is_modified_externally(
    spark, lake, first_files
):
    files_df = with_next_day(first_files, make_claim("C"))
    policy = Policy(100, Limits(min_rows=1, max_rows=2))
    daily.run_daily_load(files_df, lake, RUN_DATE, policy)
    merge_batch(
        make_silver(spark, make_claim("D", service_date="2024-05-05")), lake.silver
    )
    assert collect_columns(
        daily.run_daily_load(files_df, lake, NEXT_DATE, policy),
        "silver_rows",
        "gold_loaded",
    ) == [(4, True)]
    assert collect_columns(compute_gold_totals(spark, lake.gold), "claim_count") == [
        4,
        4,
        4,
    ]


def test_next_passing_run_backfills_blocked_gold_refresh(spark, lake, first_files):
    invalid_claim = make_claim(
        "C", service_date="2024-05-05", diagnosis_code="UNK", copay=" 7.50"
    )
    corrected_files_df = make_files(
        spark,
        make_claim_file(make_claim("C"), make_claim(None)),
        first_id=20,
        run_date=day("2025-03-12"),
    )
    files_df = with_next_day(
        first_files, invalid_claim, make_claim("D", service_date="2024-08-08", copay=2)
    ).union(corrected_files_df)
    policy = Policy(100, Limits(min_rows=1), {"copay": "number"})

    def run_load(end_date):
        columns = (
            "run_no",
            "gold_loaded",
            "rejected_rows",
            "silver_rows",
            "widened_rows",
            "gold_claims",
        )
        return collect_columns(
            incremental.run_catchup(files_df, lake, end_date, policy), *columns
        )

    assert run_load(RUN_DATE) == [(1, True, 1, 2, 0, 2)]
    january_files = data_files(f"{lake.gold}/claims_summary/service_month=2025-01-01")
    assert run_load(NEXT_DATE) == [(2, False, 1, 4, 2, 2)]
    with stop_at(incremental, "finish_run"):
        run_load(None)
    assert run_load(None) == [(3, True, 2, 4, 1, 4)]
    assert january_files and january_files < data_files(lake.gold)
    assert set(
        collect_columns(read_report(spark, lake.quality_report(3)), "layer")
    ) == {"bronze", "silver", "gold"}


def test_silver_quality_failure_blocks_incremental_gold_refresh(spark, lake):
    files_df = make_files(spark, make_claim_file(make_claim(diagnosis_code="UNK")))
    assert (
        incremental.run_incremental_load(files_df, make_files(spark), lake, "blocked")
        == 1
    )
    assert (
        spark.table("blocked.silver_claims").count() == 1
        and data_files(lake.gold) == set()
    )
