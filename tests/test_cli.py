"""End-to-end CLI tests using raw files on disk. All patients and claims are synthetic."""

import json
import os
import shlex
from pathlib import Path

import pytest

from claimflow.cli import main
from claimflow.storage.tables import read_table, table_exists
from tests.builders import LAB_HEADER, make_claim, make_claim_file, make_hl7_message
from tests.compare import assert_matches_sql, collect_columns

pytestmark = pytest.mark.slow

BUNDLED_CLAIM = {
    "resourceType": "Claim",
    "billablePeriod": {"start": "2025-03-01"},
    "total": {"value": 5},
}
ENTRIES = [
    {"resource": BUNDLED_CLAIM | {"id": status, "status": status}}
    for status in ("active", "cancelled")
]

RAW_FILES = {
    "bundles/2025-03-10/P1.json": json.dumps(
        {"resourceType": "Bundle", "entry": ENTRIES}
    ),
    "claims/2025-03-10/claims.json": make_claim_file(
        make_claim("A"),
        make_claim("B", status="DENIED"),
        make_claim("C", status="VOID"),
    ),
    "hl7/2025-03-10/P1.hl7": make_hl7_message(),
    "labs/2025-03-10/results.csv": f"{LAB_HEADER}\nR1,P1,T1,9,mg,2,8,2025-03-01T08:00:00,\n",
    "patients/2025-03-10/patients.json": json.dumps(
        [{"id": "P1", "name": [{"family": "Example"}]}]
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to `tmp_path`, with the raw files written to `@/raw`."""
    for name, text in RAW_FILES.items():
        file = tmp_path / "raw" / name
        file.parent.mkdir(parents=True)
        file.write_text(text)
    return lambda command: main(shlex.split(command.replace("@", str(tmp_path))))


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: read_table(spark, str(tmp_path / name))


def test_claims_pipeline_from_raw_files_to_sql(spark, run, table, tmp_path):
    assert (
        run(
            "ingest --feed claims --format raw --input-path @/raw/claims --output-path @/bronze"
        )
        == 0
    )
    assert (
        run("check --layer bronze --data-path @/bronze --output @/bronze_report") == 0
    )
    assert "status_in_set" in Path(tmp_path, "bronze_report", "report.html").read_text()
    assert (
        run(
            "silver --input @/bronze --output @/silver --mode merge --rejected @/rejected"
        )
        == 0
    )
    assert collect_columns(table("rejected"), "id", "reasons") == [("C", "bad_status")]

    assert run("validate --bronze @/bronze --silver @/silver --output @/report") == 0
    assert (
        run("gold --input @/silver --output @/gold --report @/report --threshold 95")
        == 1
    )
    assert not table_exists(spark, str(tmp_path / "gold"))
    assert run("gold --input @/silver --output @/gold --report @/report") == 0
    assert run("reconcile --silver @/silver --gold @/gold --output @/gold_report") == 0
    assert (
        run(
            "sql --input @/gold --query 'SELECT denial_rate_pct FROM provider_scorecard' --output @/answer"
        )
        == 0
    )
    assert collect_columns(table("answer"), "denial_rate_pct") == [50.0]


def test_clinical_tables_load_from_raw_files(run, table, odd_dir):
    assert run("patients --format raw --input @/raw/patients --output @/register") == 0
    assert run("labs --format raw --input @/raw/labs --output @") == 0
    assert (
        run(
            f"encounters --format raw --input @/raw/hl7 --codes {odd_dir}/diagnosis_codes.parquet --output @"
        )
        == 0
    )
    assert run("mask --format raw --input @/raw/hl7 --output @/masked_messages") == 0
    assert collect_columns(table("register"), "patient_id", "family_name") == [
        ("P1", "Example")
    ]
    assert collect_columns(table("labs"), "result_id", "is_abnormal") == [("R1", True)]
    assert collect_columns(table("visits"), "patient_id", "ward") == [("P1", "ICU")]
    assert "Example" not in table("masked_messages").first().masked_message


def test_active_bundle_claims_are_merged_into_silver(run, table):
    assert run("silver --format raw --input @/raw/claims --output @/silver") == 0
    assert run("bundles --format raw --input @/raw/bundles --output @/silver") == 0
    statuses = collect_columns(table("silver"), "claim_id", "claim_status")
    assert statuses == [("A", "APPROVED"), ("B", "DENIED"), ("active", "PENDING")]


def test_daily_run_fails_on_missing_files_or_low_quality_score(run, table, caplog):
    assert (
        run(
            "daily --format raw --input @/raw/claims --lake @/lake --run-date 2025-03-11"
        )
        == 1
    )
    assert "no files were delivered for 2025-03-11" in caplog.text
    assert (
        run(
            "daily --format raw --input @/raw/claims --lake @/lake --run-date 2025-03-10 --threshold 100"
        )
        == 1
    )
    assert "silver scored 90.0" in caplog.text
    assert collect_columns(table("lake/runs/daily"), "silver_rows", "gold_loaded") == [
        (2, False)
    ]


def test_silver_stream_reads_batch_ingested_bronze_table(run, table):
    assert (
        run("ingest --feed claims --format raw --input @/raw/claims --output @/bronze")
        == 0
    )
    assert (
        run("stream-silver --input @/bronze --output @/silver --checkpoint @/progress")
        == 0
    )
    assert collect_columns(table("silver"), "claim_id") == ["A", "B"]


def test_query_command_writes_named_query_result(run, table, odd_dir):
    assert run(f"query --name duplicate_rate --input {odd_dir} --output @/rates") == 0
    assert_matches_sql(table("rates"), "duplicate_rate", odd_dir)


def test_incremental_run_registers_tables_from_relative_path(spark, run, tmp_path):
    lake = os.path.relpath(tmp_path / "lake")
    assert (
        run(
            f"incremental --format raw --input @/raw/claims --hl7 @/raw/hl7 --lake {lake} --database served"
        )
        == 0
    )
    assert collect_columns(
        spark.table("served.provider_scorecard"), "total_claims"
    ) == [2]
    for as_of, expected_count in {"2027-03-10": 3, "2027-03-11": 0}.items():
        assert (
            run(
                f"purge --table served.bronze --location {lake}/bronze/claims --as-of {as_of}"
            )
            == 0
        )
        assert spark.table("served.bronze").count() == expected_count


def test_streaming_monitors_read_claim_and_message_tables(run, table, odd_dir):
    claims = f"{odd_dir}/raw_claims*"
    messages = f"{odd_dir}/hl7_messages*"
    assert (
        run(
            f"stream-monitor --figures admissions --input {messages} --output @/counts --checkpoint @/first"
        )
        == 0
    )
    assert_matches_sql(
        table("counts").drop("batch_id"), "stream_hl7_admission_counts", odd_dir
    )
    assert (
        run(
            f"stream-matches --bronze {claims} --hl7 {messages} --output @/matches --checkpoint @/second"
        )
        == 0
    )
    assert_matches_sql(
        table("matches").drop("batch_id"), "stream_admission_claim_match", odd_dir
    )


def test_claim_files_in_undated_folder_are_ingested_once(run, table, tmp_path):
    folder = tmp_path / "fhir"
    folder.mkdir()
    files = {
        "claims.json": make_claim_file(make_claim("A")),
        "_claims.json": make_claim_file(make_claim("B")),
        "claims_late.json": "",
    }
    for name, text in (files | {"patients.json": '[{"id": "P1"}]'}).items():
        (folder / name).write_text(text)
    ingest_command = "ingest --feed claims --format raw --input @/fhir --pattern *claims* --output @/bronze"
    assert run(f"{ingest_command} --only-date 2025-03-10") == 0
    os.utime(folder / "claims.json", (0, 0))
    assert run(f"{ingest_command} --only-date 2025-03-11") == 1
    assert run(ingest_command) == 0
    assert collect_columns(table("bronze"), "id") == ["A", "B"]
    outcomes = [
        ("_claims.json", "landed"),
        ("claims.json", "landed"),
        ("claims_late.json", "quarantined"),
    ]
    assert collect_columns(table("bronze_ledger"), "file_name", "outcome") == outcomes


def test_same_day_corrections_are_ordered_by_mtime_not_file_name(run, table, tmp_path):
    for mtime, name in enumerate("zbya", 1):
        file = tmp_path / f"raw/labs/2025-03-10/{name}.csv"
        file.write_text(f"{LAB_HEADER}\nR2,P1,T1,{mtime},mg,2,8,2025-03-01T08:00:00,\n")
        os.utime(file, (mtime, mtime))
    assert run("labs --format raw --input @/raw/labs --output @") == 0
    assert collect_columns(table("labs"), "result_id", "result_value") == [
        ("R1", 9.0),
        ("R2", 4.0),
    ]


def test_silver_load_retains_earlier_rejects_and_skips_purged_partitions(
    run, table, tmp_path
):
    old_file = tmp_path / "raw/claims/2020-01-01/claims.json"
    old_file.parent.mkdir()
    old_file.write_text(
        make_claim_file(
            make_claim("old", urgent=True), make_claim("older", status="VOID")
        )
    )
    for folder in ("2020-01-01", "2025-03-10", "2025-03-10"):
        assert (
            run(
                f"silver --format raw --input @/raw/claims/{folder} --output @/all --new-field urgent"
            )
            == 0
        )
    assert collect_columns(table("all_quarantine"), "id") == ["C", "older"]
    assert collect_columns(table("all"), "claim_id", "urgent") == [
        ("A", None),
        ("B", None),
        ("old", "true"),
    ]

    assert (
        run("ingest --feed claims --format raw --input @/raw/claims --output @/bronze")
        == 0
    )
    assert run("purge --location @/bronze --as-of 2026-01-01") == 0
    assert run("silver --input @/bronze --output @/silver") == 0
    assert collect_columns(table("silver"), "claim_id") == ["A", "B"]


def test_mixed_format_folder_is_ingested_and_crawled(run, table):
    assert run("ingest-fhir --input @/raw --output @/bronze") == 0
    assert table("bronze/bundle_claims").count() == 2
    assert collect_columns(table("bronze/files_quarantine"), "file_name") == [
        "P1.hl7",
        "results.csv",
    ]
    assert run("crawl --format raw --input @/raw --output @/schema") == 0
    assert collect_columns(
        table("schema").where("json_type = 'number'"), "path", "presence"
    ) == [("total.value", 1.0)]


def test_catchup_then_clinical_load_then_patient_erasure(run, table, odd_dir):
    assert (
        run(
            "catchup --format raw --input @/raw/claims --lake @/lake --min-rows 1 --max-rows none"
        )
        == 0
    )
    clinical_args = (
        f"--hl7 @/raw/hl7 --clinical @/raw/labs {odd_dir}/diagnosis_codes.parquet"
    )
    assert (
        run(
            f"incremental --format raw --input @/raw/claims --lake @/lake {clinical_args}"
        )
        == 0
    )
    assert [
        table(f"lake/silver/clinical/{name}").count() for name in ("visits", "labs")
    ] == [1, 1]

    request_args = f"--requests {odd_dir}/erasure_requests.parquet"
    assert (
        run(
            f"erase {request_args} --bronze @/lake/bronze/claims --silver @/lake/silver/claims --gold @/lake/gold"
        )
        == 0
    )
    assert all(
        table(f"lake/{name}").isEmpty()
        for name in ("bronze/claims", "silver/claims", "gold/claims_summary")
    )
    assert run(f"erase-clinical {request_args} --lake @/lake") == 0
    assert all(
        table(f"lake/{name}").isEmpty()
        for name in ("bronze/hl7_segments", "silver/clinical/visits")
    )
    assert run(f"erase-quarantined {request_args} --lake @/lake") == 0
    assert (
        run(
            f"find-files {request_args} --format raw --input @/raw/hl7 --output @/to_clear"
        )
        == 0
    )
    assert collect_columns(
        table("to_clear").where("patient_id = 'P1'"), "file_name", "mentions"
    ) == [("P1.hl7", 2)]
