"""Tests for exactly-once bronze ingestion and retention. The truncated file is intentionally malformed."""

import json

import pytest

from claimflow.bronze import landing
from claimflow.bronze.fhir_export import read_export_outcomes, ingest_export
from claimflow.bronze.landing import (
    BUNDLE_FEED,
    CLAIM_FEED,
    HL7_FEED,
    read_claim_file_outcomes,
    land_files,
    ledger_path,
)
from claimflow.bronze.retention import expire_days, get_retention_cutoff, purge_expired
from claimflow.bronze.sizes import count_bronze_rows
from claimflow.storage import tables
from claimflow.storage.catalog import register_table, scratch_database
from claimflow.storage.tables import (
    quarantine_path,
    read_partitions,
    read_table,
    write_table,
)
from tests.builders import (
    RUN_DATE,
    make_bronze,
    make_claim,
    make_claim_file,
    data_files,
    day,
    make_files,
    make_hl7_message,
)
from tests.compare import collect_columns, collect_rows
from tests.faults import stop_at

BODIES = (
    make_claim_file(
        make_claim("A"), make_claim("A"), make_claim("B", billed_amount="N/A")
    ),
    '[{"id": "cut',
    "[]",
)
EXPECTED_OUTCOMES = [(1, "landed", 3, 2), (2, "quarantined", 0, 0), (3, "landed", 0, 0)]


def collect_outcomes(spark, path):
    return collect_columns(
        read_claim_file_outcomes(spark, path),
        "file_id",
        "outcome",
        "bronze_rows",
        "distinct_ids",
    )


def test_claims_land_as_strings_partitioned_by_ingest_date(spark, path):
    land_files(make_files(spark, *BODIES), CLAIM_FEED, path)
    assert collect_outcomes(spark, path) == EXPECTED_OUTCOMES
    assert collect_columns(read_table(spark, path), "billed_amount") == [
        "100.00",
        "100.00",
        "N/A",
    ]
    assert {file.parent.name for file in data_files(path)} == {
        f"ingest_date={RUN_DATE}"
    }
    assert collect_columns(
        read_table(spark, quarantine_path(path)), "file_id", "body"
    ) == [(2, BODIES[1])]


@pytest.mark.parametrize(
    ("feed", "body"),
    [
        (CLAIM_FEED, BODIES[0]),
        (HL7_FEED, make_hl7_message()),
        (
            BUNDLE_FEED,
            '{"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Claim"}}]}',
        ),
    ],
    ids=["claims", "hl7", "bundles"],
)
def test_rerun_lands_only_new_files(spark, tmp_path, path, feed, body):
    land_files(make_files(spark, body, None), feed, path)
    files_before = data_files(tmp_path)
    row_count = read_table(spark, path).count()
    land_files(make_files(spark, body, None), feed, path)
    assert data_files(tmp_path) == files_before

    land_files(make_files(spark, body, None, body), feed, path)
    assert (
        collect_columns(read_table(spark, path), "file_id")
        == [1] * row_count + [3] * row_count
    )
    assert collect_columns(read_table(spark, quarantine_path(path)), "file_id") == [2]


@pytest.mark.parametrize("table_path", [str, quarantine_path, ledger_path])
def test_rerun_completes_interrupted_ingestion(spark, path, table_path):
    files = make_files(spark, *BODIES)
    with stop_at(
        landing, "append_rows", when=lambda _, target, *__: target == table_path(path)
    ):
        land_files(files, CLAIM_FEED, path)
    land_files(files, CLAIM_FEED, path)
    assert collect_outcomes(spark, path) == EXPECTED_OUTCOMES
    assert collect_columns(read_table(spark, quarantine_path(path)), "file_id") == [2]


def test_ingestion_appends_to_table_without_lineage(spark, path):
    write_table(make_bronze(spark, make_claim("old")), path, ["ingest_date"])
    land_files(make_files(spark, make_claim_file(make_claim("new"))), CLAIM_FEED, path)
    assert collect_columns(read_table(spark, path), "id", "file_id") == [
        ("new", 1),
        ("old", None),
    ]


def test_first_ingestion_into_table_without_lineage_recovers_from_interruption(
    spark, path
):
    write_table(make_bronze(spark, make_claim("old")), path, ["ingest_date"])
    files = make_files(spark, make_claim_file(make_claim("new")))
    with stop_at(
        tables, "_write", when=lambda _, target, *__, **___: target == path, after=True
    ):
        land_files(files, CLAIM_FEED, path)
    land_files(files, CLAIM_FEED, path)
    assert collect_columns(read_table(spark, path), "id") == ["new", "old"]


@pytest.mark.parametrize(
    ("as_of", "months", "first"),
    [
        ("2026-01-01", 24, "2024-01-01"),
        ("2024-02-29", 24, "2022-02-28"),
        ("2025-03-31", 1, "2025-02-28"),
    ],
)
def test_retention_cutoff(as_of, months, first):
    assert get_retention_cutoff(day(as_of), months) == day(first)


def test_purge_drops_expired_partitions_once_without_deleting_files(spark, path):
    bronze_df = make_bronze(
        spark,
        make_claim("old", ingest_date=day("2023-12-31")),
        make_claim("kept", ingest_date=day("2024-01-01")),
    )
    write_table(bronze_df, path, ["ingest_date"])
    files_before = data_files(path)
    with scratch_database(spark) as database:
        table = f"{database}.bronze"
        register_table(spark, table, path, ["ingest_date"])
        assert purge_expired(spark, table, day("2026-01-01")) == [day("2023-12-31")]
        assert purge_expired(spark, table, day("2026-01-01")) == []
        assert collect_columns(spark.table(table), "id") == ["kept"]
        register_table(spark, table, path, ["ingest_date"])
        assert collect_columns(spark.table(table), "id") == ["kept"]
    assert expire_days(spark, path, day("2025-01-01")) == []
    assert (
        collect_columns(read_table(spark, path), "id") == ["kept"]
        and count_bronze_rows(spark, path) == 1
    )
    assert read_partitions(spark, path, "ingest_date", [day("2023-12-31")]).isEmpty()
    assert data_files(path) == files_before


def test_managed_tables_are_neither_purged_nor_replaced(spark, path):
    bronze_df = make_bronze(spark, make_claim(ingest_date=day("2020-01-01")))
    with scratch_database(spark) as database:
        table = f"{database}.bronze"
        bronze_df.write.partitionBy("ingest_date").saveAsTable(table)
        with pytest.raises(ValueError, match="not an external table"):
            purge_expired(spark, table, day("2026-01-01"))
        with pytest.raises(ValueError, match="not an external table"):
            register_table(spark, table, path)
        assert spark.table(table).count() == 1


def test_export_is_routed_by_content_and_every_file_has_an_outcome(
    spark, tmp_path, path
):
    patient = {
        "resourceType": "Patient",
        "id": "P1",
        "note": 's "quoted"',
        "weight": 70.25,
    }
    resources = [
        {"resourceType": "Claim"},
        patient,
        {},
        {"resourceType": "Bundle", "entry": [{"resource": patient}]},
        "{}",
    ]
    files = {
        "patients.json": '[{"id": 1.10}, {"resourceType": null}, {"resourceType": "claim"}]',
        "_claims.json": json.dumps(patient),
        "bundle.json": json.dumps(
            [
                {
                    "resourceType": "Bundle",
                    "entry": [7, *({"resource": resource} for resource in resources)],
                }
            ]
        ),
        "none.json": "[]",
        "empty.json": "",
        "mixed.json": '[{}, "{}"]',
    }
    (tmp_path / "export").mkdir()
    for name, text in files.items():
        (tmp_path / "export" / name).write_text(text)
    with stop_at(landing, "list_files"):
        ingest_export(spark, str(tmp_path / "export"), path, RUN_DATE)
    for run_date in (day("2025-04-01"), day("2025-05-01")):
        ingest_export(spark, str(tmp_path / "export"), path, run_date)

    assert collect_rows(read_export_outcomes(spark, path).drop("file_id")) == [
        ("_claims.json", "landed", 0, 0, 1, 0),
        ("bundle.json", "landed", 0, 1, 1, 2),
        ("empty.json", "quarantined", 0, 0, 0, 0),
        ("mixed.json", "quarantined", 0, 0, 0, 0),
        ("none.json", "landed", 0, 0, 0, 0),
        ("patients.json", "landed", 2, 0, 0, 1),
    ]
    assert collect_columns(read_table(spark, f"{path}/claims"), "id") == [None, "1.10"]
    assert [
        json.loads(body)
        for body in collect_columns(read_table(spark, f"{path}/patients"), "body")
    ] == [patient] * 2
