"""Tests for erasing patients from each layer and finding files that mention them. All patient data is synthetic."""

import pytest

from claimflow.bronze.landing import HL7_FEED, land_files
from claimflow.bronze.retention import expire_days
from claimflow.clinical.incremental import TABLES, ClinicalTables
from claimflow.erasure import layers
from claimflow.erasure.clinical import erase_clinical_rows, erase_messages
from claimflow.erasure.files import find_files_mentioning_patients
from claimflow.erasure.quarantines import (
    erase_clinical_quarantines,
    erase_quarantined_files,
)
from claimflow.erasure.queries import erasure_file_search, quarantine_erasure
from claimflow.gold.publish import GOLD_TABLES, rebuild_gold
from claimflow.schemas import DIAGNOSIS_CODES, ERASURE_REQUESTS
from claimflow.silver.load import quarantine_rejects, load_silver
from claimflow.sources.files import union_feeds
from claimflow.sources.hl7_messages import message_segments
from claimflow.storage import partitioned
from claimflow.storage.tables import quarantine_path, read_table, write_table
from tests.builders import (
    LAB_HEADER,
    RUN_DATE,
    make_bronze,
    make_claim,
    data_files,
    day,
    make_files,
    frame,
    make_hl7_message,
    make_silver,
)
from tests.compare import assert_same_rows, collect_columns
from tests.faults import stop_at


@pytest.mark.slow
def test_resumed_erasure_matches_rebuild_from_remaining_rows(spark, tmp_path):
    erased_claims = [
        make_claim(
            "A",
            patient_id=" p9",
            service_date="2025-01-15",
            ingest_date=day("2020-01-01"),
        ),
        make_claim("A", patient_id=None, _ingested_at="2020-01-01"),
        make_claim("B", patient_id="P9"),
        make_claim("D", patient_id="p9", status="VOID"),
        make_claim("D", patient_id=None, status="VOID"),
    ]
    retained_claims = [
        make_claim("B", _ingested_at="2020-01-01"),
        *[make_claim("C", service_date="2024-05-05", patient_id=" ")] * 2,
    ]
    retained_claims += [make_claim("E", patient_id=None, status="VOID")] * 2
    bronze_path, silver_path, gold_path = paths = [
        str(tmp_path / name) for name in ("bronze", "silver", "gold")
    ]
    write_table(
        make_bronze(spark, *erased_claims, *retained_claims),
        bronze_path,
        ["ingest_date"],
    )
    load_silver(read_table(spark, bronze_path), silver_path)
    quarantine_rejects(read_table(spark, bronze_path), quarantine_path(silver_path))
    rebuild_gold(read_table(spark, silver_path), gold_path)
    expire_days(spark, bronze_path, day("2026-01-01"))
    unaffected_files = data_files(
        f"{gold_path}/claims_summary/service_month=2024-05-01"
    )

    requests = frame(
        spark,
        ERASURE_REQUESTS,
        [(1, "P9 ", RUN_DATE), (2, "", RUN_DATE), (3, None, RUN_DATE)],
    )
    with stop_at(layers, "refresh_gold"):
        layers.erase_patients(requests, *paths)
    with stop_at(
        partitioned,
        "replace_partitions",
        when=lambda _, target, *__, **___: target == bronze_path,
    ):
        layers.erase_patients(requests, *paths)
    layers.erase_patients(requests, *paths)
    assert_same_rows(
        read_table(spark, bronze_path), make_bronze(spark, *retained_claims)
    )
    assert_same_rows(
        read_table(spark, silver_path), make_silver(spark, *retained_claims)
    )
    assert collect_columns(read_table(spark, quarantine_path(silver_path)), "id") == [
        "E",
        "E",
    ]
    for table in GOLD_TABLES:
        assert_same_rows(
            table.read(spark, gold_path),
            table.build(make_silver(spark, *retained_claims)),
        )
    assert unaffected_files < data_files(gold_path)
    all_rows_df = spark.read.schema("patient_id string").parquet(
        *map(str, data_files(tmp_path))
    )
    assert all_rows_df.where("upper(patient_id) LIKE '%P9'").isEmpty()

    files_before = data_files(tmp_path)
    layers.erase_patients(requests, *paths)
    assert data_files(tmp_path) == files_before


@pytest.mark.slow
def test_erased_messages_and_clinical_rows_are_not_restored_by_rerun(spark, tmp_path):
    segments_path = str(tmp_path / "segments")
    tables = ClinicalTables(spark, str(tmp_path / "clinical"))
    bodies = (
        make_hl7_message(patient="p9"),
        make_hl7_message(patient="P9", time="20240101080000"),
        make_hl7_message(),
        make_hl7_message("A08", patient=""),
    )
    messages = make_files(spark, *bodies)
    lab_lines = [
        f"R-{patient_id},{patient_id},GLU,5,mmol/L,4,6,2025-03-01T08:00:00,"
        for patient_id in ("P1", "P9")
    ]

    def run_load():
        land_files(messages, HL7_FEED, segments_path)
        tables.load(
            messages,
            make_files(spark, "\n".join([LAB_HEADER, *lab_lines])),
            frame(spark, DIAGNOSIS_CODES, []),
        )

    run_load()
    requests = frame(spark, ERASURE_REQUESTS, [(1, "P9 ", RUN_DATE), (2, "", RUN_DATE)])
    with stop_at(partitioned, "replace_partitions"):
        erase_messages(requests, segments_path)
    erase_messages(requests, segments_path)
    erase_clinical_rows(requests, tables.path)
    run_load()
    assert_same_rows(
        read_table(spark, segments_path),
        message_segments(messages.where("file_id > 2")),
    )
    assert {
        name: collect_columns(tables.read(name), "patient_id") for name in TABLES
    } == {name: ["P1"] for name in TABLES}
    assert collect_columns(tables.read("deliveries"), "file_id") == [3, 4]


@pytest.mark.slow
def test_quarantined_files_and_lines_mentioning_patient_are_permanently_erased(
    spark, tmp_path
):
    segments_path = str(tmp_path / "segments")
    tables = ClinicalTables(spark, str(tmp_path / "clinical"))
    messages = make_files(spark, "PID|1||p9|cut off", "PID|1||P91|cut off", None)
    labs = make_files(
        spark, "\n".join([LAB_HEADER, "R1,P9,GLU", "R2,P1,GLU", "R1,P9,GLU"])
    )

    def run_load():
        land_files(messages, HL7_FEED, segments_path)
        tables.load(messages, labs, frame(spark, DIAGNOSIS_CODES, []))

    run_load()
    requests = frame(spark, ERASURE_REQUESTS, [(1, "P9 ", RUN_DATE), (2, "", RUN_DATE)])
    with stop_at(partitioned, "replace_partitions"):
        erase_quarantined_files(requests, segments_path)
    erase_quarantined_files(requests, segments_path)
    erase_clinical_quarantines(requests, tables.path)
    run_load()
    assert_same_rows(
        read_table(spark, quarantine_path(segments_path)).drop("run_month"),
        messages.where("file_id > 1"),
    )
    assert collect_columns(tables.quarantine("hl7").read(), "file_id") == [2, 3]
    assert collect_columns(tables.quarantine("lab").read(), "line") == ["R2,P1,GLU"]


@pytest.mark.slow
def test_quarantine_erasure_matches_file_search_results(spark, sample_dir):
    files = quarantine_erasure(spark, sample_dir)
    matched_files = set(
        collect_columns(erasure_file_search(spark, sample_dir), "feed", "file_id")
    )
    outcomes = collect_columns(files, "feed", "file_id", "erased")
    assert outcomes and all(
        erased == ((feed, file_id) in matched_files)
        for feed, file_id, erased in outcomes
    )


def test_erasure_skips_missing_tables(spark, tmp_path, path):
    requests = frame(spark, ERASURE_REQUESTS, [(1, "P9", RUN_DATE)])
    erase_messages(requests, path)
    erase_clinical_rows(requests, path)
    erase_quarantined_files(requests, path)
    erase_clinical_quarantines(requests, path)
    assert not any(tmp_path.iterdir())


def test_file_search_matches_whole_ids_case_insensitively(spark):
    request_rows = [
        (1, "p1", RUN_DATE),
        (2, "P1", day("2025-03-09")),
        (3, "A.A", RUN_DATE),
        (4, "file-2", RUN_DATE),
    ]
    files = union_feeds(
        {"feed": make_files(spark, 'P1|p1_"P12" XP1 {"P1', None, "a.a.a aba")}
    )
    matches = find_files_mentioning_patients(
        frame(spark, ERASURE_REQUESTS, request_rows), files
    )
    assert collect_columns(
        matches, "patient_id", "file_id", "mentions", "in_file_name", "after_request"
    ) == [
        ("A.A", 3, 2, False, False),
        ("FILE-2", 2, 0, True, False),
        ("P1", 1, 3, False, True),
    ]
