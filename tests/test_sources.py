"""Tests for parsing source files. The data is synthetic, and some of it is intentionally malformed."""

import json
import os

import pytest
from pyspark.sql import functions as F

from claimflow.schemas import text_struct
from claimflow.silver.claims import silver_claims
from claimflow.sources.bundles import bundle_claim_items, bundle_claims, is_bundle
from claimflow.sources.claim_json import is_claim_file, parse_claim_files
from claimflow.sources.csv_files import malformed_csv_lines, parse_csv_records
from claimflow.sources.files import NoFilesError, files_for_run_date
from claimflow.sources.foreign import read_bronze
from claimflow.sources.hl7_messages import mask_messages, message_segments
from claimflow.sources.patient_json import parse_patient_files
from claimflow.sources.raw_folder import read_raw_files
from tests.builders import RUN_DATE, day, make_files, frame, make_hl7_message
from tests.compare import collect_columns, collect_rows


def test_claim_files_are_arrays_or_single_objects(spark):
    files_df = make_files(
        spark, '[\n {"id": "A"},\n {"id": "A"}\n]', ' {"id": "B"} ', "[]"
    )
    assert collect_columns(parse_claim_files(files_df), "file_id", "id") == [
        (1, "A"),
        (1, "A"),
        (2, "B"),
    ]
    assert collect_columns(files_df.where(is_claim_file(F.col("body"))), "file_id") == [
        1,
        2,
        3,
    ]


def test_malformed_claim_files_produce_no_rows(spark):
    malformed_bodies = [
        None,
        "",
        "text",
        '[{"id": "A"}, {"id": "B',
        '[{"id": "A"}] x',
        '{"id": "A"}, {"id": "B"}',
        "[{}, 1]",
    ]
    malformed_bodies += [
        '[{"id":"A"}],"x":1',
        '[{"id":"B"}],"complete":true} junk',
        "[{}],[{}]] junk",
        "{}],[{}",
        "[{}]]",
    ]
    malformed_bodies += [
        '{"id": 01}',
        '{"id": 1.}',
        '{"id": -}',
        "{1: 2}",
        "[null]",
        '[""]',
        '["{}"]',
        "[{},]",
    ]
    files_df = make_files(spark, *malformed_bodies)
    assert parse_claim_files(files_df).isEmpty()
    assert files_df.where(is_claim_file(F.col("body"))).isEmpty()


def test_claim_fields_are_parsed_as_strings(spark):
    payload = {
        "id": 7,
        "status": " é\n",
        "provider_npi": ["N1"],
        "billed_amount": "N/A",
        "Patient_ID": "P1",
        "new": True,
    }
    claims_df = parse_claim_files(
        make_files(spark, json.dumps(payload)), extra_fields=["new"]
    )
    columns = ("id", "status", "provider_npi", "billed_amount", "patient_id", "new")
    assert collect_columns(claims_df, *columns) == [
        ("7", " é\n", '["N1"]', "N/A", None, "true")
    ]


@pytest.fixture
def bundle(spark):
    def make_codeable_concept(code):
        return {
            "coding": [{"code": code, "display": f"About {code}"}, {"code": "second"}]
        }

    detailed_claim = {
        "resourceType": "Claim",
        "id": "A",
        "patient": {"reference": "urn:2"},
        "billablePeriod": {"start": "2025-03-01T23:30:00-04:00"},
        "insurance": [
            {"focal": is_focal, "coverage": {"display": str(is_focal)}}
            for is_focal in (False, True)
        ],
        "diagnosis": [
            {
                "sequence": sequence,
                "diagnosisCodeableConcept": make_codeable_concept(f"D{sequence}"),
            }
            for sequence in (2, 1)
        ],
        "item": [
            {
                "productOrService": make_codeable_concept("X1"),
                "net": {"value": 5},
                "diagnosisSequence": [2, 1],
            },
            {"diagnosisSequence": [9]},
        ],
    }
    entries = [
        {"resource": detailed_claim},
        {
            "fullUrl": "urn:2",
            "resource": {"resourceType": "Organization", "id": "N1", "name": "Clinic"},
        },
        {"fullUrl": "urn:2", "resource": {"resourceType": "Patient", "id": "P1"}},
        {
            "resource": {
                "resourceType": "Claim",
                "id": "B",
                "patient": {"reference": "Patient/P2"},
            }
        },
        {
            "resource": {
                "resourceType": "Claim",
                "id": "C",
                "patient": {"reference": "urn:9"},
            }
        },
    ]
    return make_files(
        spark,
        json.dumps({"resourceType": "Bundle", "entry": entries}),
        json.dumps({"entry": entries}),
    )


def test_bundle_references_resolve_within_the_bundle(bundle):
    columns = (
        "entry_no",
        "patient_id",
        "service_date",
        "insurance_plan",
        "diagnosis_code",
        "item_count",
    )
    assert collect_columns(bundle_claims(bundle), *columns) == [
        (1, "P1", day("2025-03-01"), "True", "D1", 2),
        (4, "P2", None, None, None, 0),
        (5, None, None, None, None, 0),
    ]


def test_claim_items_resolve_diagnoses_by_sequence(bundle):
    assert collect_rows(bundle_claim_items(bundle)) == [
        (1, 1, 1, "A", "X1", "About X1", 5.0, "D2"),
        (1, 1, 2, "A", None, None, None, None),
    ]


def test_conflicting_field_types_in_other_resources_do_not_affect_claims(spark):
    benefit = {
        "resourceType": "ExplanationOfBenefit",
        "total": [{"amount": {"value": 1}}],
        "patient": "P1",
        "item": {},
    }
    claims = [
        {"resourceType": "Claim", "id": claim_id, "total": {"value": 2}}
        for claim_id in "AB"
    ]
    entries = [{"resource": resource} for resource in (claims[0], benefit, claims[1])]
    files_df = make_files(
        spark, json.dumps({"resourceType": "Bundle", "entry": entries})
    )
    assert collect_columns(
        bundle_claims(files_df), "entry_no", "claim_id", "billed_amount"
    ) == [(1, "A", 2.0), (3, "B", 2.0)]


def test_csv_lines_are_parsed_or_reported_as_malformed(spark):
    lines = [
        "key,note",
        "a,plain",
        "",
        'b,"x, ""y"""',
        "c,",
        '"d",""',
        "e",
        "f,1,2",
        ",no key",
        'g,stray"',
        'h,"open',
    ]
    files_df = make_files(spark, "\r\n".join(lines), None)
    schema = text_struct("key", "note")
    records = collect_columns(parse_csv_records(files_df, schema), "key", "note")
    assert records == [("a", "plain"), ("b", 'x, "y"'), ("c", None), ("d", None)]
    assert collect_columns(malformed_csv_lines(files_df, schema), "line_no") == [
        7,
        8,
        9,
        10,
        11,
    ]


def test_long_quoted_fields_are_not_truncated(spark):
    note = 'word, "quoted" ' * 20_000
    files_df = make_files(spark, 'key,note\na,"' + note.replace('"', '""') + '"')
    assert collect_columns(
        parse_csv_records(files_df, text_struct("key", "note")), "note"
    ) == [note]


def test_unknown_hl7_segments_are_preserved(spark):
    segments_df = message_segments(
        make_files(spark, "MSH|^|A\r\rZZZ|1||", " MSH|", None)
    )
    assert collect_columns(
        segments_df, "segment_no", "segment_type", "fields", "field_count"
    ) == [
        (1, "MSH", ["|", "^", "A"], 3),
        (2, "ZZZ", ["1", "", ""], 3),
    ]


def test_masking_replaces_only_existing_phi_fields_and_is_idempotent(spark):
    masked_rows = collect_rows(
        mask_messages(
            make_files(
                spark,
                make_hl7_message().replace("\n", "\r"),
                "MSH|\nPID|1||P1||",
                "PID|1",
            )
        )
    )
    redacted_message = (
        make_hl7_message()
        .replace("Example^Ada", "REDACTED")
        .replace("19800102", "REDACTED")
    )
    assert masked_rows == [
        (1, redacted_message.replace("Sampletown^^West^^ZZ", "REDACTED"), 3),
        (2, "MSH|\nPID|1||P1||REDACTED", 1),
    ]
    assert (
        collect_rows(
            mask_messages(make_files(spark, *(text for _, text, _ in masked_rows)))
        )
        == masked_rows
    )


def test_patient_parsing_preserves_nested_fields(spark):
    payload = {
        "resourceType": "Patient",
        "id": "P1",
        "birthDate": "1980-01-02",
        "name": [{"given": ["Ada"]}],
    }
    resources_df = parse_patient_files(
        make_files(spark, json.dumps([payload]), "not JSON")
    )
    assert collect_columns(resources_df, "id", "birthdate", "name.given") == [
        (None, None, None),
        ("P1", "1980-01-02", [["Ada"]]),
    ]


def deliver(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)


def test_raw_files_get_folder_date_and_stable_id(spark, tmp_path, path):
    raw_dir = tmp_path / "raw"
    deliver(
        raw_dir,
        {
            name: f"MSH|\n{name}"
            for name in ("2025-03-01/b.hl7", "2025-03-02/a.hl7", "undated/a.hl7")
        },
    )
    file_rows = collect_rows(read_raw_files(spark, str(raw_dir), RUN_DATE, path))
    assert [row[1:] for row in file_rows] == [
        ("b.hl7", day("2025-03-01"), "MSH|\n2025-03-01/b.hl7"),
        ("a.hl7", day("2025-03-02"), "MSH|\n2025-03-02/a.hl7"),
        ("a.hl7", RUN_DATE, "MSH|\nundated/a.hl7"),
    ]
    assert collect_rows(
        read_raw_files(spark, str(raw_dir / "2025-03-02"), receipts=path)
    ) == [file_rows[1]]
    os.utime(raw_dir / "undated/a.hl7", (0, 0))
    assert (
        collect_rows(read_raw_files(spark, str(raw_dir), day("2025-04-01"), path))
        == file_rows
    )


def test_raw_reader_includes_empty_hidden_and_special_character_files(spark, tmp_path):
    files = {
        "e.json": "",
        "_a.json": "1",
        ".b.json": "",
        "_in/c.json": "2",
        "in/_d.json": "3",
        "é +%20[x].json": "4",
    }
    deliver(tmp_path, files | {"other.txt": "", "_other.txt": "5"})
    actual = collect_columns(
        read_raw_files(spark, str(tmp_path), pattern="*.json"), "file_name", "body"
    )
    assert actual == sorted(
        (name.rpartition("/")[2], text) for name, text in files.items()
    )


def test_json_numbers_keep_original_formatting(spark):
    body = '{"id": 1.10, "billed_amount": 12345678.90, "status": 1e999, "patient_id": {"id": [-0, "5\\" 6", 2.50]}}'
    rows = collect_columns(
        parse_claim_files(make_files(spark, body)),
        "id",
        "billed_amount",
        "status",
        "patient_id",
    )
    assert rows == [("1.10", "12345678.90", "1e999", '{"id":[-0,"5\\" 6",2.50]}')]


def test_malformed_array_element_does_not_invalidate_bundle(spark):
    claim = {
        "resourceType": "Claim",
        "id": "A",
        "item": [1, {"net": {"value": 5}}],
        "insurance": [[], {"focal": True}],
    }
    body = json.dumps(
        {"resourceType": "Bundle", "entry": ["junk", {"resource": claim}]}
    )
    files_df = make_files(
        spark, body, f'{body},"x":1', f"{body},{{}}] junk", f"[{body}]"
    )
    assert collect_columns(
        bundle_claims(files_df), "file_id", "entry_no", "claim_id", "item_count"
    ) == [(1, 2, "A", 2)]
    assert collect_columns(bundle_claim_items(files_df), "item_no", "net_amount") == [
        (1, None),
        (2, 5.0),
    ]
    assert collect_columns(files_df.where(is_bundle(F.col("body"))), "file_id") == [1]


def test_no_files_error_includes_run_date(spark):
    with pytest.raises(NoFilesError, match="2025-03-11"):
        files_for_run_date(make_files(spark, "[]"), day("2025-03-11"))


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json", "csv"])
def test_typed_tables_with_different_schema_are_read_as_bronze(
    spark, path, table_format
):
    schema = "id string, resourceType string, status string, service_date date, billed_amount double, urgent boolean"
    source_df = frame(spark, schema, [("A", "Claim", "DENIED", RUN_DATE, 1e7, True)])
    source_df.write.option("header", True).format(table_format).save(path)
    silver_df = silver_claims(read_bronze(spark, path, table_format))
    assert collect_columns(
        silver_df, "claim_id", "service_date", "billed_amount", "provider_npi"
    ) == [("A", RUN_DATE, 1e7, None)]
