"""Tests for reading raw folders with many small files, compressed files and JSON edge cases."""

import gzip

from claimflow.bronze.fhir_export import read_export_outcomes, ingest_export
from claimflow.sources.raw_folder import read_raw_files
from claimflow.storage.tables import read_table
from tests.compare import collect_columns
from tests.traffic import traffic


def test_small_files_are_combined_into_fewer_tasks(spark, tmp_path):
    files = {f"{i}.json": "{}" * (i % 50) for i in range(3200)}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with traffic(spark) as metrics:
        assert collect_columns(
            read_raw_files(spark, str(tmp_path)), "file_name", "body"
        ) == sorted(files.items())
    assert 0 < metrics["tasks"] < 100


def test_gzip_files_are_decompressed(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"[1]"))
    (tmp_path / "b.json").write_text("[2]")
    assert collect_columns(
        read_raw_files(spark, str(tmp_path)), "file_name", "body"
    ) == [("a.json.gz", "[1]"), ("b.json", "[2]")]


def test_json_strings_are_distinguished_from_other_types(spark, tmp_path, path):
    resource_types = ["1.50", "true", '"true"', '"1.50"', "[]", '"[]"', '"sample"']
    parsable_bodies = [
        f'{{"resourceType":{resource_type}}}' for resource_type in resource_types
    ]
    string_entry_bundle = r'{"resourceType":"Bundle","entry":[" \n{\"resource\":{}}"]}'
    (tmp_path / "raw").mkdir()
    for i, body in enumerate(
        [*parsable_bodies, string_entry_bundle, '["{}"]', r'["\u007b}"]']
    ):
        (tmp_path / f"raw/{i}.json").write_text(body)
    ingest_export(spark, str(tmp_path / "raw"), path)
    types_by_body = {
        row.body: row.resource_type
        for row in read_table(spark, f"{path}/other_resources").collect()
    }
    assert types_by_body == dict(
        zip(
            parsable_bodies,
            [None, None, "true", "1.50", None, "[]", "sample"],
            strict=True,
        )
    )
    quarantined_df = read_export_outcomes(spark, path).where("outcome = 'quarantined'")
    assert {row.file_name for row in quarantined_df.collect()} == {"8.json", "9.json"}
