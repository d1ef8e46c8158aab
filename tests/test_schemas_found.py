"""Tests for schema inference on source JSON. The documents are synthetic and include intentional edge cases."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from claimflow.quality.feeds import detect_claim_field_drift
from claimflow.quality.fhir_schema import infer_schema
from claimflow.quality.queries import fhir_schema_crawl
from claimflow.sources.dataset import input_path
from tests.builders import make_files
from tests.compare import assert_same_rows, collect_columns

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def walk_json_values(value, path):
    yield path, JSON_TYPES.get(type(value), "null")
    if isinstance(value, dict):
        for key, child in value.items():
            yield from walk_json_values(child, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for child in value:
            yield from walk_json_values(child, f"{path}[]")


def extract_resources(body):
    try:
        bundle = json.loads(body)
        entries = bundle["entry"] if bundle["resourceType"] == "Bundle" else []
    except (TypeError, ValueError, KeyError):
        return []
    return [
        entry["resource"]
        for entry in entries
        if entry and isinstance(entry.get("resource"), dict)
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_schema_crawl_matches_reference_traversal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    resource_counts = Counter()
    occurrences_by_field = {}
    for file in pq.read_table(input_path(data_dir, "fhir_bundles")).to_pylist():
        for resource in extract_resources(file["body"]):
            resource_counts[resource_type := resource.get("resourceType")] += 1
            for field, count in Counter(walk_json_values(resource, None)).items():
                occurrences_by_field.setdefault((resource_type, *field), []).append(
                    (file["run_date"], count)
                )
    expected = [
        (
            *key,
            sum(count for _, count in occurrences),
            len(occurrences),
            len(occurrences) / resource_counts[key[0]],
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for key, occurrences in occurrences_by_field.items()
        if key[1] is not None
    ]
    assert_same_rows(fhir_schema_crawl(spark, data_dir), expected)


def test_infer_schema_handles_deep_nesting_and_ambiguous_fields(spark):
    resource = r"""{"resourceType": 5, "a": 1, "a": "{}", "\u0062": [1e999, "1", null, [], true], "b[]": 2, "deep": """
    resource += '{"x": ' * 20 + "{}" + "}" * 21
    entries = f'[{{"resource": "{{}}"}}, {{"resource": {resource}}}]'
    files_df = make_files(spark, f'{{"resourceType": "Bundle", "entry": {entries}}}')
    expected = Counter(
        field for field in walk_json_values(json.loads(resource), None) if field[0]
    )
    actual = collect_columns(
        infer_schema(files_df),
        "resource_type",
        "path",
        "json_type",
        "value_count",
        "resource_count",
    )
    assert actual == sorted(
        (None, *field, count, 1) for field, count in expected.items()
    )


def test_drift_counts_object_with_duplicate_keys_once(spark):
    files_df = make_files(
        spark,
        '[{"id": "A", "site": {"x": 1, "x": 2}, "new": 1, "new": "[]"}, {"id": 1e999}]',
    )
    assert collect_columns(
        detect_claim_field_drift(files_df, {"id": "string"}),
        "field_name",
        "change",
        "found_type",
        "claim_count",
    ) == [
        ("id", "type_changed", "number", 1),
        ("new", "added", "string", 1),
        ("site", "added", "object", 1),
    ]
