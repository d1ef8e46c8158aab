"""Tests for table storage and scratch space."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.schemas import SchemaChange, diff_schemas
from claimflow.session import default_settings
from claimflow.storage import tables
from claimflow.storage.folders import Location
from claimflow.storage.scratch import materialize, materialized
from claimflow.storage.tables import (
    SCHEMA_FILE,
    append_new_rows,
    append_rows,
    read_partitions,
    read_table,
    replace_partitions,
    overwrite_table,
    write_table,
)
from tests.builders import data_files, frame
from tests.compare import collect_rows
from tests.faults import stop_at

SCHEMA = "part int, value string"


def test_full_write_replaces_data_and_schema(spark, configure, path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    write_table(frame(spark, SCHEMA, [(1, "a")]), path, ["part"])
    write_table(frame(spark, "part int, amount double", [(2, 0.5)]), path, ["part"])
    assert collect_rows(read_table(spark, path)) == [(2, 0.5)]


def test_write_refuses_to_overwrite_parent_folder_of_tables(spark, tmp_path, path):
    write_table(frame(spark, SCHEMA, [(1, "a")]), path)
    with pytest.raises(FileExistsError, match="not part of a table"):
        write_table(frame(spark, SCHEMA, []), str(tmp_path))
    assert collect_rows(read_table(spark, path)) == [(1, "a")]


def test_empty_partitioned_table_preserves_schema(spark, path):
    write_table(frame(spark, SCHEMA, []), path, ["part"])
    assert read_table(spark, path).dtypes == [("part", "int"), ("value", "string")]


def test_replace_partitions_preserves_other_partitions(spark, path):
    write_table(frame(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), path, ["part"])
    replace_partitions(
        frame(spark, SCHEMA, [(1, "new")]), path, ["part"], emptied=[(3,)]
    )
    assert collect_rows(read_table(spark, path)) == [(1, "new"), (2, "b")]


def test_read_partitions_returns_only_requested_partitions(spark, path):
    write_table(frame(spark, SCHEMA, [(1, "a"), (2, "b"), (12, "c")]), path, ["part"])
    assert collect_rows(read_partitions(spark, path, "part", [1, 7])) == [("a", 1)]
    assert read_partitions(spark, path, "part", [7]) is None


def test_append_to_plain_parquet_preserves_existing_columns(spark, path):
    frame(spark, SCHEMA, [(1, "a")]).write.parquet(path)
    append_rows(frame(spark, "part int, amount double", [(2, 0.5)]), path)
    assert collect_rows(read_table(spark, path)) == [(1, "a", None), (2, None, 0.5)]


def test_truncated_schema_file_falls_back_to_parquet_schema(spark, path):
    overwrite_table(frame(spark, SCHEMA, [(1, "a")]), path)
    Location(spark, f"{path}/{SCHEMA_FILE}").write_text('{"fields": [')
    assert collect_rows(read_table(spark, path)) == [(1, "a")]


def test_append_does_not_commit_orphaned_files_from_aborted_append(spark, path):
    frame(spark, SCHEMA, [(9, "abandoned")]).write.parquet(
        f"{path}/_temporary/0/task_1_0001_m_000000"
    )
    append_rows(frame(spark, SCHEMA, [(1, "a")]), path)
    assert collect_rows(read_table(spark, path)) == [(1, "a")]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = frame(spark, SCHEMA, [(1, "a")])
    assert all(
        file.startswith(Path(checkpoint_dir).as_uri())
        for file in materialize(df).inputFiles()
    )
    files_before = data_files(checkpoint_dir)
    with materialized(df) as materialized_df:
        assert collect_rows(materialized_df) == [(1, "a")]
        assert data_files(checkpoint_dir) > files_before
    assert data_files(checkpoint_dir) == files_before


def test_default_settings_do_not_override_session_config(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.claimflow.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("spark.claimflow.example") == "on"
    assert spark.conf.get("spark.claimflow.example", None) is None


def test_diff_schemas_matches_columns_by_name():
    assert diff_schemas(
        StructType.fromDDL("a int, b int, c int"),
        StructType.fromDDL("d date, b string, a int"),
    ) == [
        SchemaChange("b", "type_changed", "int", "string"),
        SchemaChange("c", "missing", "int", None),
        SchemaChange("d", "added", None, "date"),
    ]


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, {"spark.claimflow.example": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.claimflow.example") == "on"
    assert spark.conf.get("spark.claimflow.example", None) is None


def test_failed_overwrite_leaves_old_or_new_table_readable(spark, path):
    write_table(frame(spark, SCHEMA, [(1, "old")]), path, ["part"])
    new_df = frame(spark, SCHEMA, [(2, "new")])
    with pytest.raises(Exception, match="lost halfway"):
        write_table(
            new_df.repartition(2).withColumn(
                "value", F.raise_error("lost halfway").cast("string")
            ),
            path,
        )
    assert collect_rows(read_table(spark, path)) == [(1, "old")]

    with stop_at(
        tables,
        "_write",
        when=lambda _, target_path, *_args, **_kwargs: target_path == path,
        after=True,
    ):
        write_table(new_df, path)
    # Spark clears the target folder before writing. Simulate a failure between those two steps.
    for file in data_files(path):
        file.unlink()
    assert collect_rows(read_table(spark, path)) == [(2, "new")]


def test_append_new_rows_is_idempotent_and_preserves_duplicates_within_batch(
    spark, path
):
    for rows in (
        [(1, "a")],
        [(1, "a"), (1, "a"), (2, None)],
        [(1, "a"), (1, "a"), (2, None)],
    ):
        append_new_rows(frame(spark, SCHEMA, rows), path, "part")
    assert collect_rows(read_table(spark, path)) == [(1, "a"), (1, "a"), (2, None)]
