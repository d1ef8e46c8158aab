"""Parse claim JSON files containing either an array of claim objects or a single object."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import (
    restore_number_literals,
    parse_objects,
    protect_number_literals,
)
from claimflow.schemas import CLAIM_FIELDS, text_struct
from claimflow.sources.files import repartition_files


def is_claim_file(body: Column) -> Column:
    """Return whether the file body parses as claim JSON. An empty array is valid."""
    return parse_objects(body, text_struct("id")).isNotNull()


def parse_claim_files(files: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Return one bronze row per claim, with file lineage and every field as its raw string.

    Fields outside `CLAIM_FIELDS` and `extra_fields` are ignored.
    """
    fields = [*CLAIM_FIELDS, *extra_fields]
    claims = F.explode(
        parse_objects(protect_number_literals(F.col("body")), text_struct(*fields))
    )
    return (
        repartition_files(files)
        .select(
            "file_id",
            "file_name",
            F.col("run_date").alias("ingest_date"),
            claims.alias("claim"),
        )
        .select("file_id", "file_name", "ingest_date", *map(_raw_field_text, fields))
    )


@cache
def _raw_field_text(field: str) -> Column:
    return restore_number_literals(F.col("claim")[field]).alias(
        field.lower() if field in CLAIM_FIELDS else field
    )
