"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "id key _key _salt _spans _signals _source _share _position _place _part count start word data shard_no weight a.b"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu ré sa ti vo zü the an er".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        f"{word}." if index % 11 == 10 else word for index, word in enumerate(words)
    )


def frame(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Create a DataFrame, padding rows that are shorter than the schema with nulls."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows, DOCUMENT_SCHEMA)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_intact(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"extra"}
