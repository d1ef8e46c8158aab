"""Read tables written by other tools, in any format the session supports, such as ORC, JSON Lines or Delta."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.schemas import BRONZE_CLAIMS, CLAIM_FIELDS, diff_schemas, text_struct
from claimflow.storage.tables import read_table

log = logging.getLogger(__name__)


def read_any(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table using its own schema. CSV requires a header, and its columns are read as strings."""
    if table_format == "parquet":
        return read_table(spark, path)
    return spark.read.format(table_format).options(header=True, escape='"').load(path)


def read_bronze(
    spark: SparkSession,
    path: str,
    table_format: str = "parquet",
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Read a claims table with any schema and conform it to the bronze schema, adding `extra_fields` as strings."""
    if table_format == "json":
        df = spark.read.schema(
            text_struct(*CLAIM_FIELDS, "ingest_date", *extra_fields)
        ).json(path)
    else:
        df = read_any(spark, path, table_format)
    lineage_fields = [field for field in df.schema if field.name == "file_id"]
    return conform_to_schema(
        df, StructType([*BRONZE_CLAIMS, *text_struct(*extra_fields), *lineage_fields])
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`, ignoring case. Fill missing columns with null and log differences."""
    df = df.toDF(*(name.lower() for name in df.columns))
    for change in diff_schemas(schema, df.schema):
        log.info("%s", change)
    columns = (
        F.col(name.lower()) if name.lower() in df.columns else F.lit(None)
        for name in schema.names
    )
    return df.select(
        *(
            column.try_cast(field.dataType).alias(field.name)
            for column, field in zip(columns, schema, strict=True)
        )
    )
