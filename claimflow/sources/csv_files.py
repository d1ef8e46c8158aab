"""Parse CSV files with a header. Records never span lines, so an unbalanced quote invalidates only its own line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions.parsing import is_full_match
from claimflow.sources.files import repartition_files

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_EMPTY_FIELD_PATTERN = r'(?:"")?(?:,|\z)'


def parse_csv_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse well-formed lines into `file_id`, `line_no` and the columns of `schema`. Empty fields become null.

    A well-formed line has exactly as many fields as the schema, each either fully quoted or free of quotes,
    and a non-empty first field (the record key).
    """
    line = F.col("line")
    valid_df = _data_lines(files).where(_is_well_formed(line, schema))
    fields = F.when(line.contains('"'), _split_quoted(line)).otherwise(
        F.split(line, ",")
    )
    columns = (
        F.nullif(F.get("fields", index), F.lit(""))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(schema)
    )
    return valid_df.withColumn("fields", fields).select("file_id", "line_no", *columns)


def malformed_csv_lines(files: DataFrame, schema: StructType) -> DataFrame:
    """Return the malformed lines skipped by `parse_csv_records`, as `file_id`, `line_no` and `line`."""
    return _data_lines(files).where(~_is_well_formed(F.col("line"), schema))


def _data_lines(files: DataFrame) -> DataFrame:
    text = F.replace("body", F.lit("\r\n"), F.lit("\n"))
    lines_df = repartition_files(files).select(
        "file_id", F.posexplode(F.split(text, "\n")).alias("index", "line")
    )
    return lines_df.where((F.col("index") > 0) & (F.col("line") != "")).select(
        "file_id", (F.col("index") + 1).alias("line_no"), "line"
    )


def _is_well_formed(line: Column, schema: StructType) -> Column:
    return is_full_match(
        line,
        f"(?!{_EMPTY_FIELD_PATTERN}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}",
    )


def _split_quoted(line: Column) -> Column:
    """Split a well-formed line into unquoted fields. Newline is a safe temporary delimiter, as no line contains one."""
    unquoted = F.regexp_replace(
        line, r'\G(?:"((?:[^"]++|"")*+)"|([^",]*+))(?:,|\z)', "$1$2\n"
    )
    return F.split(F.replace(unquoted, F.lit('""'), F.lit('"')), "\n")
