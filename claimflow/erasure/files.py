"""Find source files that still mention a patient who requested erasure. Files are neither parsed nor modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.erasure.requests import get_requesting_patients
from claimflow.operators.lookup import join_lookup
from claimflow.sources.files import repartition_files
from claimflow.storage.scratch import materialize

_FILE_KEY = ["feed", "file_id"]
_ID_CHARACTER = "[A-Z0-9]"


def find_files_mentioning_patients(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per requesting patient and file, from any `feed`, whose body or name mentions their ID.

    A mention is a case-insensitive match with no adjacent letter or digit. The ID's first alphanumeric token is
    therefore a whole token in the file, so a join on tokens narrows the search to a few candidate files per ID.
    """
    first_token = F.regexp_substr("person", F.lit(f"{_ID_CHARACTER}+"))
    requesters = materialize(
        get_requesting_patients(requests).withColumn(
            "clue", F.coalesce(first_token, F.left("person", F.lit(1)))
        )
    )
    min_length, max_length, has_tokenless_id = requesters.agg(
        F.min(F.length(first_token)),
        F.max(F.length(first_token)),
        F.bool_or(first_token.isNull()),
    ).first()
    token_pattern = f"(?<!{_ID_CHARACTER}){_ID_CHARACTER}{{{min_length or 1},{max_length or 1}}}+(?!{_ID_CHARACTER})"
    if has_tokenless_id:
        token_pattern += "|[^A-Z0-9]"

    uppercase_columns = {
        name: F.upper(F.coalesce(name, F.lit(""))) for name in ("body", "file_name")
    }
    normalized_files = repartition_files(files).withColumns(uppercase_columns)
    tokens = F.array_union(
        *(
            F.regexp_extract_all(column, F.lit(token_pattern), 0)
            for column in ("body", "file_name")
        )
    )
    requesters_by_token = materialize(
        requesters.groupBy("clue").agg(
            F.collect_list(F.struct("person", "first_asked")).alias("people")
        )
    )
    candidate_files = materialize(
        join_lookup(
            normalized_files.select(*_FILE_KEY, F.explode_outer(tokens).alias("clue")),
            requesters_by_token,
            "clue",
        )
        .groupBy(_FILE_KEY)
        .agg(F.flatten(F.collect_list("people")).alias("people"))
    )

    def count_mentions(column: str) -> Column:
        escaped_id = F.regexp_replace("person", "[^A-Z0-9]", r"\\$0")
        mention_pattern = F.concat(
            F.lit(f"(?<!{_ID_CHARACTER})(?="),
            escaped_id,
            F.lit(f"(?!{_ID_CHARACTER}))"),
        )
        return F.regexp_count(column, mention_pattern)

    candidate_pairs = join_lookup(normalized_files, candidate_files, _FILE_KEY).select(
        *normalized_files.columns, F.inline("people")
    )
    return candidate_pairs.select(
        F.col("person").alias("patient_id"),
        *_FILE_KEY,
        "run_date",
        count_mentions("body").cast("long").alias("mentions"),
        (count_mentions("file_name") > 0).alias("in_file_name"),
        (F.col("run_date") > F.col("first_asked"))
        .eqNullSafe(True)
        .alias("after_request"),
    ).where("mentions > 0 OR in_file_name")
