"""Ingest raw files from a landing directory without dropping or duplicating any.

A file is identified by its relative path and content digest. When it is first seen, its ID and run date are
recorded in a receipts table. Neither changes if its modification time is updated or it is read for another date.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.parsing import exact_date, utc_date
from claimflow.operators.lookup import join_lookup
from claimflow.operators.numbering import with_row_numbers
from claimflow.schemas import DELIVERED_FILES
from claimflow.session import default_settings
from claimflow.storage.folders import Location
from claimflow.storage.scratch import materialize, release, scratch_folder, scratch_path
from claimflow.storage.tables import append_rows, read_table, table_exists

_FILE_KEY_COLUMNS = ["path", "digest"]
_DATED_PATH_PATTERN = r"(?s).*[/=](\d{4}-\d\d-\d\d/.*)"
_UNHIDING_PREFIX = "x"
_COMPRESSED_EXTENSIONS = [
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "lzo",
    "lzo_deflate",
    "snappy",
    "zst",
    "zstd",
]
# Spark's default 4 MB file open cost would create a task and an output file for every few small input files.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.sources.ignoreDataLocality": "true",
}


def receipts_path(table_path: str) -> str:
    """Return the path of the receipts table that tracks a table's source files."""
    return f"{table_path.rstrip('/')}_receipts"


def read_raw_files(
    spark: SparkSession,
    path: str,
    run_date: dt.date | None = None,
    receipts: str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Return one row per file under `path` whose name matches the glob `pattern`, including empty and hidden files.

    If a subdirectory exists for `run_date`, only that one is read. A new file's run date is the last
    `yyyy-MM-dd` directory in its path, falling back to `run_date`, then its modification date. New files get IDs
    above all existing ones, ordered by run date, arrival time and path, so a correction supersedes its original.

    Incremental loads must reuse the same `receipts` table across runs.
    """
    folder = Location(spark, path)
    if run_date and (folder / str(run_date)).exists():
        folder = folder / str(run_date)
    files = _snapshot_files(folder, pattern)

    receipts = receipts or scratch_path(spark, "receipts")
    new_files_df, max_file_id = files.drop("body"), 0
    if table_exists(spark, receipts):
        receipts_df = read_table(spark, receipts)
        new_files_df = new_files_df.join(receipts_df, _FILE_KEY_COLUMNS, "left_anti")
        max_file_id = receipts_df.agg(F.max("file_id")).first()[0] or 0
    if not max_file_id or not new_files_df.isEmpty():
        # Spark reports no modification time for empty files, so fall back to the current time.
        file_run_date = F.coalesce(
            "folder_date",
            F.lit(run_date),
            utc_date(F.coalesce("arrived_at", F.current_timestamp())),
        )
        first_seen_df = new_files_df.groupBy(_FILE_KEY_COLUMNS).agg(
            F.min(file_run_date).alias("run_date"),
            F.min("arrived_at").alias("arrived_at"),
        )
        numbered_df = with_row_numbers(
            first_seen_df,
            [F.col(name) for name in ("run_date", "arrived_at", *_FILE_KEY_COLUMNS)],
            "file_id",
        )
        append_rows(
            numbered_df.withColumn("file_id", F.col("file_id") + max_file_id + 1),
            receipts,
        )
    return join_lookup(files, read_table(spark, receipts), _FILE_KEY_COLUMNS).select(
        DELIVERED_FILES.names
    )


def _snapshot_files(folder: Location, pattern: str) -> DataFrame:
    """Materialize a snapshot of the files, so each is opened once and cannot change between steps of a load.

    Spark ignores names that start with `_` or `.`, so those files are read from renamed copies.
    """
    staging_folder = scratch_folder(folder.spark, "hidden")
    for hidden_path in _hidden_files(folder):
        (folder / hidden_path).copy_to(
            staging_folder
            / "/".join(_UNHIDING_PREFIX + part for part in hidden_path.split("/"))
        )
    original_path = F.regexp_replace("path", f"(^|/){_UNHIDING_PREFIX}", "$1")
    dated_path = F.regexp_extract(
        F.concat(F.lit(f"{folder.bare_path()}/"), "path"), _DATED_PATH_PATTERN, 1
    )
    with default_settings(folder.spark, _SMALL_FILE_SETTINGS):
        contents_df = _read_text_files(folder, pattern)
        if staging_folder.names():
            contents_df = contents_df.unionByName(
                _read_text_files(staging_folder, _UNHIDING_PREFIX + pattern).withColumn(
                    "path", original_path
                )
            )
    staging_folder.remove()
    return contents_df.select(
        # Keep paths stable whether the date directory or its parent is read.
        F.when(F.length(dated_path) > F.length("path"), dated_path)
        .otherwise(F.col("path"))
        .alias("path"),
        "digest",
        F.substring_index("path", "/", -1).alias("file_name"),
        exact_date(F.substring(dated_path, 1, 10)).alias("folder_date"),
        "arrived_at",
        "body",
    )


def _read_text_files(folder: Location, pattern: str) -> DataFrame:
    """Materialize non-hidden files with their relative `path`. Spark skips empty files, so add them from the listing.

    Spark's binary reader has far less per-file overhead than its text reader, but only the latter decompresses files.
    """
    spark = folder.spark
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    source_df = reader.format("binaryFile").load(folder.path)
    body = F.col("content").cast("string")
    listing_df = materialize(
        _list_input_files(source_df).select(
            _relative_path(folder, F.col("value")).alias("path")
        )
    )
    if not listing_df.where(
        F.lower(F.substring_index("path", ".", -1)).isin(_COMPRESSED_EXTENSIONS)
    ).isEmpty():
        source_df = reader.text(folder.path, wholetext=True)
        body = F.col("value")

    def materialize_with_digest(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("digest", F.sha2("body", 256)))

    path = _relative_path(folder, F.col("_metadata.file_path"))
    arrived_at = F.col("_metadata.file_modification_time")
    contents_df = materialize_with_digest(
        source_df.select(
            path.alias("path"), arrived_at.alias("arrived_at"), body.alias("body")
        )
    )
    empty_files_df = materialize_with_digest(
        listing_df.join(contents_df, "path", "left_anti").withColumn("body", F.lit(""))
    )
    release(listing_df)
    return contents_df.unionByName(empty_files_df, allowMissingColumns=True)


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of `df` as a `value` column, keeping them in the JVM and out of the query plan."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_rdd = spark._jsc.parallelize(
        spark._jvm.scala.jdk.CollectionConverters.SeqHasAsJava(uris).asJava()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd.rdd(), spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark)


def _relative_path(folder: Location, uri: Column) -> Column:
    """Convert a file URI to a path relative to `folder`, or an absolute path if `folder` is a glob or the file itself."""
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, "^[^/]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
    )
    root = f"{folder.bare_path()}/"
    return F.when(
        path.startswith(root), F.substr(path, F.lit(len(root) + 1))
    ).otherwise(path)


def _hidden_files(folder: Location) -> set[str]:
    """Return the relative paths of hidden files and files in hidden directories, without fetching other names."""
    hidden_paths = set()
    for depth in count():
        if depth and not (folder / ("*/" * depth + "*")).has_matches():
            return {
                path.removeprefix(f"{folder.bare_path()}/") for path in hidden_paths
            }
        hidden_paths.update((folder / ("*/" * depth + "[_.]*")).matching_files())
