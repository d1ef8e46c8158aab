"""Erasure jobs for a data directory. Jobs operate on copies in scratch storage and read their results back."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.bronze.landing import (
    BUNDLE_FEED,
    CLAIM_FEED,
    HL7_FEED,
    Feed,
    list_files,
    get_quarantine_table,
)
from claimflow.erasure.files import find_files_mentioning_patients
from claimflow.erasure.layers import erase_patients, compute_layer_stats
from claimflow.erasure.quarantines import erase_quarantined_files
from claimflow.operators.layout import is_clustered, is_small
from claimflow.session import run_concurrently
from claimflow.sources.dataset import FEEDS, read_feed, read_input
from claimflow.sources.files import union_feeds
from claimflow.storage.scratch import materialize, scratch_path
from claimflow.storage.tables import overwrite_table, write_table
from claimflow.views import store_gold, store_silver


def patient_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requesting patients and return each table's monthly statistics before and after the erasure."""
    bronze_path = scratch_path(spark, "bronze")
    raw_claims = read_input(spark, data_dir, "raw_claims")
    clustered = not is_small(raw_claims) and is_clustered(raw_claims, ["ingest_date"])
    steps = [
        lambda: store_silver(spark, data_dir),
        lambda: write_table(raw_claims, bronze_path, ["ingest_date"], clustered),
    ]
    silver_path, _ = run_concurrently(spark, steps)
    paths = (bronze_path, silver_path, store_gold(spark, silver_path))
    stats_before = materialize(
        compute_layer_stats(spark, *paths).select(
            "table_name", "month", F.col("rows").alias("rows_before")
        )
    )
    erase_patients(read_input(spark, data_dir, "erasure_requests"), *paths)
    return (
        stats_before.unionByName(
            compute_layer_stats(spark, *paths), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy("table_name", "month")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows").alias("rows_after"),
            F.when(F.col("table_name") != "bronze", F.sum("billed")).alias(
                "billed_after"
            ),
            F.sum("patients").alias("patients_after"),
        )
    )


def quarantine_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unreadable claim, bundle and HL7 file, flagging whether it was `erased` from quarantine."""
    requests = read_input(spark, data_dir, "erasure_requests")

    def run_feed_erasure(name: str, feed: Feed) -> DataFrame:
        bronze_path = scratch_path(spark, name)
        quarantine = get_quarantine_table(spark, bronze_path)
        list_files(feed.unreadable(read_feed(spark, data_dir, name)), quarantine.path)
        files_before = materialize(quarantine.read().select("file_id", "run_date"))
        erase_quarantined_files(requests, bronze_path)
        flagged = files_before.join(
            quarantine.read().select("file_id", F.lit(True).alias("remains")),
            "file_id",
            "left",
        )
        return flagged.select(
            F.lit(name).alias("feed"),
            "file_id",
            "run_date",
            F.isnull("remains").alias("erased"),
        )

    feeds = {
        "claim_files": CLAIM_FEED,
        "fhir_bundles": BUNDLE_FEED,
        "hl7_messages": HL7_FEED,
    }
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(run_feed_erasure, *feed) for feed in feeds.items()]
        ),
    )


def erasure_file_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the list of source files, including corrupt ones, that contain a requesting patient's ID."""
    files = union_feeds({name: read_feed(spark, data_dir, name) for name in FEEDS})
    return overwrite_table(
        find_files_mentioning_patients(
            read_input(spark, data_dir, "erasure_requests"), files
        ),
        scratch_path(spark, "to_clear"),
    )
