"""Erase patients from the bronze, silver, gold and rejected claims tables."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.bronze.sizes import invalidate_row_counts
from claimflow.erasure.requests import normalize_patient_id, get_requesting_patients
from claimflow.functions.measures import month_start, sum_or_zero
from claimflow.gold.publish import (
    CLAIMS_SUMMARY,
    DIAGNOSIS_TRENDS,
    PROVIDER_SCORECARD,
    refresh_gold,
)
from claimflow.operators.layout import fits_broadcast, is_small
from claimflow.operators.lookup import join_lookup
from claimflow.operators.sieve import split_by_bloom_filter
from claimflow.operators.upsert import semi_join_keys, anti_join_keys
from claimflow.silver.claims import SILVER_COLUMNS, new_field_columns, silver_claims
from claimflow.silver.load import REJECTS_PARTITION, silver_table
from claimflow.storage.partitioned import PartitionedTable
from claimflow.storage.scratch import materialized
from claimflow.storage.tables import (
    quarantine_path,
    read_table_including_expired,
    read_table,
)

log = logging.getLogger(__name__)


def erase_patients(
    requests: DataFrame,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    rejected_path: str | None = None,
) -> None:
    """Delete the requesting patients' rows by rewriting the affected partitions, including expired ones.

    Bronze rows with no patient ID are also deleted if they share a claim ID with an erased row. Each affected
    claim is rebuilt from its remaining versions, and gold is refreshed for the affected months. The rejected
    claims table, stored next to silver by default, follows the same deletion rules as bronze.

    Bronze is rewritten last because it identifies the affected claims. An interrupted erasure can therefore be
    completed by rerunning it, and the operation is idempotent. Feeds may keep sending a patient's claims, so
    run this after each load with all requests received so far.
    """
    spark = requests.sparkSession
    bronze = PartitionedTable(spark, bronze_path, ["ingest_date"])
    silver = silver_table(spark, silver_path)
    rejects = PartitionedTable(
        spark, rejected_path or quarantine_path(silver_path), [REJECTS_PARTITION]
    )
    for table in (bronze, silver, rejects):
        table.recover()
    with ExitStack() as stack:

        def materialize_scoped(rows: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(rows))

        requesters = materialize_scoped(
            get_requesting_patients(requests).select(
                "person", F.lit(True).alias("has_asked")
            )
        )
        versions = read_table_including_expired(spark, bronze_path)
        claims = silver.read()
        # Silver keeps data beyond bronze's retention period, so it may contain claims that bronze does not.
        silver_ids = (
            _join_erasure_requests(claims, requesters)
            .where("has_asked")
            .select("claim_id")
        )
        bronze_ids = (
            _join_erasure_requests(versions, requesters).where("has_asked").select("id")
        )
        ids = materialize_scoped(bronze_ids.union(silver_ids).dropna().distinct())
        candidates, unaffected = _split_erasure_candidates(versions, requesters, ids)
        flagged = _flag_erased_versions(candidates, requesters, ids)
        affected = materialize_scoped(flagged.where("is_erased OR is_concerned"))

        rebuilt = materialize_scoped(
            _rebuild_silver_claims(
                affected.where("NOT is_erased").select(versions.columns), claims
            )
        )
        removed_ids = anti_join_keys(ids.toDF("claim_id"), rebuilt, silver.keys)
        existing = semi_join_keys(claims, rebuilt, silver.keys)
        changed = materialize_scoped(rebuilt.exceptAll(existing))
        silver.merge(
            changed,
            removed=removed_ids,
            on_change=lambda change: refresh_gold(change, gold_path),
        )

        if rejects.exists():
            rejected_claims = rejects.read()
            flagged_rejects = _flag_erased_versions(rejected_claims, requesters, ids)
            months = rejects.partitions_of(flagged_rejects.where("is_erased"))
            rejects.rewrite(
                months,
                flagged_rejects.where(
                    rejects.within(months) & ~F.col("is_erased")
                ).select(rejected_claims.columns),
            )

        bronze_partitions = bronze.partitions_of(affected.where("is_erased"))
        invalidate_row_counts(
            spark, bronze_path, (ingest_date for (ingest_date,) in bronze_partitions)
        )
        retained = flagged.where("NOT is_erased").select(versions.columns)
        if unaffected is not None:
            retained = unaffected.union(bronze.gathered(retained))
        bronze.rewrite(
            bronze_partitions,
            retained.where(bronze.within(bronze_partitions)),
            clustered=not is_small(versions),
        )
    warn_about_orphaned_folders(bronze, silver, rejects)


def warn_about_orphaned_folders(*tables: PartitionedTable) -> None:
    for table in tables:
        for folder in table.leftovers():
            log.warning(
                "%s is left from a stopped write and may hold erased rows: delete it",
                folder,
            )


def compute_layer_stats(
    spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str
) -> DataFrame:
    """Return `rows`, `billed` and `patients` totals per table and `month`, for auditing an erasure."""

    def aggregate_by_month(
        name: str, rows: DataFrame, month: Column, billed: Column, patient_count: Column
    ) -> DataFrame:
        metrics = (
            F.count("*").alias("rows"),
            billed.alias("billed"),
            patient_count.alias("patients"),
        )
        return rows.groupBy(F.lit(name).alias("table_name"), month.alias("month")).agg(
            *metrics
        )

    bronze = read_table(spark, bronze_path)
    silver = read_table(spark, silver_path)
    patient_count = F.count_distinct("patient_id")
    table_stats = [
        aggregate_by_month(
            "bronze",
            bronze,
            month_start("ingest_date"),
            F.lit(None).cast("double"),
            patient_count,
        ),
        aggregate_by_month(
            "silver",
            silver,
            month_start("service_date"),
            F.sum("billed_amount"),
            patient_count,
        ),
    ]
    month_columns = {
        CLAIMS_SUMMARY: F.col("service_month"),
        PROVIDER_SCORECARD: F.lit(None).cast("date"),
        DIAGNOSIS_TRENDS: F.make_date("year", "month", F.lit(1)),
    }
    for table, month in month_columns.items():
        sums = (sum_or_zero(table.billed_column), sum_or_zero(table.patients_column))
        table_stats.append(
            aggregate_by_month(table.name, table.read(spark, gold_path), month, *sums)
        )
    return reduce(DataFrame.unionByName, table_stats)


def _join_erasure_requests(rows: DataFrame, requesters: DataFrame) -> DataFrame:
    return join_lookup(
        rows.withColumn("person", normalize_patient_id()), requesters, "person", "left"
    )


def _split_erasure_candidates(
    versions: DataFrame, requesters: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split versions into (candidates, unaffected) with a Bloom filter, unless broadcasting can avoid the shuffle."""
    if fits_broadcast(requesters) and fits_broadcast(ids):
        return versions, None
    null_id = versions.sparkSession.range(1).select(F.lit(None))
    return split_by_bloom_filter(versions, ids.union(null_id), ["id"])


def _flag_erased_versions(
    versions: DataFrame, requesters: DataFrame, ids: DataFrame
) -> DataFrame:
    """Flag the claim versions to delete (`is_erased`) and those that belong to an affected claim (`is_concerned`)."""
    flagged = join_lookup(
        _join_erasure_requests(versions, requesters),
        ids.withColumn("is_concerned", F.lit(True)),
        "id",
        "left",
    )
    is_affected_without_patient = (
        F.col("is_concerned") & F.col("person").isNull() & (F.col("id") != "")
    )
    return flagged.withColumn(
        "is_erased", (F.col("has_asked") | is_affected_without_patient).eqNullSafe(True)
    )


def _rebuild_silver_claims(versions: DataFrame, silver: DataFrame) -> DataFrame:
    """Rebuild claims from bronze rows with the full silver schema, including columns added by schema evolution."""
    evolved_types = {
        name: dtype
        for name, dtype in silver.dtypes
        if name not in SILVER_COLUMNS and name in versions.columns
    }
    added_columns = new_field_columns(
        {
            name: "number" if dtype == "double" else "text"
            for name, dtype in evolved_types.items()
        }
    )
    return silver.limit(0).unionByName(
        silver_claims(versions, added=added_columns), allowMissingColumns=True
    )
