"""Upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.dedup import Columns, window_by_keys
from claimflow.operators.layout import fits_broadcast
from claimflow.operators.sieve import split_by_bloom_filter

ACTION = "_action"
PREVIOUS = "_previous"
INSERTED = "inserted"
UPDATED = "updated"
REMOVED = "removed"


def compute_row_changes(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Columns = (),
    deletes: DataFrame | None = None,
    preimage_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows changed by upserting `batch` into `stored` and deleting the keys in `deletes`.

    Each input must be unique on `keys`. Without `order_by`, a batch row always replaces the stored row.
    With it, the batch row must sort strictly first. Rows identical to the stored row are omitted, and
    columns missing on one side are filled with null. `_action` is the change type, and `_previous` contains
    the stored row's `preimage_cols` (`keys` by default), or null if there was no stored row.
    """
    origin = F.col("_origin")
    candidates = stored.withColumn("_origin", F.lit("stored"))
    for name, df in {"batch": batch, REMOVED: deletes}.items():
        if df is not None:
            candidates = candidates.unionByName(
                df.withColumn("_origin", F.lit(name)), allowMissingColumns=True
            )
    columns = [name for name in candidates.columns if name != "_origin"]

    window = window_by_keys(keys).orderBy(
        origin != REMOVED, *order_by, origin == ("batch" if order_by else "stored")
    )
    stored_row = F.when(origin == "stored", F.struct(*columns))
    replaced_row = F.coalesce(
        *(
            F.lead(stored_row, offset).over(window)
            for offset in ((1,) if deletes is None else (1, 2))
        )
    )
    deduplicated = candidates.withColumns(
        {"_place": F.row_number().over(window), "_beaten": replaced_row}
    ).where("_place = 1")

    was_stored = F.col("_beaten").isNotNull()
    action = (
        F.when(origin == REMOVED, F.when(was_stored, REMOVED))
        .when(
            (origin == "stored") | F.col("_beaten").eqNullSafe(F.struct(*columns)), None
        )
        .otherwise(F.when(was_stored, UPDATED).otherwise(INSERTED))
    )
    preimage = F.when(
        was_stored,
        F.struct(
            *(F.col("_beaten")[name].alias(name) for name in preimage_cols or keys)
        ),
    )
    return deduplicated.select(
        *columns, action.alias(ACTION), preimage.alias(PREVIOUS)
    ).dropna(subset=ACTION)


def semi_join_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in `batch`."""
    return _join_batch_keys(stored, batch, list(keys), "left_semi")


def anti_join_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is not in `batch`."""
    return _join_batch_keys(stored, batch, list(keys), "left_anti")


def _join_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Semi or anti join `stored` to the keys of `batch`.

    A small batch's keys are broadcast. For a large batch with matching key types, a Bloom filter limits
    the shuffle to rows that may match.
    """
    batch_keys = batch.select(keys)
    if fits_broadcast(batch):
        return stored.join(F.broadcast(batch_keys), keys, how).select(stored.columns)
    if batch_keys.dtypes != stored.select(keys).dtypes:
        return stored.join(batch_keys, keys, how).select(stored.columns)
    candidates, unmatched = split_by_bloom_filter(stored, batch_keys, keys)
    joined = candidates.join(batch_keys, keys, how).select(stored.columns)
    return joined if how == "left_semi" else unmatched.union(joined)
