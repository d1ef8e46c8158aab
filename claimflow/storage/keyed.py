"""A partitioned Parquet table with one row per key, where merge cost scales with the data that changes.

A merge first resolves which row to keep for each key. A partition is rewritten only if an existing row
changes; an insert-only partition gets a new file, and one whose incoming rows are all superseded is skipped.
In a large table, only rows with conflicting keys are shuffled. The rest are written by the tasks that read them.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.dedup import Columns
from claimflow.operators.layout import fits_broadcast, is_clustered, is_small
from claimflow.operators.upsert import (
    ACTION,
    INSERTED,
    PREVIOUS,
    REMOVED,
    compute_row_changes,
    semi_join_keys,
    anti_join_keys,
)
from claimflow.schemas import diff_schemas
from claimflow.storage.folders import ManagedFolder
from claimflow.storage.partitioned import OnChange, PartitionedTable
from claimflow.storage.scratch import materialized
from claimflow.storage.tables import SCHEMA_FILE, is_complete, overwrite_table

log = logging.getLogger(__name__)

T = TypeVar("T")


class KeyedTable(PartitionedTable):
    """A table with a unique key on the non-null columns `keys`, partitioned by non-null integer columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str],
    ):
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)

    def create(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], T],
        on_change: OnChange | None = None,
        clustered: bool = False,
    ) -> T:
        """Write the initial load to staging, and move its files into the table only if `audit` does not raise."""
        stage = ManagedFolder(self._staging, "first")
        try:
            audit_result = audit(
                overwrite_table(
                    rows, (stage / "rows").path, self.partition_by, clustered
                )
            )
            # Move the schema file last, because it marks the table as complete.
            for name in [*self._partition_folders(stage / "rows"), SCHEMA_FILE]:
                stage.move(f"rows/{name}", self._folder / name)
        finally:
            stage.remove()
        if on_change:
            on_change(self.change_of(self._partitions_in(self._folder), frozenset()))
        return audit_result

    def merge(
        self,
        batch: DataFrame,
        order_by: Columns = (),
        removed: DataFrame | None = None,
        on_change: OnChange | None = None,
    ) -> Counter[str]:
        """Upsert a batch into an existing table using `compute_row_changes`, and return row counts by action.

        `batch` and `removed` are read several times, so they should be materialized. `on_change` receives every
        partition that contains a batch row or an existing row with a matching key, whether or not it changed.
        """
        self.recover()
        target = self._stored_rows(batch)
        incoming_keys = (
            batch.select(self.keys)
            if removed is None
            else batch.select(self.keys).unionByName(removed)
        )
        with materialized(
            semi_join_keys(target.select(self._addresses()), incoming_keys, self.keys)
        ) as matched_keys:
            touched = self.partitions_of(
                matched_keys.select(self.partition_by).union(
                    batch.select(self.partition_by)
                )
            )
            matched = semi_join_keys(
                target.where(self.within(touched)), matched_keys, self.keys
            )
            candidates, inserts = self._parted(batch, matched_keys, removed)
            with materialized(
                compute_row_changes(
                    matched, candidates, self.keys, order_by, removed, self.partition_by
                )
            ) as changes:
                actions = changes.unionByName(
                    inserts.select(F.lit(INSERTED).alias(ACTION)),
                    allowMissingColumns=True,
                )
                action_counts = actions.groupBy(ACTION, PREVIOUS).count().collect()
                replaced = frozenset(
                    tuple(previous) for _, previous, _ in action_counts if previous
                )
                upserts = changes.where(F.col(ACTION) != REMOVED).drop(ACTION, PREVIOUS)
                unchanged = anti_join_keys(
                    target.where(self.within(replaced)), changes, self.keys
                )
                # A small table is shuffled in full, which produces one file per partition.
                if clustered := not (is_small(target) and is_small(batch)):
                    upserts = self.gathered(upserts)
                    inserts = (
                        inserts
                        if is_clustered(inserts, self.partition_by)
                        else self.gathered(inserts)
                    )
                added = unchanged.unionByName(
                    upserts.where(~self.within(replaced)), allowMissingColumns=True
                )
                added = added.unionByName(inserts, allowMissingColumns=True)
                self.rewrite(
                    replaced,
                    upserts.where(self.within(replaced)),
                    added,
                    touched,
                    on_change,
                    clustered,
                )
        return sum(
            (Counter({action: count}) for action, _, count in action_counts), Counter()
        )

    def _addresses(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.partition_by]))

    def _parted(
        self, batch: DataFrame, matched_keys: DataFrame, removed: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch into rows to rank against existing ones and plain inserts. A small batch is ranked in full."""
        if fits_broadcast(batch):
            return batch, batch.limit(0)
        conflicting_keys = (
            matched_keys
            if removed is None
            else matched_keys.select(self.keys).unionByName(removed)
        )
        return semi_join_keys(batch, conflicting_keys, self.keys), anti_join_keys(
            batch, conflicting_keys, self.keys
        )

    def _stored_rows(self, batch: DataFrame) -> DataFrame:
        """Read the table. Raise if `batch` changes a column's type, which would make files unreadable."""
        target = self.read()
        for change in diff_schemas(target.schema, batch.schema):
            if change.change == "type_changed":
                raise TypeError(
                    f"{change.column} is stored as {change.expected_type}, not as {change.found_type}"
                )
            log.info(
                "column %s is %s in the batch for %s",
                change.column,
                change.change,
                self.path,
            )
        if is_complete(self.spark, self.path):
            return target
        # An interrupted initial load leaves rows but no saved schema, so take the column order from the batch.
        return batch.limit(0).unionByName(target, allowMissingColumns=True)
