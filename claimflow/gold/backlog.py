"""Track the silver months changed since the last gold load, so a blocked load can catch up later."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from claimflow.gold.publish import GOLD_TABLES, GoldTable, rebuild_gold, refresh_gold
from claimflow.storage.folders import Location
from claimflow.storage.partitioned import (
    Change,
    Partition,
    PartitionedTable,
    net_partition_changes,
)


class RefreshBacklog:
    """Pending months, tracked in a state file beside the gold tables. A missing or corrupt file marks all as stale.

    A writer that maintains a single table (`only`) uses its own state file beside that table.
    """

    def __init__(
        self, spark: SparkSession, gold_path: str, only: GoldTable | None = None
    ):
        self._gold_path = gold_path.rstrip("/")
        self._tables = [only] if only else GOLD_TABLES
        self._note = Location(
            spark, f"{only.path(gold_path) if only else self._gold_path}_backlog.json"
        )

    def add(self, change: Change) -> None:
        if (pending := self._read()) is not None:
            self._write(
                *net_partition_changes(
                    [pending, {"filled": change.filled, "emptied": change.emptied}]
                )
            )

    def clear(self) -> None:
        """Mark gold as up to date."""
        self._write(frozenset(), frozenset())

    def work_off(self, silver: PartitionedTable) -> None:
        """Refresh the pending gold months, falling back to a full rebuild if they are unknown."""
        if (pending := self._read()) is None:
            rebuild_gold(silver.read(), self._gold_path, self._tables)
        elif any(pending.values()):
            refresh_gold(silver.change_of(**pending), self._gold_path, self._tables)
        self.clear()

    def _read(self) -> dict[str, frozenset[Partition]] | None:
        state = self._note.read_json()
        return state and {
            change_type: frozenset(map(tuple, months))
            for change_type, months in state.items()
        }

    def _write(
        self, filled: frozenset[Partition], emptied: frozenset[Partition]
    ) -> None:
        self._note.write_text(
            json.dumps({"filled": sorted(filled), "emptied": sorted(emptied)})
        )
