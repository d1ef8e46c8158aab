"""Multi-partition writes to a Parquet table that can recover from a failure at any point.

New rows are first written to the table's `_staging` folder, along with a commit plan. If a writer is
interrupted while publishing them, the next writer finds the plan and completes it before doing anything
else. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.storage.folders import Location, ManagedFolder
from claimflow.storage.tables import (
    update_saved_schema,
    read_table,
    replace_partitions,
    table_exists,
    write_table,
)

log = logging.getLogger(__name__)

# Partition column values: integers or date strings.
Partition = tuple[int | str, ...]

# Staging folder contents: the new rows, the commit plan (written once all rows are staged), a marker that the
# old rows were replaced, and a marker that a later writer completed the write.
_ROWS_DIR = "rows"
_PLAN_FILE = "plan.json"
_REPLACED = "replaced"
_DONE = "done"
_ROLE_COLUMN = "staged_as"


@dataclass(frozen=True)
class Change:
    """The result of a write: the full `table`, the `filled` partitions and their `rows`, and the `emptied` ones."""

    table: DataFrame
    rows: DataFrame
    filled: frozenset[Partition]
    emptied: frozenset[Partition]

    @property
    def touched(self) -> frozenset[Partition]:
        return self.filled | self.emptied


OnChange = Callable[[Change], None]


class PartitionedTable:
    """A Parquet table partitioned by non-null integer or date columns."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str]):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._folder = Location(spark, path)
        self._staging = self._folder / "_staging"

    def exists(self) -> bool:
        return table_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path)

    def partition_name(self) -> Column:
        """Return a column with each row's partition as a string, such as `2025/3`."""
        return F.concat_ws("/", *self.partition_by)

    def partitions_of(
        self, rows: DataFrame, name: Column | None = None
    ) -> frozenset[Partition]:
        """Collect the distinct partitions of `rows`, taken from the `name` column if given."""
        names = (
            rows.select((self.partition_name() if name is None else name).alias("name"))
            .dropna()
            .distinct()
        )
        return frozenset(
            tuple(map(_parse_partition_value, row.name.split("/")))
            for row in names.collect()
        )

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Build a filter for `partitions` that uses only partition columns, to allow partition pruning."""
        names = ", ".join(
            "'" + "/".join(map(str, values)) + "'" for values in sorted(partitions)
        )
        return (
            F.expr(f"concat_ws('/', {', '.join(self.partition_by)}) IN ({names})")
            if names
            else F.lit(False)
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` by the partition columns so they can be written together with already clustered rows."""
        return rows.hint("rebalance", *self.partition_by)

    def change_of(
        self, filled: frozenset[Partition], emptied: frozenset[Partition]
    ) -> Change:
        table = self.read()
        return Change(table, table.where(self.within(filled)), filled, emptied)

    def recover(self) -> None:
        """Publish data staged by interrupted writes. Call this before computing anything from the table."""
        for stage in self._unfinished_stages():
            log.warning("finishing the stopped write at %s", stage.path)
            self._publish(stage)

    def leftovers(self) -> list[str]:
        """List staging folders left by interrupted writes. They may contain rows; cleanup is up to the table owner."""
        return [(self._staging / name).path for name in self._staging.names()]

    def rewrite(
        self,
        replaced: frozenset[Partition],
        replacement_rows: DataFrame,
        added: DataFrame | None = None,
        touched: frozenset[Partition] = frozenset(),
        on_change: OnChange | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the `replaced` partitions with `replacement_rows`, then append the `added` rows to any partitions.

        `added` is written only once, because its staged files are moved into the table. `on_change` refreshes
        downstream data and also receives the `touched` partitions. The write is considered incomplete until the
        callback returns, so after a failure the next write reports these partitions again. Set `clustered` to
        skip the shuffle when the rows are already clustered by partition.
        """
        pending_stages = self._unfinished_stages()
        rows = replacement_rows.withColumn(_ROLE_COLUMN, F.lit("overwriting"))
        if added is not None:
            rows = rows.unionByName(added.withColumn(_ROLE_COLUMN, F.lit("added")))
        current_stage = self._stage(rows, replaced, touched, clustered)
        self._publish(current_stage)
        if on_change:
            on_change(
                self.change_of(
                    *net_partition_changes(
                        self._plan(stage) for stage in [*pending_stages, current_stage]
                    )
                )
            )

        for stage in pending_stages:
            (stage / _DONE).write_text("")
        current_stage.remove(_PLAN_FILE)
        current_stage.remove()

    def _stage(
        self,
        rows: DataFrame,
        replaced: frozenset[Partition],
        touched: frozenset[Partition],
        clustered: bool,
    ) -> ManagedFolder:
        stage = ManagedFolder(self._staging, f"{len(self._staging.names()):09d}")
        try:
            write_table(
                rows,
                (stage / _ROWS_DIR).path,
                [_ROLE_COLUMN, *self.partition_by],
                clustered,
            )
        except Exception:
            stage.remove()
            raise
        overwritten, appended = (
            self._partitions_in(_staging_location(stage, role))
            for role in ("overwriting", "added")
        )
        emptied = replaced - overwritten - appended
        plan = {
            "overwritten": overwritten,
            "vacated": replaced - overwritten,
            "extended": appended,
            "filled": (touched | overwritten | appended) - emptied,
            "emptied": emptied,
        }
        (stage / "draft").write_text(
            json.dumps({kind: sorted(partitions) for kind, partitions in plan.items()})
        )
        stage.move("draft", stage / _PLAN_FILE)
        return stage

    def _publish(self, stage: Location) -> None:
        plan = self._plan(stage)
        if not (stage / _REPLACED).exists():
            rows = (
                read_table(self.spark, (stage / _ROWS_DIR).path)
                .where(F.col(_ROLE_COLUMN) == "overwriting")
                .drop(_ROLE_COLUMN)
            )
            if plan["overwritten"] or plan["vacated"]:
                replace_partitions(
                    rows, self.path, self.partition_by, plan["vacated"], clustered=True
                )
            update_saved_schema(self.spark, self.path, rows.schema)
            (stage / _REPLACED).write_text("")
        for values in plan["extended"]:
            folder = "/".join(
                f"{column}={value}"
                for column, value in zip(self.partition_by, values, strict=True)
            )
            (_staging_location(stage, "added") / folder).move_files(
                self._folder / folder
            )

    def _unfinished_stages(self) -> list[Location]:
        stages = (self._staging / name for name in self._staging.names())
        return [
            stage
            for stage in stages
            if (stage / _PLAN_FILE).exists() and not (stage / _DONE).exists()
        ]

    def _partitions_in(self, folder: Location, depth: int = 1) -> frozenset[Partition]:
        partitions = set()
        for name in self._partition_folders(folder):
            subpartitions = (
                self._partitions_in(folder / name, depth + 1)
                if depth < len(self.partition_by)
                else [()]
            )
            partitions.update(
                (_parse_partition_value(name.partition("=")[2]), *values)
                for values in subpartitions
            )
        return frozenset(partitions)

    @staticmethod
    def _partition_folders(folder: Location) -> list[str]:
        return [name for name in folder.names() if "=" in name]

    @staticmethod
    def _plan(stage: Location) -> dict[str, frozenset[Partition]]:
        plan = json.loads((stage / _PLAN_FILE).read_text())
        return {
            kind: frozenset(map(tuple, partitions)) for kind, partitions in plan.items()
        }


def net_partition_changes(
    changes: Iterable[dict[str, frozenset[Partition]]],
) -> tuple[frozenset[Partition], frozenset[Partition]]:
    """Return the net `filled` and `emptied` partitions after applying `changes` in order."""
    filled, emptied = frozenset(), frozenset()
    for change in changes:
        filled = (filled - change["emptied"]) | change["filled"]
        emptied = (emptied - change["filled"]) | change["emptied"]
    return filled, emptied


def _staging_location(stage: Location, role: str) -> Location:
    return stage / f"{_ROWS_DIR}/{_ROLE_COLUMN}={role}"


def _parse_partition_value(text: str) -> int | str:
    return int(text) if text.removeprefix("-").isdigit() else text
