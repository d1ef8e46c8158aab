"""As-of join at calendar-day granularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.dedup import Columns, first_per_key
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialize

_BLOCK_DAYS = 32


def asof_join(
    points: DataFrame,
    events: DataFrame,
    key: str,
    point_date: str,
    event_date: str,
    latest_first: Columns,
    max_days: int,
) -> DataFrame:
    """Left join each point to the latest event with the same key, dated 0 to `max_days` days earlier.

    Only the latest event of a day can match, so events are first deduplicated by key and date. Each event
    is then valid until the next one or until it is older than `max_days`. Points are joined on key and
    32-day block, which has at most 32 validity intervals. The join salts skewed keys, including null.
    """

    def block_index(day: Column) -> Column:
        return F.floor(day / _BLOCK_DAYS)

    day = F.unix_date(point_date)
    valid_from = F.unix_date(event_date)
    valid_to = F.col("_last_day")
    next_event_day = F.lead(valid_from).over(
        Window.partitionBy(key).orderBy(event_date)
    )
    intervals = (
        first_per_key(
            events.dropna(subset=[key, event_date]), [key, event_date], latest_first
        )
        .withColumn("_last_day", F.least(valid_from + max_days, next_event_day - 1))
        .withColumn(
            "_block",
            F.explode(F.sequence(block_index(valid_from), block_index(valid_to))),
        )
        .groupBy(key, "_block")
        .agg(
            F.collect_list(F.struct(*events.drop(key).columns, valid_to)).alias(
                "_periods"
            )
        )
    )
    joined = join_lookup(
        points.withColumn("_block", block_index(day)),
        materialize(intervals),
        [key, "_block"],
        "left",
    )
    matches = F.filter(
        "_periods",
        lambda interval: day.between(
            F.unix_date(interval[event_date]), interval["_last_day"]
        ),
    )
    return joined.select(*points.columns, F.inline_outer(matches)).drop("_last_day")
