"""Tests comparing generic operators with brute-force results on random data where one hot key has a third of the rows."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.operators.asof import asof_join
from claimflow.operators.communities import detect_communities
from claimflow.operators.components import connected_components
from claimflow.operators.groups import rank_distinct_values, with_group_minimum
from claimflow.operators.layout import find_heavy_keys, estimate_input_bytes
from claimflow.operators.lookup import join_lookup
from claimflow.operators.numbering import with_row_numbers
from claimflow.operators.overlap import find_overlapping_sets
from claimflow.operators.pagerank import page_rank
from claimflow.operators.quantiles import (
    exact_percentiles,
    order_statistics,
    start_of_top,
)
from claimflow.operators.timeline import Timeline
from claimflow.silver.claims import silver_claims
from claimflow.storage.tables import overwrite_table
from tests.builders import make_bronze, make_claim, data_files, day, frame
from tests.compare import assert_same_rows, collect_columns, physical_plan
from tests.settings import LARGE_INPUT_SETTINGS

SCHEMA = "key string, time int, value double"


@pytest.fixture(scope="module")
def events():
    """Return (key, time, value) rows with unique times and many null or duplicate values."""
    rng = Random(1)
    keys = ["hot"] * 100 + [f"K{rng.randrange(60)}" for _ in range(200)]
    rng.shuffle(keys)
    values = [None, None, 0.0, -3.5, 100.0, 100.0, 100.01]
    return [
        (key, time, rng.choice([*values, rng.lognormvariate(4, 3)]))
        for time, key in enumerate(keys)
    ]


def known_values(events):
    values_by_key = defaultdict(list)
    for key, _, value in events:
        if value is not None:
            values_by_key[key].append(value)
    return values_by_key


def max_partition_rows(df):
    return max(
        Counter(
            collect_columns(df.withColumn("task", F.spark_partition_id()), "task")
        ).values()
    )


class TestSkew:
    @pytest.fixture
    def rows(self, spark, configure):
        """Return 6,000 rows, a third of which share the same key."""
        configure(
            LARGE_INPUT_SETTINGS
            | {"spark.claimflow.heavyKeyRows": 500, "spark.sql.shuffle.partitions": 16}
        )
        configure(
            {
                "spark.sql.adaptive.enabled": False,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )
        return spark.range(6000, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 0, id) AS key"
        )

    def test_detects_only_hot_key(self, rows):
        key_hash = rows.where("key = 0").select(F.xxhash64("key")).first()[0]
        assert find_heavy_keys(rows, ["key"]) == {
            key_hash: pytest.approx(2000, rel=0.2)
        }

    def test_row_numbering_follows_sort_order_and_distributes_hot_key(self, rows):
        numbered_df = with_row_numbers(rows, [F.col("key")], "number")
        assert collect_columns(numbered_df, "number", "key") == list(
            enumerate(collect_columns(rows, "key"))
        )
        assert max_partition_rows(numbered_df) < 2000

    def test_asof_join_distributes_null_keys(self, spark, rows):
        points_df = rows.selectExpr("nullif(key, 0) AS key", "DATE '2025-03-01' AS day")
        events_df = spark.range(6000).selectExpr(
            "id AS key", "DATE '2025-02-27' AS event_day"
        )
        joined_df = asof_join(
            points_df, events_df, "key", "day", "event_day", ["event_day"], 40
        )
        assert max_partition_rows(joined_df.where("event_day IS NULL")) < 1000

    def test_lookup_join_distributes_hot_key(self, spark, rows):
        joined_df = join_lookup(rows, spark.range(6000).toDF("key"), "key")
        assert "Broadcast" not in physical_plan(joined_df)
        assert joined_df.count() == 6000 and max_partition_rows(joined_df) < 1000

    def test_group_minimum_distributes_hot_key(self, rows):
        assert (
            max_partition_rows(
                with_group_minimum(rows, ["key"], F.col("key"), "least").where(
                    "least >= 0"
                )
            )
            < 1000
        )

    def test_timeline_distributes_hot_key(self, spark, rows):
        events_df = spark.range(6000).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id AS time"
        )
        assert (
            max_partition_rows(
                Timeline.of(events_df, ["key"], ["time"])
                .with_running_count("n")
                .rows.where("n > 0")
            )
            < 1000
        )

    def test_claims_are_partially_deduplicated_before_shuffle(self, spark, rows):
        assert "row_number(), 1, Partial" in physical_plan(
            silver_claims(make_bronze(spark, make_claim(), make_claim()))
        )


def test_estimated_input_bytes_match_total_file_size(spark, events, path):
    stored_df = overwrite_table(frame(spark, SCHEMA, events), path)
    assert estimate_input_bytes(stored_df.select("key").distinct()) == sum(
        file.stat().st_size for file in data_files(path)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, any_size, events, how):
    events_df = frame(spark, SCHEMA, events + [(None, -1, None)] * 10)
    lookup_df = frame(
        spark,
        "key string, label int",
        [("hot", 1), ("K1", None), ("unused", 3), (None, 4)],
    )
    assert_same_rows(
        join_lookup(events_df, lookup_df, "key", how),
        events_df.join(lookup_df, "key", how),
    )


def test_timeline_skips_nulls_and_spans_slice_boundaries(spark, any_size, events):
    value_col = F.col("value")
    timeline = Timeline.of(frame(spark, SCHEMA, events), ["key"], ["time"])
    result = (
        timeline.with_previous("before", value_col)
        .with_next("after", value_col)
        .with_running_count("n", value_col > 0)
    )

    def build_expected_row(key, time):
        non_null_events = [
            (event_time, value)
            for event_key, event_time, value in events
            if event_key == key and value is not None
        ]
        previous_value = next(
            (
                value
                for event_time, value in reversed(non_null_events)
                if event_time < time
            ),
            None,
        )
        next_value = next(
            (value for event_time, value in non_null_events if event_time > time), None
        )
        return (
            time,
            previous_value,
            next_value,
            sum(
                value > 0 for event_time, value in non_null_events if event_time <= time
            ),
        )

    assert_same_rows(
        result.rows.select("time", "before", "after", "n"),
        [build_expected_row(*row[:2]) for row in events],
    )


def test_timeline_operations_and_group_by_key_share_one_shuffle(spark, events):
    timeline = Timeline.of(frame(spark, SCHEMA, events), ["key"], ["time"])
    enriched_timeline = timeline.with_previous(
        "before", F.col("value")
    ).with_running_count("n", F.col("before") > 0)
    grouped_df = (
        enriched_timeline.with_next("after", F.col("n"))
        .rows.groupBy("key", "after")
        .count()
    )
    assert physical_plan(grouped_df).count(") Exchange") == 1


def test_group_minimum_is_added_to_each_row(spark, any_size, events):
    min_time_by_key = {key: time for key, time, _ in reversed(events)}
    result_df = with_group_minimum(
        frame(spark, SCHEMA, events), ["key"], F.col("time"), "first"
    )
    assert_same_rows(result_df, [(*row, min_time_by_key[row[0]]) for row in events])


def test_tied_values_have_same_rank(spark, events):
    expected = {
        (key, value, 1 + sum(other > value for other in values))
        for key, values in known_values(events).items()
        for value in values
    }
    assert_same_rows(
        rank_distinct_values(
            frame(spark, SCHEMA, events), "key", "value", "rank", True
        ),
        list(expected),
    )


def test_exact_percentiles_match_numpy(spark, any_size, events):
    percentiles = [0, 25, 50, 95, 100]
    result_df = exact_percentiles(
        frame(spark, SCHEMA, events).dropna(), ["key"], "value", percentiles
    )
    groups = known_values(events).items()
    assert_same_rows(
        result_df,
        [
            (key, len(values), *np.percentile(values, percentiles).tolist())
            for key, values in groups
        ],
    )


def test_tail_sum_splits_ties_at_cutoff(spark):
    input_df = frame(
        spark,
        "key int, value double",
        [(1, value) for value in (1.0, 5.0, 5.0, 5.0, 9.0)],
    )
    result_df = order_statistics(input_df, ["key"], "value", {"top": start_of_top(50)})
    assert collect_columns(result_df, "n", "top.value", "top.tail_sum") == [
        (5, 5.0, 19.0)
    ]


def test_asof_join_matches_latest_event_within_lookback_window(spark, events):
    def to_date(time):
        return day("1969-11-01") + dt.timedelta(time // 2)

    point_rows = [(key, to_date(time * 7 % 300), time) for key, time, _ in events] + [
        (None, to_date(0), -1),
        ("hot", None, -2),
    ]
    event_rows = [
        (key, to_date(time), time) for key, time, value in events if value
    ] + [(None, to_date(0), -1)]

    def get_latest_event_time(key, as_of):
        times = (
            time
            for event_key, event_date, time in event_rows
            if key
            and as_of
            and event_key == key
            and 0 <= (as_of - event_date).days <= 40
        )
        return max(times, default=None)

    result_df = asof_join(
        frame(spark, "key string, day date, point int", point_rows),
        frame(spark, "key string, event_day date, time int", event_rows),
        key="key",
        point_date="day",
        event_date="event_day",
        latest_first=[F.desc("time")],
        max_days=40,
    )
    assert_same_rows(
        result_df.select("point", "time"),
        [
            (point_id, get_latest_event_time(key, as_of))
            for key, as_of, point_id in point_rows
        ],
    )


@pytest.mark.parametrize(("min_shared", "hub_sets"), [(1, 5), (3, 5), (3, 1000)])
def test_overlaps_are_exact_with_and_without_hubs(spark, min_shared, hub_sets):
    rng = Random(2)
    sets = {
        f"S{owner:02}": {
            f"hub{hub}" for hub in range(4) if rng.random() < 0.9 - hub / 5
        }
        | {f"M{rng.randrange(40)}" for _ in range(rng.randrange(9))}
        for owner in range(30)
    }
    memberships = [
        (owner, member) for owner, members in sets.items() for member in members
    ]
    expected = [
        (a, b, shared_count, len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
        if (shared_count := len(sets[a] & sets[b])) >= min_shared
    ]
    result_df = find_overlapping_sets(
        frame(spark, "owner string, member string", memberships), min_shared, hub_sets
    )
    assert_same_rows(result_df, expected)


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = [f"C{i:03}" for i in range(120)]
    Random(3).shuffle(chain)
    star = [f"S{i:02}" for i in range(50)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(("S25", leaf) for leaf in star),
        ("A", "B"),
        ("B", "A"),
    ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, ["A", "B"])
        for node in nodes
    ]
    assert_same_rows(
        connected_components(frame(spark, "src string, dst string", edges)), expected
    )


def test_page_rank_matches_power_iteration(spark, any_size):
    weights = np.random.default_rng(4).poisson(0.4, (12, 12))
    weights[:3] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 12
    )
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.15 / 12 + 0.85 * scores @ transition_matrix

    nodes_df = frame(spark, "node string", [(str(node),) for node in range(12)])
    edges = [
        (str(src), str(dst), int(weight))
        for (src, dst), weight in np.ndenumerate(weights)
        if weight
    ]
    result_df = page_rank(
        nodes_df,
        frame(spark, "src string, dst string, weight long", edges),
        iterations=7,
    )
    assert_same_rows(
        result_df, [(str(node), score) for node, score in enumerate(scores.tolist())]
    )


def test_hub_node_does_not_merge_communities(spark):
    groups = [{f"{group}{i}" for i in range(6)} for group in "ABC"]
    edges = [(a, b, 5) for group in groups for a, b in combinations(sorted(group), 2)]
    edges += [("hub", node, 3) for group in groups for node in group] + [
        ("A0", "B0", 3)
    ]
    nodes_by_community = defaultdict(set)
    for member in detect_communities(
        frame(spark, "src string, dst string, weight long", edges)
    ).collect():
        nodes_by_community[member.community] |= {member.node} - {"hub"}
    assert sorted(filter(None, nodes_by_community.values()), key=min) == groups


@pytest.mark.slow
def test_community_detection_runs_until_convergence(spark):
    # On a chain with increasing edge weights, each community label propagates one node per iteration.
    edges = [(node, node + 1, 1000 + 10 * node) for node in range(13)] + [
        (100, 101, 10**9)
    ]
    files_before = data_files(spark.conf.get("spark.checkpoint.dir"))
    communities_df = detect_communities(
        frame(spark, "src long, dst long, weight long", edges), least_rise=0
    )
    assert (
        len(set(collect_columns(communities_df.where("node < 100"), "community"))) == 1
    )
    assert (
        len(
            {
                file.parent
                for file in data_files(spark.conf.get("spark.checkpoint.dir"))
                - files_before
            }
        )
        <= 2
    )
