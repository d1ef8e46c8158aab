from collections import Counter

import pytest

from claimflow.llm.mixing import (
    explode_copies,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.compare import collect_columns
from tests.llm.helpers import (
    assert_colliding_columns_intact,
    make_documents,
    with_colliding_columns,
)


def make_corpus(spark, doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents(
        spark, [(doc_id, "word", source) for doc_id, source in enumerate(sources)]
    )


def test_redistributes_excess_budget_from_capped_sources(spark, any_size):
    # In code-point order the weights are B 3, a 1, é 2 and null 3. B is capped first, null only after redistribution.
    docs = with_colliding_columns(
        make_corpus(spark, {"a": 3000, None: 1900, "é": 2000, "B": 100}),
        "size",
        "target",
        "copies",
    )
    plan = plan_mix(
        docs, round_robin_weights([3, 1, 2]), budget=1.5, max_repeats=2
    ).collect()
    assert {row.source: row.target for row in plan} == {
        "B": 200,
        None: 3800,
        "é": 4000,
        "a": 2500,
    }
    assert {row.copies for row in plan if row.source != "a"} == {2}
    assert sum(row.copies for row in plan if row.source == "a") == pytest.approx(
        2500, rel=0.03
    )
    assert_colliding_columns_intact(plan)


def test_copy_counts_are_floor_or_ceiling_of_rate_and_deterministic(spark):
    docs = make_corpus(spark, {"a": 2000, "b": 2000, "c": 1000})
    weights = weights_by_name({"a": 9, "b": 1})
    mixed = collect_columns(
        explode_copies(plan_mix(docs, weights)), "source", "doc_id", "copy"
    )
    assert mixed == collect_columns(
        explode_copies(plan_mix(docs.repartition(7), weights)),
        "source",
        "doc_id",
        "copy",
    )
    assert mixed != collect_columns(
        explode_copies(plan_mix(docs, weights, seed=1)), "source", "doc_id", "copy"
    )
    approx_quarter = pytest.approx(500, abs=60)
    expected = {
        ("a", 1): 2000,
        ("a", 2): 2000,
        ("a", 3): approx_quarter,
        ("b", 1): approx_quarter,
    }
    assert Counter((source, copy) for source, _, copy in mixed) == expected


def test_handles_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (None, "w " * 200_000, ""),
        (3, "x y", None),
        (3, "x y", None),
    ]
    plan = plan_mix(
        make_documents(spark, rows), round_robin_weights([1]), budget=3, max_repeats=2
    )
    assert collect_columns(
        plan, "doc_id", "size", "source_size", "target", "copies"
    ) == [
        (None, 200_000, 200_000, 400_000, 2),
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 4, 8, 2),
        (3, 2, 4, 8, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        explode_copies(
            plan_mix(make_documents(spark, []), round_robin_weights([1]))
        ).collect()
        == []
    )
