import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from claimflow.llm import vantage_tree
from claimflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import collect_columns, collect_rows
from tests.llm import brute_force
from tests.llm.helpers import (
    assert_colliding_columns_intact,
    make_documents,
    prose,
    with_colliding_columns,
)


def find_pairs(points, max_distance, leaf_size):
    batches = (
        batch
        for half in (0, 1)
        for batch in vantage_tree.find_close_pairs(
            points, half, max_distance, leaf_size
        )
    )
    return {
        pair
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    }


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
@pytest.mark.parametrize("bits", [64, 32, 12])
def test_vantage_tree_pairs_match_brute_force(max_distance, bits):
    rng = random.Random(bits)
    points = [rng.getrandbits(bits) for _ in range(500)]
    for _ in range(700):
        points.append(
            rng.choice(points)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    points = np.array(points, np.uint64)
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    assert find_pairs(points, max_distance, 64) == set(
        map(tuple, np.argwhere(is_close).tolist())
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    tree = vantage_tree.build(points, vantage_tree.get_split_metrics(0, 3), 128)
    assert (
        sum(len(leaf) ** 2 for leaf in vantage_tree.iter_leaf_indices(tree, points))
        < len(points) ** 2 / 40
    )


def test_groups_match_brute_force_across_many_shards(spark):
    rng = random.Random(1)
    texts = [prose(seed, 150) for seed in range(60)]
    for _ in range(200):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "É é",
        texts[0].upper(),
        texts[1],
        prose(99, 80_000),
    ]
    result = find_near_duplicate_groups(
        make_documents(spark, list(enumerate(texts))), shard_size=40
    )
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in collect_rows(result)
    ]
    assert actual == brute_force.simhash_groups(dict(enumerate(texts)))
    assert 60 < len({component for *_, component in actual}) < 240
    assert actual[264][1] == xxh64_intdigest("one two", 42)


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    rows = [
        (None, prose(1, 50)),
        (5, prose(1, 50)),
        (5, prose(1, 50)),
        (None, prose(2, 50)),
        (5, prose(3, 50)),
    ]
    result = find_near_duplicate_groups(
        with_colliding_columns(
            make_documents(spark, rows), "fingerprint", "component_id"
        )
    )
    assert collect_columns(result, "doc_id", "component_id") == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
    ]


def test_deduplication_keeps_one_row_per_group(spark, any_size):
    text = prose(1, 3000)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, prose(2, 40)),
        (8, None),
        (9, ""),
    ]
    docs = with_colliding_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert sorted(row.doc_id for row in rows) == [2, 7, 8]
    assert_colliding_columns_intact(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
