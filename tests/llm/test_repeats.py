import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimflow.llm.repeats import find_repeats, remove_repeats
from claimflow.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.compare import collect_columns
from tests.llm import brute_force
from tests.llm.helpers import (
    assert_colliding_columns_intact,
    make_documents,
    prose,
    with_colliding_columns,
)

REPEATED_BYTES_STRATEGY = st.lists(
    st.tuples(st.sampled_from([b"a", b"\0", b"ab", b"aab\xff"]), st.integers(1, 150)),
    max_size=6,
)


def assert_equals_brute_force(spark, rows, min_bytes, **options):
    result = find_repeats(
        with_colliding_columns(make_documents(spark, rows), "kept_bytes"),
        min_bytes=min_bytes,
        **options,
    ).collect()
    actual = [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in result
    ]
    assert len(result) == len(rows)
    assert actual == brute_force.repeats([row.text for row in result], min_bytes)
    assert_colliding_columns_intact(result)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(REPEATED_BYTES_STRATEGY, st.sampled_from([7, 100, 10_000]))
def test_concatenated_buckets_form_suffix_array(runs, bucket_size):
    text = b"".join(pattern * count for pattern, count in runs)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_400_byte_repeats_match_brute_force(spark):
    first, second = (
        prose(seed, 200).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    at_threshold = first[:400]
    below_threshold = second[:399]
    repeated_passage = prose(3, 90)
    split_passage = prose(4, 100)
    texts = [
        *(
            f"{marker}{at_threshold}{marker}{prose(seed, 80)}{marker}{below_threshold}{marker}"
            for seed, marker in [(5, "1"), (6, "2")]
        ),
        f"{repeated_passage}{prose(7, 50)}{repeated_passage}",
        *(split_passage, split_passage[:300], split_passage[300:]),
        *(
            "x" * 400,
            "y" * 401,
            "ab" * 40_000,
            prose(8, 20_000),
            prose(8, 20_000)[50_000:51_000],
            None,
            "",
            "short",
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, prose(9, 100)),
        (0, prose(10, 100)),
        (50, prose(11, 100)),
        (50, prose(11, 100)),
    ]
    assert_equals_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [1, 50])
def test_frequent_passage_is_sharded_without_losing_matches(spark, length):
    rng, passage = random.Random(0), prose(0, 14)
    excerpts = (passage[rng.randrange(25) : -rng.randrange(1, 25)] for _ in range(150))
    texts = [
        f"{prose(n, 12)} {excerpt} {prose(n + 500, 12)}{chr(200 + n)}"
        for n, excerpt in enumerate(excerpts, 1)
    ]
    texts += [passage * count for count in range(1, 30)]
    assert_equals_brute_force(spark, list(enumerate(texts)), length, shard_bytes=1500)


def test_heavily_duplicated_row_is_sorted_once(spark):
    text = prose(1, 100)
    duplicates_df = spark.range(50_000).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(text).alias("text")
    )
    result = find_repeats(
        duplicates_df.union(make_documents(spark, [(1, f"<{text}>")]).drop("source")),
        shard_bytes=2**26,
    )
    assert collect_columns(
        result.groupBy("kept_bytes").count(), "kept_bytes", "count"
    ) == [(b"", 50_000), (b"<>", 1)]


def test_removal_preserves_valid_utf8_and_drops_emptied_rows(spark, any_size):
    shared = prose(1, 100)
    rows = [
        (1, f"aé{shared}éb"),
        (2, f"cĩ{shared}èd"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, prose(2, 100)),
    ]
    docs = with_colliding_columns(make_documents(spark, rows))
    result = remove_repeats(docs)
    assert result.columns == docs.columns
    assert {row.doc_id: row.text for row in result.collect()} == {
        1: "ab",
        2: "cd",
        4: None,
        5: "",
        6: prose(2, 100),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_50_word_repeats_match_brute_force(spark):
    at_threshold = prose(1, 50)
    below_threshold = prose(2, 49)
    long_word = "é" * 300
    texts = [
        *(
            f"{marker} {at_threshold} {marker} {below_threshold} {marker} {long_word}{marker}"
            for marker in "12"
        ),
        *(
            at_threshold.replace(" ", "\n\t"),
            f"x{at_threshold}",
            at_threshold[:100],
            at_threshold[100:],
            "a " * 50,
            "b " * 51,
            "",
            " ",
        ),
        *(
            f"{prose(3, 30)} one-of-many-letters-{marker} {prose(4, 30)}"
            for marker in "12"
        ),
    ]
    docs = make_documents(spark, [*enumerate([*texts, None])])
    result = find_repeats(docs, min_words=50).orderBy("doc_id").collect()
    assert [
        list(map(tuple, row.repeated_words)) for row in result
    ] == brute_force.repeated_words([*texts, None], 50)
    remaining_texts = enumerate(brute_force.without_repeats(texts, 400, 50))
    expected = {
        doc_id: text for doc_id, text in remaining_texts if text or not texts[doc_id]
    } | {len(texts): None}
    assert {
        row.doc_id: row.text for row in remove_repeats(docs, min_words=50).collect()
    } == expected
