import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.llm import bpe
from claimflow.llm.corpus import training_vocabulary
from tests.llm.helpers import (
    assert_colliding_columns_intact,
    make_documents,
    prose,
    with_colliding_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's 'LL 12,5\r\n\n  x  ",
    "<|endoftext|>",
    "日本語のテキスト 🙂🙂",
    "a\x00\x1c\x1f \x85\xa0  b",
    "é ½²",
]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("ab '\n1"),
        max_size=20,
    )
)
def test_token_ids_match_tiktoken(tiktoken_encoding, texts):
    assert training_vocabulary().encode(texts).to_pylist() == list(
        map(tiktoken_encoding.encode_ordinary, texts)
    )


def test_short_and_long_pretokens_match_tiktoken(tiktoken_encoding):
    letters = "".join(random.Random(0).choices("aeinrst", k=12_000))
    texts = [letters[:size] for size in (5, 33, 700, 4096, 4097, 12_000)]
    texts += ["a" * 300_001, f"b{'ha' * 9000}", " " * 20_000, "." * 9999, "語" * 3000]
    assert training_vocabulary().encode(texts).to_pylist() == list(
        map(tiktoken_encoding.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(4))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(1, 40), 5000]]
    reference = tiktoken.Encoding(
        "made up", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert bpe.Vocabulary(ranks).encode(texts).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_encode_decode_round_trip(spark, tiktoken_encoding):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, prose(1, 60_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    vocabulary = training_vocabulary()
    encoded_df = bpe.encode(
        with_colliding_columns(make_documents(spark, rows), "token_ids", "decoded"),
        vocabulary,
    )
    result = bpe.decode(encoded_df, vocabulary).collect()
    assert [row.token_ids for row in result] == [
        tiktoken_encoding.encode_ordinary(text or "") for _, text in rows
    ]
    assert [row.decoded.decode() for row in result] == [text or "" for _, text in rows]
    assert_colliding_columns_intact(result)
    assert bpe.encode(make_documents(spark, []), vocabulary).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    df = spark.sql(
        "SELECT explode(array(array(-1), array(1, NULL), array(999999), NULL, array())) AS token_ids"
    )
    assert [row.decoded for row in bpe.decode(df, training_vocabulary()).collect()] == [
        None,
        None,
        None,
        None,
        b"",
    ]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
