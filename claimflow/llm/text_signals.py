"""Compute the per-text counts used by the quality rules, one batch of texts at a time."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.llm.arrays import to_bytes_and_offsets
from claimflow.llm.columns import utf8

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in windows of five words that the text has twice or more",
    "n_lines": "lines that have a word",
    "n_letters": "ASCII letters and all characters beyond ASCII",
    "n_capitals": "letters A to Z",
    "n_exclamations": "exclamation marks",
    "n_letterless_words": "words without a letter",
    "n_decorated_words": "words that end in neither a letter, a digit nor one sentence mark",
    "n_stutters": "words equal to the word before",
    "n_distinct_words": "different words",
}

_WINDOW_WORDS = 5
_SYMBOLS = list(b"#*$%&|<>")
_CAPITALS = list(string.ascii_uppercase.encode())
_LETTERS = [*string.ascii_letters.encode(), *range(0xC0, 0x100)]
_WORD_CHARS = [
    byte
    for byte in (*range(0x80), *range(0xC0, 0x100))
    if byte not in string.whitespace.encode()
]
_LETTER = r"[A-Za-z\x80-\xff]"
_PLAIN_ENDING = r"""[0-9A-Za-z\x80-\xff]["')\]]?[.,;:!?]?["')\]]?$"""


def text_signals(text_column: str) -> Column:
    """Compute the `SIGNALS` of a text column as a struct of longs. Null texts are treated as empty."""

    @F.arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals(texts: pa.Array) -> pa.Array:
        counts = _count_characters(texts) | _count_lines(texts) | _count_words(texts)
        return pa.StructArray.from_arrays(
            [counts[name].astype(np.int64) for name in SIGNALS], list(SIGNALS)
        )

    return signals(utf8(text_column))


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    char_classes = {
        "word_chars": _WORD_CHARS,
        "n_symbols": _SYMBOLS,
        "n_letters": _LETTERS,
        "n_capitals": _CAPITALS,
        "n_exclamations": [ord("!")],
    }
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in char_classes.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    )
    total, distinct = np.array(
        [(len(lines), len(set(lines))) for lines in non_blank_lines]
    ).T
    return {"n_lines": total, "n_dup_lines": total - distinct}


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    word_ids, text_indices = (
        encoded.indices.to_numpy().astype(np.int64),
        pc.list_parent_indices(tokens).to_numpy(),
    )
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
    word_ids, text_indices = word_ids[is_word], text_indices[is_word]

    def count_per_text(selection: np.ndarray | slice) -> np.ndarray:
        return np.bincount(text_indices[selection], minlength=len(texts))

    def does_not_match(pattern: str) -> np.ndarray:
        return ~pc.match_substring_regex(encoded.dictionary, pattern).to_numpy(
            zero_copy_only=False
        )[word_ids]

    # Keys encode (text index, word id), so they stay aligned with `text_indices` after sorting.
    word_keys = text_indices * len(encoded.dictionary) + word_ids
    return {
        "n_words": count_per_text(slice(None)),
        "n_repeat_words": count_per_text(_in_repeated_window(word_ids, text_indices)),
        "n_letterless_words": count_per_text(does_not_match(_LETTER)),
        "n_decorated_words": count_per_text(does_not_match(_PLAIN_ENDING)),
        "n_stutters": count_per_text(np.diff(word_keys, prepend=-1) == 0),
        "n_distinct_words": count_per_text(
            np.diff(np.sort(word_keys), prepend=-1) != 0
        ),
    }


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-grams are grouped by prefix, one word at a time, and pruned as soon as their prefix is unique.
    """
    starts = np.flatnonzero(
        text_indices[: 1 - _WINDOW_WORDS] == text_indices[_WINDOW_WORDS - 1 :]
    )
    group_ids = text_indices[starts]
    for depth in range(_WINDOW_WORDS):
        _, group_ids, group_sizes = np.unique(
            group_ids << 32 | word_ids[starts + depth],
            return_inverse=True,
            return_counts=True,
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered
