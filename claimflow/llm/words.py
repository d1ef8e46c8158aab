"""Encode texts as fixed-width word hashes, so that a fixed-length substring search finds word n-grams."""

from __future__ import annotations

import numpy as np

from claimflow.llm.arrays import concat_ranges

CODE_BYTES = 4

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each word, splitting on ASCII whitespace and at text boundaries."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    continues_word = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return np.flatnonzero(in_word[1:] & ~continues_word), np.flatnonzero(
        in_word[:-1] & ~continues_word
    )


def hash_words(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Encode each text as its concatenated word hashes, using `CODE_BYTES` bytes per word."""
    starts, ends = find_word_bounds(data, offsets)
    word_lengths = ends - starts
    chunk_counts = (word_lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = np.repeat(word_lengths, chunk_counts) - chunk_offsets
    uint64_windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    chunks = (
        uint64_windows[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(
        _mix_bits(_mix_bits(chunks) + remaining_bytes.astype(np.uint64))
    )[np.cumsum(chunk_counts) - 1]
    word_hashes = _mix_bits(np.diff(prefix_sums, prepend=np.uint64(0))).astype(
        f"<u{CODE_BYTES}"
    )
    return [
        hashes.tobytes()
        for hashes in np.split(word_hashes, np.searchsorted(starts, offsets))[1:-1]
    ]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))
