"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Ranks are precomputed only for the difference cover sample, about a seventh of the suffixes. For any two
suffixes, some offset below `PERIOD` puts both on sampled positions. If their first `PERIOD` bytes match, two
stored ranks therefore determine their order, however long the common prefix is. The suffix array is then
built one bucket at a time and is never fully held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A difference cover: every residue modulo PERIOD is the difference of two members.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SIZE = 65_536

_WORD_BYTES = 8
_COMPARISON_CHUNK_BYTES = 2**19
_SLOT = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_IS_SAMPLED_AFTER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest offset that puts both in the cover.
_STEP = (_IS_SAMPLED_AFTER[:, None] & _IS_SAMPLED_AFTER).argmax(axis=2).astype(np.uint8)


class _SortState:
    """State of an incremental sort: `order` holds the items, and `first` marks the start of each run of ties."""

    def __init__(self, items: np.ndarray):
        self.order = items.copy()
        self.first = np.zeros(len(items) + 1, bool)
        self.first[[0, -1]] = True
        self.tied = np.arange(len(items) if len(items) > 1 else 0)

    def refine(self, key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Sort each run of ties by `key_fn`, which takes the tied items and their run ids."""
        indices = self.tied
        is_run_start = self.first[self.tied]
        run_ids = np.cumsum(is_run_start) - 1
        keys = key_fn(self.order[indices], run_ids)
        needs_sort = np.zeros(len(indices), bool)
        needs_sort[run_ids[1:][(keys[1:] != keys[:-1]) & ~is_run_start[1:]]] = True
        selected = np.flatnonzero(needs_sort[run_ids])
        indices = indices[selected]
        keys = keys[selected]
        run_ids = run_ids[selected]
        by_key = np.argsort(keys)
        by_run = by_key[
            np.sort(run_ids[by_key] << 32 | np.arange(len(keys))) & (2**32 - 1)
        ]
        self.order[indices], keys = self.order[indices[by_run]], keys[by_run]
        self.first[indices[1:][keys[1:] != keys[:-1]]] = True
        self.tied = np.flatnonzero(~(self.first[:-1] & self.first[1:]))


class SuffixSorter:
    """Sorts any subset of a text's suffixes. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        padded = np.concatenate([text, np.zeros(PERIOD + _WORD_BYTES, np.uint8)])
        self._words = np.ndarray(len(text) + PERIOD, ">u8", padded, strides=(1,))
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample(len(text))

    def buckets(
        self, starts: np.ndarray, bucket_size: int = BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in ordered buckets of at most `bucket_size`, split at random pivots."""
        stack = [starts]
        while stack:
            bucket = stack.pop()
            if len(bucket) > bucket_size:
                is_before = self._precede(bucket, self._random.choice(bucket))
                stack += [bucket[~is_before], bucket[is_before]]
            elif len(bucket):
                state = self._sorted_by_period(bucket)
                while len(state.tied):
                    state.refine(self._side_of_pivot)
                yield state.order

    def _rank_sample(self, text_length: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only reads sampled positions.

        Positions past the end of the text get negative, decreasing ranks.
        """
        positions = (
            np.arange(text_length // PERIOD + 2)[:, None] * PERIOD + DIFFERENCE_COVER
        ).ravel()
        ranks = -1 - np.arange(len(positions))
        state = self._sorted_by_period(positions[positions < text_length])

        def get_ranks_at_depth(
            depth: int, starts: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            return np.where(
                starts + depth < text_length,
                ranks.take(_rank_indices(starts + depth), mode="clip"),
                -1 - starts,
            )

        depth, changed = PERIOD, np.arange(len(state.order))
        while len(changed):
            ranks[_rank_indices(state.order[changed])] = np.maximum.accumulate(
                changed * state.first[changed]
            )
            changed = state.tied
            state.refine(partial(get_ranks_at_depth, depth))
            depth *= 2
        return ranks

    def _sorted_by_period(self, starts: np.ndarray) -> _SortState:
        state = _SortState(starts)
        for depth in range(0, PERIOD, _WORD_BYTES):
            state.refine(
                lambda tied, _, depth=depth: self._words[tied + depth].astype(np.uint64)
            )
        return state

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first `PERIOD` bytes are equal, returning -1, 0 or 1."""
        step = _STEP[left & (PERIOD - 1), right & (PERIOD - 1)]
        return np.sign(
            self._ranks[_rank_indices(left + step)]
            - self._ranks[_rank_indices(right + step)]
        )

    def _side_of_pivot(self, starts: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
        """Compare each suffix with a random pivot from its run, as one quicksort step across all tied runs."""
        run_sizes = np.bincount(run_ids)
        pivots = starts[
            np.cumsum(run_sizes)
            - 1
            - (self._random.random(len(run_sizes)) * run_sizes).astype(np.int64)
        ]
        return self._compare_tied(starts, pivots[run_ids])

    def _precede(self, starts: np.ndarray, pivot: np.int64) -> np.ndarray:
        is_before = np.zeros(len(starts), bool)
        tied = np.arange(len(starts))
        for depth in range(0, PERIOD, _WORD_BYTES):
            words = self._words[starts[tied] + depth].astype(np.uint64)
            pivot_word = self._words[pivot + depth]
            is_before[tied] = words < pivot_word
            tied = tied[words == pivot_word]
        is_before[tied] = self._compare_tied(starts[tied], pivot) < 0
        return is_before


def find_repeated_starts(
    text: np.ndarray, starts: np.ndarray, length: int, bucket_size: int = BUCKET_SIZE
) -> np.ndarray:
    """Return a mask over `text` marking the `starts` that share their `length`-byte substring with another start.

    Such suffixes are adjacent in the suffix array, and adjacent entries are compared byte by byte.
    """
    is_repeated = np.zeros(len(text), bool)
    prev_suffix = starts[:0]
    substrings = sliding_window_view(text, length)
    batch_size = max(_COMPARISON_CHUNK_BYTES // length, 1)
    for bucket in SuffixSorter(text).buckets(starts, bucket_size):
        order = np.concatenate([prev_suffix, bucket])
        prev_suffix = bucket[-1:]
        last_bytes = text[order + length - 1]
        middle_bytes = text[order + length // 2]
        candidates = np.flatnonzero(
            (last_bytes[1:] == last_bytes[:-1])
            & (middle_bytes[1:] == middle_bytes[:-1])
        )
        for offset in range(0, len(candidates), batch_size):
            left = order[candidates[offset : offset + batch_size]]
            right = order[candidates[offset : offset + batch_size] + 1]
            is_match = (substrings[left] == substrings[right]).all(axis=1)
            is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return is_repeated


def _rank_indices(positions: np.ndarray) -> np.ndarray:
    """Map sampled text positions to their indices in the rank array."""
    return positions // PERIOD * len(DIFFERENCE_COVER) + _SLOT[positions & (PERIOD - 1)]
