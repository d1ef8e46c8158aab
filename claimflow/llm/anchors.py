"""Split texts into spans so that identical fixed-length byte windows always fall into spans with the same key.

A window's anchor is the substring with the minimum hash among its `num_candidates` overlapping substrings
(winnowing: Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content, and adjacent windows
usually share it, so a text has about two spans per `num_candidates` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of windows hashed per batch, sized to keep the working arrays in the CPU cache.
_STRINGS_PER_BATCH = 32_768
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)


class Spans(NamedTuple):
    """Runs of `count` windows beginning at `start` within one `text`, whose `anchors` all hash to `key`."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    anchors: np.ndarray


def iter_anchored_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int, num_candidates: int
) -> Iterator[Spans]:
    """Yield batches of spans that cover every `window_size`-byte window of the texts in `data` exactly once.

    Two identical windows have anchors at different positions, so a key with one anchor in total has no duplicates.
    """
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([offsets, stops]))
    for batch_start in range(0, len(data) - window_size + 1, _STRINGS_PER_BATCH):
        hashes = _rolling_hashes(
            data[batch_start : batch_start + _STRINGS_PER_BATCH + window_size - 1],
            window_size - num_candidates + 1,
        )
        minima = _sliding_minima(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            num_candidates,
        )
        is_span_start = np.concatenate([[True], minima[1:] != minima[:-1]])
        is_span_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + len(minima)]
                    )
                )
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_span_start)
        text_indices = np.searchsorted(offsets, batch_start + starts, side="right") - 1
        in_bounds = batch_start + starts < stops[text_indices]
        if not in_bounds.any():
            continue
        counts = np.diff(starts, append=len(minima))[in_bounds]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        keys = hashes[minima[starts] & _POSITION_MASK].view(np.int64)
        # Periodic text has a new anchor in every period, all with the same key. Merge them into one span.
        run_starts = np.flatnonzero(
            np.concatenate(
                [
                    [True],
                    (keys[1:] != keys[:-1]) | (text_indices[1:] != text_indices[:-1]),
                ]
            )
        )
        anchor_counts = np.diff(run_starts, append=len(keys))
        yield Spans(
            text_indices[run_starts],
            batch_start + starts[run_starts],
            np.add.reduceat(counts, run_starts),
            keys[run_starts],
            anchor_counts,
        )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` bytes at every position by repeatedly combining hashes of half the width."""
    current_width = 8 if width >= 8 else 1
    hashes = np.ndarray(
        len(data) - current_width + 1, f"<u{current_width}", data, strides=(1,)
    ).astype(np.uint64)
    hashes *= _MULTIPLIER
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= _MULTIPLIER
        hashes = combined
        current_width = current_width + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
