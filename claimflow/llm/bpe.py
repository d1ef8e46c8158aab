"""Byte-level BPE encoding and decoding using the ranks from a `.tiktoken` file.

The distinct pieces of a batch are bucketed by length into padded matrices. In each iteration, every row merges
its leftmost lowest-rank pair, looked up in a hash table of pairs. The matrix then shrinks by one column, and
rows with no remaining merges are removed.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import (
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from claimflow.llm.columns import utf8
from claimflow.llm.resources import limit_arrow_batches

# Standard pre-tokenization pattern for byte-level BPE: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAD = -1
_NO_MERGE = np.iinfo(np.int32).max
_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024, 2048, 4096)
_CELLS_PER_BATCH = 2**18
_LONG_PIECE_STEP = 256


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Tokenize each full text into an array of token IDs in `output_column`, replacing any column of that name.

    The IDs match tiktoken's `encode_ordinary`, so there are no special tokens. Null or empty text produces
    no IDs, and invalid UTF-8 is decoded as U+FFFD. Rows are encoded independently without a
    shuffle, so duplicates are preserved and empty input produces empty output.
    """
    limit_arrow_batches(docs_df.sparkSession)

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(
            [value.decode(errors="replace") for value in texts.to_pylist()]
        )

    # Mark the UDF as nondeterministic so the optimizer does not repeat it for each downstream use of the IDs.
    return docs_df.withColumn(
        output_column, bpe_encode.asNondeterministic()(utf8(text_column))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each array of token IDs to bytes in `output_column`, replacing any column of that name.

    The result is null if the array is null or contains a null or out-of-vocabulary ID.
    """
    limit_arrow_batches(df.sparkSession)
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(_PAD).to_numpy()
        token_bytes = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        decoded = pc.binary_join(
            to_list_array(
                token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()
            ),
            pa.scalar(b""),
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return df.withColumn(output_column, bpe_decode(ids_column))


class Vocabulary:
    """BPE tokens indexed by rank, with a pre-tokenization pattern. Each task holds its own copy of a few MB."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not capture groups")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._sizes = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = _MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a local file with a base64-encoded token and its rank on each line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each text. Pieces are deduplicated so each is encoded only once."""
        piece_counts = []

        def pretokenize(text: str) -> list[str]:
            piece_counts.append(
                len(matches := self._pattern.findall(text, concurrent=False))
            )
            return matches

        pieces = pa.array(
            chain.from_iterable(map(pretokenize, texts)), pa.large_string()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(np.array(piece_counts, np.int64))),
            ids.values,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece in place at the start of its slice of `ids`. Pieces in the vocabulary skip merging."""
        data, offsets = to_bytes_and_offsets(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        tokens = pc.index_in(pieces, self.tokens).fill_null(_PAD).to_numpy()
        is_token = (tokens != _PAD) & (sizes > 0)
        ids[starts[is_token]], sizes[is_token] = tokens[is_token], 1

        buckets = np.where(sizes > 1, np.searchsorted(_WIDTHS, sizes), -1)
        for bucket, width in enumerate(_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            for batch_start in range(0, len(bucket_rows), _CELLS_PER_BATCH // width):
                rows = bucket_rows[
                    batch_start : batch_start + _CELLS_PER_BATCH // width
                ]
                matrix = np.full((len(rows), width), _PAD, np.int32)
                matrix[np.arange(width) < sizes[rows, None]] = ids[
                    concat_ranges(starts[rows], sizes[rows])
                ]
                merged = self._merge_rows(matrix)
                sizes[rows] = (merged != _PAD).sum(axis=1)
                ids[concat_ranges(starts[rows], sizes[rows])] = merged[merged != _PAD]
        for row in np.flatnonzero(buckets == len(_WIDTHS)):
            merged = self._merge_long(ids[starts[row] : offsets[row + 1]])
            ids[starts[row] : starts[row] + len(merged)], sizes[row] = merged, len(
                merged
            )
        return to_list_array(ids[concat_ranges(starts, sizes)], sizes)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to the padded rows. `ranks` holds the rank of merging each token with the next."""
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PAD)
        ranks = self._pairs.lookup(tokens.ravel(), np.roll(tokens.ravel(), -1)).reshape(
            tokens.shape
        )
        merged, active_rows = np.full_like(matrix, _PAD), np.arange(len(matrix))
        while len(active_rows):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            if (done := min_ranks == _NO_MERGE).any():
                merged[active_rows[done], : tokens.shape[1] - 2] = tokens[done, 1:-1]
                tokens, ranks, active_rows, merge_pos, min_ranks = (
                    values[~done]
                    for values in (tokens, ranks, active_rows, merge_pos, min_ranks)
                )
            prefix_mask, rows = np.arange(tokens.shape[1] - 1) <= merge_pos[
                :, None
            ], np.arange(len(merge_pos))
            tokens, ranks = (
                np.where(prefix_mask, values[:, :-1], values[:, 1:])
                for values in (tokens, ranks)
            )
            tokens[rows, merge_pos] = min_ranks
            rows = np.concatenate([rows, rows])
            left_pos = np.concatenate([merge_pos - 1, merge_pos])
            ranks[rows, left_pos] = self._pairs.lookup(
                tokens[rows, left_pos], tokens[rows, left_pos + 1]
            )
        return merged

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Merge a piece too long for any bucket in chunks, with the same result as merging it all at once.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. Each chunk therefore
        overlaps the previous few tokens and is accepted if its first token is unchanged.
        """
        ids: list[int] = []
        cache: dict[bytes, list[int]] = {}
        for offset in range(0, len(piece), _LONG_PIECE_STEP):
            overlap = 4
            while True:
                prefix_length = max(len(ids) - overlap, 0)
                chunk = piece[
                    offset
                    - self._sizes[ids[prefix_length:]].sum() : offset
                    + _LONG_PIECE_STEP
                ]
                if (key := chunk.tobytes()) not in cache:
                    merged = self._merge_rows(chunk[None, :])
                    cache[key] = merged[merged != _PAD].tolist()
                if not prefix_length or cache[key][0] == ids[prefix_length]:
                    break
                overlap *= 2
            ids[prefix_length:] = cache[key]
        return ids


class _MergeTable:
    """An open-addressing hash table mapping a pair of adjacent token IDs to the merged ID, which is also its rank."""

    _EMPTY = np.iinfo(np.int64).min
    _MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = (3 * len(merged) + 1).bit_length()
        self._keys = np.full(2**self._bits, self._EMPTY)
        self._values = np.full(2**self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self._keys[slots] == self._EMPTY
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hashed(left, right)
        slot_keys = self._keys[slots]
        pending = np.arange(len(keys))
        while len(
            pending := pending[
                (slot_keys != keys[pending]) & (slot_keys != self._EMPTY)
            ]
        ):
            slots[pending] = self._next(slots[pending])
            slot_keys = self._keys[slots[pending]]
        return self._values[slots]

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * self._MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
