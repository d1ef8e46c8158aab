"""Int8-quantized vectors (sketches): accurate enough for candidate search, at a fraction of the shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.llm.arrays import to_bytes_and_offsets, lengths_to_offsets

_MAX_QUANTIZED_VALUE = 127


def quantize_vector(vector_col: str) -> Column:
    """Quantize a finite, non-zero vector to int8, scaling by its largest absolute component and rounding."""

    @F.arrow_udf("binary")
    def sketch(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        values = vectors.flatten().cast(pa.float64()).to_numpy()
        max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
        quantized = np.rint(values / max_abs * _MAX_QUANTIZED_VALUE).astype(np.int8)
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(quantized),
        ]
        return pa.Array.from_buffers(pa.binary(), len(vectors), buffers)

    return sketch(vector_col)


def to_unit_vectors(table: pa.Table, dtype: type = np.float32) -> np.ndarray:
    """Decode the `sketch` column into unit vectors. All sketches must have the same length."""
    quantized = _to_int8_matrix(table).astype(dtype)
    return quantized / np.linalg.norm(quantized, axis=1, keepdims=True)


def max_angle_errors(table: pa.Table) -> np.ndarray:
    """Return the maximum angle between each sketch and its vector, given a rounding error of up to 0.5 per component."""
    quantized = _to_int8_matrix(table).astype(np.float64)
    return np.arcsin(
        np.minimum(
            0.5 * np.sqrt(quantized.shape[1]) / np.linalg.norm(quantized, axis=1), 1
        )
    )


def min_sketch_cosine(table: pa.Table, threshold: float) -> float:
    """Return a lower bound on the cosine similarity of two sketches whose original vectors meet `threshold`."""
    return float(
        np.cos(min(np.arccos(threshold) + 2 * max_angle_errors(table).max(), np.pi))
    )


def _to_int8_matrix(table: pa.Table) -> np.ndarray:
    return (
        to_bytes_and_offsets(table["sketch"].combine_chunks())[0]
        .view(np.int8)
        .reshape(table.num_rows, -1)
    )
