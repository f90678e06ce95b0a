"""Vectors in Arrow batches, shared by the embedding operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of ``batch``, in order, by the length of the lists in its last column."""
    lengths = np.diff(batch.column(batch.num_columns - 1).offsets.to_numpy())
    for length in np.unique(lengths):
        chosen = np.flatnonzero(lengths == length)
        yield int(length), batch if len(chosen) == len(lengths) else batch.take(pa.array(chosen))
