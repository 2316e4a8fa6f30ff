"""Arrow batches cut to a bounded amount of text, for functions that run in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def text_offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of a string column's values, one more than it has rows."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1] or b"\0" * 8, kind)
    return offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)


def small_batches(batches: Iterable[pa.RecordBatch], size: int,
                  column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or of one longer text."""
    for batch in batches:
        ends, first = text_offsets(batch.column(column)), 0
        while first < len(batch):
            last = int(np.searchsorted(ends, ends[first] + size, side="right")) - 1
            last = min(max(last, first + 1), len(batch))
            yield batch.slice(first, last - first)
            first = last
