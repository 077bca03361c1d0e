"""Arrow batches cut into parts of bounded text size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text whose intermediate results are in a task's memory at once; a longer text is a part of its own.
PART_BYTES = 2_000_000


def parts_by_size(batch: pa.RecordBatch, column: int, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts in ``column`` add up to about ``part_bytes``."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // part_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)
