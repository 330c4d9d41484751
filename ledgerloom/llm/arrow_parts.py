"""Work through Arrow batches in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 23


def text_parts(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PART_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Rows in runs whose texts hold about ``size`` bytes, each with its texts (null ones empty).

    A text is never cut: one that is longer makes a part of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = pc.cumulative_sum(pc.binary_length(texts)).to_numpy()
        first = 0
        while first < len(texts):
            before = int(ends[first - 1]) if first else 0
            stop = max(int(ends.searchsorted(before + size, "right")), first + 1)
            yield batch.slice(first, stop - first), texts.slice(first, stop - first)
            first = stop
