"""Arrow batches in small slices, so that a Python worker holds few texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 256


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most ``rows``; empty ones are left out."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def strings(texts: pa.Array, rows: int = ROWS) -> Iterator[str | None]:
    """The Python values of an array, converted a slice at a time."""
    for start in range(0, len(texts), rows):
        yield from texts.slice(start, rows).to_pylist()
