"""Row functions over Arrow batches whose Python objects stay small, however long the rows are."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Ship these helpers by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of input whose results are held as Python objects at once.
SLICE_BYTES = 1 << 20


def in_slices(batches: Iterator, row: Callable, kind: pa.DataType, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """`row` applied to each row of arrays (or tuples of arrays), handed on after every `most` bytes of input."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        rows = len(columns[0])
        step = max(1, int(most * rows // max(1, sum(c.nbytes for c in columns))))
        for start in range(0, rows, step):
            yield pa.array([row(*values) for values in zip(*(c.slice(start, step) for c in columns), strict=True)], kind)
