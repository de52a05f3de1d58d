"""Words of a batch of texts as 64-bit hashes, computed column-wise in Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, so that a batch of very long texts needs no more memory than others.
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, clean: Callable[[pa.Array], pa.Array] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """`(hashes, starts)`: text i's words are `hashes[starts[i]:starts[i + 1]]`; a null text has none.

    Words are separated by space, tab and line ends. `clean` changes the distinct words before they
    are hashed; words that it empties are left out.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    coded = parts.flatten().dictionary_encode()
    distinct = clean(coded.dictionary) if clean else coded.dictionary
    codes = coded.indices.to_numpy()
    empty = pc.equal(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    kept = ~empty[codes]
    owner = np.repeat(np.arange(len(counts)), counts)[kept]
    return hashes[codes[kept]], np.searchsorted(owner, np.arange(len(counts) + 1))
