"""Arrow row functions hand on their results in small parts."""

import pyarrow as pa

from textlode.functions.batches import in_slices


def test_long_rows_are_handed_on_in_parts():
    texts = pa.array(["x" * 1000] * 100 + [None])
    parts = list(in_slices(iter([texts]), lambda t: list(t.as_py() or ""), pa.list_(pa.string()), most=10_000))
    assert sum(map(len, parts)) == 101 and max(map(len, parts)) <= 10
    assert pa.concat_arrays(parts).to_pylist() == [list(t or "") for t in texts.to_pylist()]


def test_rows_of_several_columns_and_empty_batches():
    pairs = (pa.array([1, 2, 3]), pa.array([10, 20, 30]))
    parts = list(in_slices(iter([pairs, (pa.array([], pa.int64()),) * 2]), lambda a, b: a.as_py() + b.as_py(), pa.int64(), most=1))
    assert [len(p) for p in parts] == [1, 1, 1]
    assert pa.concat_arrays(parts).to_pylist() == [11, 22, 33]
