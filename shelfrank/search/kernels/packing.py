"""Serialize arrays into a single binary value, which Spark transfers much faster than rows or lists."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def pack(*arrays: np.ndarray | pa.Array | pa.ChunkedArray) -> pa.Array:
    """Serialize arrays of any type and length into a single-row binary column."""
    combined = (
        array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        for array in arrays
    )
    columns = [pa.ListArray.from_arrays([0, len(array)], array) for array in combined]
    batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def unpack(value: pa.BinaryScalar) -> list[pa.Array]:
    # Arrow's pool retains the previous value's memory; release it so NumPy can use it.
    pa.default_memory_pool().release_unused()
    return [
        column.values
        for column in pa.ipc.open_stream(value.as_py()).read_next_batch().columns
    ]


def batches_to_tables(
    batches: Iterable[pa.RecordBatch], target_rows: float = np.inf
) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately ``target_rows`` rows."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(pending)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices
