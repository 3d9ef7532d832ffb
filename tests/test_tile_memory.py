"""Test how much memory a tile retains after being built from record batches."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfrank.search.kernels.tile import Tile


def generate_record_batches(num_cells):
    ids = np.arange(num_cells) // 10
    offsets = np.arange(0, num_cells + 1, 10)
    rng = np.random.default_rng(0)
    features = rng.integers(0, 500, num_cells)
    weights = rng.random(num_cells)
    entries = pa.StructArray.from_arrays([features, weights], ["feature", "weight"])
    flat_columns = {
        "entries": entries,
        "cell_id": ids,
        "cell_feature": features,
        "cell_weight": weights,
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    yield pa.record_batch(
        list_columns
        | {"id": ids[::10], "barred": pa.ListArray.from_arrays(0 * offsets, ids[:0])}
    )


def test_tile_memory_per_cell_is_bounded():
    Tile(generate_record_batches(10))
    tracemalloc.start()
    try:
        tile = Tile(generate_record_batches(200_000))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert tile.target_count == tile.query_count == 20_000
    assert retained_bytes < 2 * 24 * 200_000
