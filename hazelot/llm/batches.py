"""Vectorized processing of text batches on executors.

A *ragged array* is a flat array of items plus ``offsets``: row i holds ``items[offsets[i]:offsets[i + 1]]``.
"""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hazelot.llm.frames import text_or_empty

Made = TypeVar("Made")
BatchFunction = Callable[[pa.Array], pa.Array]

# Target slice size, which bounds memory usage per task. A text larger than this gets its own slice.
SLICE_BYTES = 3 * 2**20


def cache_per_worker(factory: Callable[[], Made]) -> Callable[[], Made]:
    """Wrap ``factory`` so that each Python worker calls it once and caches the result across tasks."""
    cache_broadcast = SparkSession.active().sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Made:
        cache = cache_broadcast.value
        if "made" not in cache:
            cache["made"] = pickle.loads(cache["recipe"])()
        return cache["made"]

    return get_or_create


def sanitize_utf8(text: Column | str) -> Column:
    """Make ``text`` safe to read in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def map_slices(
    column: Column, factory: Callable[[], BatchFunction], sql_type: str
) -> Column:
    """Apply the batch function returned by ``factory`` to slices of a non-null string or binary ``column``."""
    get_batch_fn = cache_per_worker(factory)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_row_slices(batch):
                yield get_batch_fn()(batch[row_slice])
            # Workers are reused across tasks and would otherwise retain their peak memory allocation.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    return arrow_udf(process_batches, sql_type)(column)


def iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of approximately `SLICE_BYTES` each."""
    _, offsets = to_ragged(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_ragged(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """View a non-null string or binary array as a ragged array of ``dtype``, without copying the items."""
    if len(values) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, byte_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    items = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return items, (byte_offsets - byte_offsets[0]).astype(np.int64) // items.itemsize


def from_ragged(
    items: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """View a ragged array as a binary or string array."""
    byte_offsets = (
        pa.array(offsets * items.itemsize, pa.int64()).cast(pa.int32()).buffers()[1]
    )
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, byte_offsets, pa.py_buffer(items)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather_and_concat(
    lookup_table: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather byte strings from ``lookup_table`` at the ragged ``indices`` and concatenate them per row."""
    data, byte_offsets = to_ragged(lookup_table.take(indices))
    return from_ragged(data, byte_offsets[offsets])


def dictionary_encode_parts(
    parts: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode split texts, returning the dictionary and a ragged array of indices for non-empty parts."""
    flat_parts = parts.flatten()
    non_empty_mask = pc.binary_length(flat_parts).to_numpy() > 0
    encoded = flat_parts.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty_mask],
        sizes_to_offsets(non_empty_mask)[parts.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
