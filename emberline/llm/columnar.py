"""NumPy and Arrow helpers for processing data within a task, always in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2 * 2**20
MAX_CACHE_BYTES = 24 * 2**20
# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of all the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the number of keys."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], len(keys) > 0])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight exceeds ``limit`` by at most the weight of their last element."""
    boundaries = find_run_boundaries(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, boundaries, boundaries[1:])


def text_cuts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def release_freed_memory() -> None:
    """Release unused memory that the Arrow and NumPy allocators retain from this worker's earlier slices and tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of :func:`sanitize_text` output. No other column is sent to Python."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_cuts(texts):
                release_freed_memory()
                yield func(texts[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.Array, pa.Array], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func(ids, texts)`` over slices of a DataFrame that has exactly those two columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_cuts(batch.column(1)):
                release_freed_memory()
                yield from func(*batch[row_slice].columns)

    return df.mapInArrow(apply, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run of equal keys spans two batches. The caller must bound the run length."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_run_start = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_run_start:
            yield batch[:last_run_start]
        pending = [batch[last_run_start:]]
    yield from pending


class WorkerCache:
    """Memoizes a pure function in each Python worker, using two Arrow arrays of at most ``max_bytes`` in total.

    Workers reuse their copy of a broadcast variable across tasks, so a broadcast empty list serves as the backing
    store. Losing it only affects performance. Frequent keys tend to appear early, so a full cache evicts its newest
    entries.
    """

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._store = SparkSession.active().sparkContext.broadcast([])
        self._max_bytes = max_bytes

    def get(self, keys: pa.Array, compute: Callable[[list], pa.Array]) -> pa.Array:
        """Return the result for each key, calling ``compute`` with the distinct keys that are not cached."""
        encoded_keys = keys.dictionary_encode()
        store = self._store.value
        cached_keys, results = store or (keys[:0], compute([]))
        dictionary_indices = pc.index_in(cached_keys, value_set=encoded_keys.dictionary)
        cache_indices = np.full(len(encoded_keys.dictionary), -1)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        ).to_numpy()

        missing_keys = encoded_keys.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_keys) + np.arange(
            len(missing_keys)
        )
        cached_keys = pa.concat_arrays([cached_keys, missing_keys])
        results = pa.concat_arrays([results, compute(to_python_list(missing_keys))])
        store[:] = cached_keys, results
        while (
            len(store[0]) and sum(column.nbytes for column in store) > self._max_bytes
        ):
            store[:] = [column[: len(column) * 3 // 4] for column in store]
        return results.take(cache_indices).take(encoded_keys.indices)
