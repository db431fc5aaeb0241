"""Utilities for running NumPy code over Arrow batches of text in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLICE_SIZE = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """Create a numeric view of a string or binary array. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> "Ragged":
        """Create a ragged array from a numeric Arrow list array. Nulls become empty rows."""
        return cls.of_lengths(
            array.flatten().to_numpy(zero_copy_only=False), sizes_of(array)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def sums(self) -> np.ndarray:
        non_empty = self.lengths > 0
        totals = np.zeros(len(self))
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def to_bytes(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def sizes_of(array: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or the length of each list; 0 for nulls."""
    is_list = pa.types.is_list(array.type) or pa.types.is_large_list(array.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(array)
        .fill_null(0)
        .to_numpy()
    )


def bounded_spans(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges with a total size of at most `limit`. An oversized row is yielded alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield start, stop
        start = stop


def slice_batches(batches: Iterable[Rows], column: str | None = None) -> Iterator[Rows]:
    """Split arrays or record batches into slices of about `SLICE_SIZE`. Record batches are sized by `column`."""
    for batch in batches:
        for start, stop in bounded_spans(
            sizes_of(batch[column] if column else batch), SLICE_SIZE
        ):
            yield batch.slice(start, stop - start)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by `key` so that no group spans two batches. Groups must be of bounded size."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = int(run_starts(batch[key].to_numpy())[-1])
        if last_group_start:
            yield batch.slice(0, last_group_start)
        remainder = batch.slice(last_group_start)
    if remainder is not None:
        yield remainder


def find_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `query_keys` found in `sorted_keys`, and the index of each match in `sorted_keys`."""
    if not len(sorted_keys):
        return np.zeros(len(query_keys), bool), np.zeros(0, np.int64)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    is_present = sorted_keys[indices] == query_keys
    return is_present, indices[is_present]


def broadcast_cached(value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(value)}
    )

    def get_value() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    return get_value


def apply_sliced(
    state: T,
    func: Callable[[T, pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
) -> Column:
    """Apply `func(state, slice)` to a column as an Arrow UDF, broadcasting `state` with `broadcast_cached`."""
    get_state = broadcast_cached(state)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in slice_batches(batches):
            yield func(get_state(), batch_slice)

    return F.arrow_udf(apply, return_type)(column)
