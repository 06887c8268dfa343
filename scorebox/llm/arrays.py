"""Task-local helpers for ragged arrays, stored as a flat NumPy array plus the ``offsets`` that delimit its segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Process texts in slices of about this size to limit the size of a task's temporary arrays.
SLICE_BYTES = 2 << 20
# Number of spans hashed per batch, chosen to keep the working set in the CPU cache.
_SPAN_BATCH_SIZE = 8192


def release_memory() -> None:
    """Release unused Arrow and C allocator memory, which an idle Python worker would otherwise hold indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true flags. Runs never cross a segment boundary."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[:-1] & flags[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(flags & ~continues_run[:-1])
    return starts, np.flatnonzero(flags & ~continues_run[1:]) + 1 - starts


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``target_bytes`` each. Oversized values are never split."""
    _, offsets = flatten_bytes(values)
    split_points = [
        *np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1)).tolist(),
        len(values),
    ]
    return map(slice, split_points[:-1], split_points[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def view_sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the integers starting at each element of the zero-padded array."""
    padded = np.concatenate([data, np.zeros(8, data.dtype)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(data.itemsize,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    integers = view_sliding_integers(data, "<u8")
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        lane_counts = (lengths[batch] + 7) // 8
        span_ids, lane_ids = expand_segment_indices(lane_counts)
        remaining_bytes = lengths[batch][span_ids] - 8 * lane_ids
        values = integers[starts[batch][span_ids] + 8 * lane_ids] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).astype(np.uint64)
        hashes[batch] = sum_segments(
            mix64(mix64(values) + remaining_bytes.astype(np.uint64)),
            sizes_to_offsets(lane_counts),
        )
    return hashes


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    weights = np.exp(values - values.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)
