"""NumPy and Arrow helpers for processing a task's documents as flat arrays with offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 << 20
SPANS_TYPE = "array<struct<start: long, length: long>>"

# Hashing makes many passes over its input, so it works on chunks that fit in the CPU cache.
_CACHE_ITEMS = 1 << 14

# SplitMix64 generator constants.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any half-open interval."""
    max_ends = np.zeros(size, np.uint32)
    np.maximum.at(max_ends, starts, ends.astype(np.uint32))
    return np.maximum.accumulate(max_ends, out=max_ends) > np.arange(
        size, dtype=np.uint32
    )


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return each document's maximal runs of true values as ``SPANS_TYPE``, and their total length."""
    bounds = np.union1d(np.flatnonzero(mask[1:] != mask[:-1]) + 1, offsets)
    is_span = mask[bounds[:-1]]
    starts = bounds[:-1][is_span]
    lengths = np.diff(bounds)[is_span]
    span_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays([relative_starts, lengths], ["start", "length"])
    return pa.ListArray.from_arrays(span_offsets, spans), np.diff(
        lengths_to_offsets(lengths)[span_offsets]
    )


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit values; each salt gives a different bijection."""
    mixed = values + np.uint64((salt + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` hashes by repeatedly doubling the span."""
    result = np.empty(max(len(hashes) - width + 1, 0), np.uint64)
    for start in range(0, len(result), _CACHE_ITEMS):
        chunk = hashes[start : start + _CACHE_ITEMS + width - 1]
        span = 1
        while span < width:
            step = min(span, width - span)
            span += step
            combined = chunk[:-step] * np.uint64(span * _GOLDEN_GAMMA % 2**64 | 1)
            combined ^= combined >> 32
            combined += chunk[step:]
            chunk = combined
        result[start : start + _CACHE_ITEMS] = chunk
    return result


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, which must not contain nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``items`` at ``offsets``, given in items rather than bytes."""
    byte_offsets = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(items)]
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is less than ``limit``."""
    slice_starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches into chunks of about ``BATCH_BYTES`` of ``column`` to bound task memory."""
    for batch in batches:
        _, offsets = flat_bytes(batch[column])
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(np.diff(offsets), BATCH_BYTES)
        )
