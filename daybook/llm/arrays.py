"""NumPy views of Arrow batches, for vectorized text processing without per-character loops.

A batch of texts is stored as one flat array plus row offsets, ``bounds``: row ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 1 << 20
# Per-row overhead added to the text size, so that a batch of empty texts is also bounded.
_ROW_BYTES = 256


def split_batches(batches: Batches, target_bytes: int = MEGABYTE) -> Batches:
    """Split batches into slices of about ``target_bytes`` of ``text`` to limit task memory. Texts are never split."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        splits = np.flatnonzero(np.diff(ends // target_bytes)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *splits.tolist(), len(batch)])
            if end > start
        )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row bounds of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow binary array with one value per row."""
    offsets = pa.array(bounds * flat.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(flat)]
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), flat)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the strings at the given byte ranges, which must be sorted and non-overlapping."""
    bounds = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return (
        to_binary_array(data, bounds)
        .take(np.arange(0, 2 * len(starts), 2))
        .view(pa.string())
    )


def byte_classes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class (0 to 255) of each UTF-8 byte. Each distinct character is classified once."""
    classes = np.array(
        [classify(chr(code)) for code in range(128)] + [0] * 128, np.uint8
    )[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    codes, inverse = distinct(code_points(data[non_ascii]))
    code_classes = np.array(
        [classify(chr(code)) for code in codes.to_pylist()], np.uint8
    )
    widths = np.searchsorted([0x80, 0x800, 0x10000], codes.to_numpy(), side="right") + 1
    classes[non_ascii] = np.repeat(code_classes[inverse], widths[inverse])
    return classes


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def distinct(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of appearance, and the inverse indices. Uses hashing instead of sorting."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row of each group of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_row_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_bounds(lengths)[row_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash values to deterministic pseudo-random 64-bit integers with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) * 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
