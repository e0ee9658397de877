"""NumPy and Arrow helpers for code that runs on executors.

A ragged array is stored as a flat array plus ``offsets``: row ``n`` is ``flat[offsets[n] : offsets[n + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of roughly this many bytes so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**18
_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within that row, given a ragged array's row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine several hash columns into one hash per row. The result depends on column order."""
    combined = np.zeros(len(hashes[0]), np.uint64)
    for values in hashes:
        combined *= np.uint64(_HASH_BASE)
        combined += values
    return splitmix64(combined)


def span_hasher(symbols: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the 64-bit Karp-Rabin hash of ``symbols[start:end]`` in O(1) per span."""
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.add(symbols, np.uint64(1), out=prefix_sums[1:])
    prefix_sums *= powers
    np.cumsum(prefix_sums, out=prefix_sums)
    # Make hashes position-independent: scale each span to the highest power, then cancel it with its modular inverse.
    inverse_power = np.uint64(pow(_HASH_BASE, -len(symbols), 2**64))
    return lambda start, end: splitmix64(
        (prefix_sums[end] - prefix_sums[start])
        * powers[len(symbols) - start]
        * inverse_power
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array as a ragged byte array, without copying the data."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a ragged array of Unicode code points."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each no larger than ``target_size`` plus the size of its last row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of roughly ``target_bytes`` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    target_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply ``func`` slice by slice so that working memory scales with the longest text, not the batch size."""
    return pa.concat_arrays(
        [func(texts[text_slice]) for text_slice in text_slices(texts, target_bytes)]
    )
