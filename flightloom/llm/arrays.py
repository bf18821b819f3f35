"""Vectorised helpers for use inside Spark tasks: ragged arrays, Arrow buffer views, and hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges `[starts[i], starts[i] + lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return runs_from_start_flags(is_run_start)


def runs_from_start_flags(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    (run_starts,) = is_run_start.nonzero()
    return (
        run_starts,
        np.concatenate([run_starts, [len(is_run_start)]])[1:] - run_starts,
    )


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned 64-bit keys and return the sort indices and the sorted keys.

    Sorting values is much faster than `argsort`, so each index is packed below its key's high bits.
    """
    if not len(keys):
        return np.zeros(0, np.int64), keys
    packed = keys - keys.min()
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed <<= np.uint64(64 - int(packed.max() | 1).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sorted_keys = keys.take(order := packed.view(np.int64))
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = sorted_keys.argsort(kind="stable")
        return order[fixup_order], sorted_keys[fixup_order]
    return order, sorted_keys


def common_value_per_run(
    values: np.ndarray, run_starts: np.ndarray, default: np.generic
) -> np.ndarray:
    """Return each run's value if all its elements are equal, otherwise `default`."""
    run_min = np.minimum.reduceat(values, run_starts)
    return np.where(
        run_min == np.maximum.reduceat(values, run_starts), run_min, default
    )


def equi_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `i`, `j` with `left[i] == right[j]`. Join keys must be small non-negative integers."""
    counts = np.bincount(right, minlength=left.max(initial=0) + 1)
    return (
        lengths_to_parent_indices(counts[left]),
        np.argsort(right)[
            concat_ranges(lengths_to_offsets(counts)[left], counts[left])
        ],
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = _combine_chunks(values.cast(pa.large_binary()))
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `numbers` into one binary value, which Spark moves without per-element overhead."""
    numbers = np.ascontiguousarray(numbers)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * numbers.itemsize),
        pa.py_buffer(numbers.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and its offsets. Inverse of `pack`."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_narrow(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `pack`, but downcast integers to the smallest dtype that fits, unless any is negative."""
    if numbers.dtype.kind in "iu" and numbers.min(initial=0) >= 0:
        numbers = numbers.astype(np.min_scalar_type(numbers.max(initial=0)), copy=False)
    return pack(numbers, offsets)


def unpack_narrow(
    values: pa.Array | pa.ChunkedArray, offsets: np.ndarray, dtype: type
) -> np.ndarray:
    """Unpack non-empty `pack_narrow` values, possibly of mixed widths, given their element `offsets`."""
    counts = np.diff(offsets)
    numbers = np.empty(offsets[-1], dtype)
    widths = pc.binary_length(values).to_numpy() // counts
    for width in np.unique(widths):
        mask = widths == width
        packed_dtype = dtype if width == numbers.itemsize else f"u{width}"
        if mask.all():
            return unpack(values, packed_dtype)[0].astype(dtype, copy=False)
        numbers[mask.repeat(counts)] = unpack(values.filter(mask), packed_dtype)[0]
    return numbers


def lists(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `elements` and their `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def flatten_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into elements and offsets, treating null lists as empty. Inverse of `lists`."""
    values = _combine_chunks(values)
    return values.flatten().to_numpy(), lengths_to_offsets(
        values.value_lengths().fill_null(0).to_numpy()
    )


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of segments totalling at most `chunk_size` elements. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive texts in chunks of about `chunk_bytes` bytes to bound a task's temporary arrays."""
    return (
        texts[chunk] for chunk in chunk_slices(flatten_bytes(texts)[1], chunk_bytes)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield each group of a partition already sorted by `key`. Much cheaper than `applyInArrow` for small groups."""
    current_key, group_batches = None, []
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, length in zip(*runs(keys), strict=True):
            if group_batches and keys[start] != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            current_key = keys[start]
            group_batches.append(batch.slice(start, length))
    if group_batches:
        yield pa.Table.from_batches(group_batches)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(_HASH_MULTIPLIER)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every `window_size` consecutive hashes by recursive doubling."""
    if len(hashes) < window_size:
        return hashes[:0]
    if window_size == 1:
        return hashes
    half_size = window_size // 2
    half_hashes = rolling_hashes(hashes, half_size)
    window_hashes = half_hashes[:-half_size] * np.uint64(
        pow(_HASH_MULTIPLIER, half_size, 2**64)
    )
    window_hashes += half_hashes[half_size:]
    if window_size % 2:
        window_hashes = window_hashes[:-1]
        window_hashes *= np.uint64(_HASH_MULTIPLIER)
        window_hashes += hashes[window_size - 1 :]
    return window_hashes


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing only the upper 32 bits.

    Identical windows select the same element regardless of position, and adjacent windows usually share a minimizer.
    """
    if len(hashes) < window_size:
        return np.zeros(0, np.int64)
    window_min = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        span += step
    return (window_min & np.uint64(0xFFFFFFFF)).view(np.int64)


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
