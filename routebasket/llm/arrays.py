"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(1, 9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every occurrence of a duplicated value."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    block_counts = (lengths + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(0, block_counts)
    blocks = sliding_uint64_view(data)[
        np.repeat(starts, block_counts) + (block_indices << 3)
    ]
    blocks[block_offsets[1:] - 1] &= _LOW_BYTE_MASKS[(lengths - 1) & 7]
    blocks += (block_indices + (seed << 32) + 1).view(np.uint64) * GOLDEN_RATIO_64
    return (
        np.add.reduceat(mix64(blocks), block_offsets[:-1])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )


def lower_and_strip_invisible(texts: pa.Array) -> pa.Array:
    """Lowercase texts and remove Unicode format characters, such as soft hyphens and zero-width spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"\p{Cf}+", "")


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split rows into slices of about ``max_bytes`` of text. A single text is never split, regardless of size."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(run_start_mask(start_offsets // max_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def pack_records(keys: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Group records by key, returning the distinct keys and one binary value per key with its records in input order.

    Shuffling one row per task and key instead of one row per record avoids most of the shuffle cost.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts].astype(np.int64), to_binary_array(
        records.take(order), np.append(starts, len(keys)) * records.itemsize
    )


def unpack_records(packed_records: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Deserialize packed binary values into a single array of records."""
    return np.frombuffer(flatten_bytes(packed_records)[0], dtype)


def groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Lazily yield ``(key, batches)`` for each group in a partition sorted by the integer columns ``keys``."""

    def split_batches_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(batch)]
            ):
                yield tuple(int(column[start]) for column in columns), batch[start:end]

    for key, group in groupby(
        split_batches_by_key(), lambda keyed_batch: keyed_batch[0]
    ):
        yield key, (batch for _, batch in group)
