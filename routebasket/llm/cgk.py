"""Approximate substring matching of short texts in long documents.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the
current character, and a random bit indexed by step and character decides whether to advance. Two walks misaligned
by an edit quickly resynchronize, so a small edit distance maps to a small Hamming distance. Sampling coordinates of
the embedding then gives a locality-sensitive hash (LSH), which is repeated with independent walks.

An item-sized window starts at every word of a document. Coordinates are only sampled from the start of the window,
so only that prefix is embedded. To compensate, each item is also embedded from each of its later words (as in
EmbedJoin+, Zhang and Zhang, 2017), so that any lightly edited substring of a copy can produce a match.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routebasket.llm import arrays

SPACE = 32
# Maximum number of window bytes a walk reads. Shorter items use the next lower power of two.
MAX_WALK_BYTES = 32
SAMPLE_FRACTION = 0.8
KEY_SHIFT = 16
# A bitmap prefilter on the keys rejects most windows before the table lookup.
MIN_PREFILTER_BITS = 1 << 22
PREFILTER_BITS_PER_KEY = 16

_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
# Non-ASCII word separators, such as non-breaking spaces, dashes and curly quotes.
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]+"


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, remove punctuation and end each word with one space. Return the bytes and offsets."""
    cleaned = pc.replace_substring_regex(
        arrays.lower_and_strip_invisible(texts), _NON_ASCII_SEPARATORS, " "
    )
    data, offsets = arrays.flatten_bytes(pc.binary_join_element_wise(cleaned, "", " "))
    data = np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACE), np.uint8)
    extra_spaces = np.flatnonzero((data == SPACE) & np.roll(data == SPACE, 1))
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return word start offsets. Every character of 3+ bytes starts a word, since such scripts often lack spaces."""
    return np.flatnonzero(np.roll(data == SPACE, 1) | (data >= 0xE0))


def gather_window_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Gather the leading bytes of each window into a matrix whose row ``i`` holds byte ``i`` of every window."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, MAX_WALK_BYTES)), MAX_WALK_BYTES
    )
    return np.ascontiguousarray(windows[starts].T)


class SampledWalk:
    """An LSH function made of one CGK random walk and a random sample of its output coordinates.

    Attributes:
        moves_on: Whether the walk advances after emitting a byte, indexed by step and byte.
        weights: Contribution of an emitted byte to the hash key, indexed by step and byte. Zero for unsampled steps.
    """

    def __init__(self, prefix_len: int, rng: np.random.Generator) -> None:
        self.reach = prefix_len
        num_steps = prefix_len + prefix_len // 2
        self.moves_on = rng.random((num_steps, 256)) < 0.5
        is_sampled = rng.permutation(num_steps) < SAMPLE_FRACTION * num_steps
        self.weights = rng.integers(0, 1 << 40, (num_steps, 256)) * is_sampled[:, None]
        # Collapse all steps on one byte into one lookup: summed weights in the high bits, step count * 256 in the low bits.
        table = np.zeros((num_steps + 1, 256), np.int64)
        for step in reversed(range(num_steps)):
            table[step] = (
                (self.weights[step] << KEY_SHIFT)
                + 256
                + np.where(self.moves_on[step], 0, table[step + 1])
            )
        self._table = table.ravel()

    def keys(self, columns: np.ndarray) -> np.ndarray:
        """Hash the sampled coordinates of each window returned by ``gather_window_bytes``."""
        state = np.zeros(columns.shape[1], np.int64)
        for column in columns[: self.reach]:
            state += self._table.take(state.astype(np.uint16) | column, mode="wrap")
        return state >> KEY_SHIFT


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


class HashTable:
    """A single LSH table that indexes item windows by their hash keys under one sampled walk."""

    def __init__(
        self,
        walk: SampledWalk,
        columns: np.ndarray,
        item_ids: np.ndarray,
        item_offsets: np.ndarray,
    ) -> None:
        keys = walk.keys(columns)
        order = np.lexsort((item_offsets, item_ids, keys))
        order = order[arrays.run_start_mask(keys[order], item_ids[order])]
        self.walk, self.keys = walk, keys[order]
        self.items, self.shifts = (
            _downcast(values[order]) for values in (item_ids, item_offsets)
        )
        prefilter = np.zeros(
            max(MIN_PREFILTER_BITS, PREFILTER_BITS_PER_KEY << len(keys).bit_length()),
            bool,
        )
        prefilter[keys % len(prefilter)] = True
        self._sieve = np.packbits(prefilter, bitorder="little")

    def collisions(self, columns: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row per hash collision: the window start, the item, and the offset within the item."""
        keys = self.walk.keys(columns)
        prefilter_bytes = self._sieve.take(keys >> 3 & len(self._sieve) - 1)
        hits = np.flatnonzero(prefilter_bytes >> (keys.astype(np.uint8) & 7) & 1)
        lo, hi = (
            np.searchsorted(self.keys, keys[hits], side) for side in ("left", "right")
        )
        entries = arrays.concat_ranges(lo, hi - lo)
        return np.column_stack(
            [
                np.repeat(starts[hits], hi - lo),
                self.items[entries],
                self.shifts[entries],
            ]
        )


def collisions(
    tables: Sequence[HashTable], data: np.ndarray, batch_size: int = 1 << 14
) -> np.ndarray:
    """Probe all tables with every window of normalized text and return the distinct collisions in text order."""
    results = [np.empty((0, 3), np.int64)]
    starts = find_word_starts(data)
    for i in range(0, len(starts), batch_size):
        batch_starts = starts[i : i + batch_size]
        columns = gather_window_bytes(
            data[batch_starts[0] : batch_starts[-1] + MAX_WALK_BYTES],
            batch_starts - batch_starts[0],
        )
        results += [table.collisions(columns, batch_starts) for table in tables]
    return np.unique(np.concatenate(results), axis=0)


def bounded_edit_distance(pattern: bytes, text: bytes, max_distance: int) -> int | None:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, or ``None`` above ``max_distance``."""
    if pattern in text:
        return 0
    # Pigeonhole filter: each edit affects at most one 4-byte chunk of the pattern.
    if (
        sum(pattern[i : i + 4] not in text for i in range(0, len(pattern), 4))
        > max_distance
    ):
        return None
    # Myers' (1999) bit-vector algorithm, storing a whole column of the edit distance matrix in one integer.
    # vp/vn and hp/hn are the positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp = full_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for byte in text:
        d0 = (((match_masks[byte] & vp) + vp) ^ vp | match_masks[byte] | vn) & full_mask
        hp, hn = vn | full_mask ^ (d0 | vp), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1
    return min_distance if min_distance <= max_distance else None
