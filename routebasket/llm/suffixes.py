"""Build, merge and scan sparse suffix arrays within a task.

A *window* is a byte range of the minimum length that counts as a repeat. Suffixes are sampled by minimizer: each
window selects the suffix whose first 32 bytes (its *head*) have the lowest hash. Equal windows therefore select
equal heads at the same offset, so a suffix array of the samples misses no repeat. The consecutive windows that
select the same suffix form its *segment*. Each entry stores a digest of its segment, so most matches are resolved
without rereading the text.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from routebasket.llm import arrays
from routebasket.llm.chunks import Chunk

HEAD_BYTES = 32
POSITION_BITS = 18
SLICE_WINDOWS = 1 << 16
MAX_WINDOW_BYTES = 4096

# A segment's chunk, the start of its first window, its window count, and the suffix's offset within it.
_SEGMENT_FIELDS = [
    ("chunk", "<i8"),
    ("start", "<u4"),
    ("windows", "<u2"),
    ("lead", "<u2"),
]
ENTRY_DTYPE = np.dtype(
    [("head", f"S{HEAD_BYTES}"), ("digest", "<u8"), *_SEGMENT_FIELDS]
)
# ``whole`` marks a full match, whose segments are identical. In a partial match only the heads are known to be equal.
MATCH_DTYPE = np.dtype([*_SEGMENT_FIELDS, ("head_hash", "<i8"), ("whole", "?")])
# Sentinel digest for an entry that represents several distinct segments, all of which have already been reported.
MIXED_DIGEST = 0


def _find_anchors(data: np.ndarray, window: int, head_len: int) -> np.ndarray:
    """Return the start offset of each window's sampled suffix, choosing the leftmost on ties."""
    num_heads = len(data) - head_len + 1
    words = arrays.sliding_uint64_view(data).copy()
    keys = np.zeros(num_heads, np.uint64)
    for shift in range(0, head_len, 8):
        keys += words[shift : shift + num_heads] & np.uint64(
            (1 << 8 * min(head_len - shift, 8)) - 1
        )
        keys *= arrays.GOLDEN_RATIO_64
    keys = keys >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | np.arange(
        num_heads, dtype=np.uint64
    )
    span = 1
    while step := min(span, window - head_len + 1 - span):
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return (keys & np.uint64((1 << POSITION_BITS) - 1)).view(np.int64)


def _sample_suffixes(chunk: Chunk, slice_start: int, window: int) -> np.ndarray:
    """Build the suffix array entries for one slice of a chunk's windows."""
    data = chunk.data[slice_start : slice_start + SLICE_WINDOWS + window - 1]
    head_len = min(HEAD_BYTES, window)
    anchors = _find_anchors(data, window, head_len)
    doc_boundaries = (
        np.unique(
            chunk.offsets[
                (chunk.offsets > slice_start)
                & (chunk.offsets < slice_start + len(data))
            ]
        )
        - slice_start
    )
    crossing_counts = np.minimum(np.diff(doc_boundaries, prepend=0), window - 1)
    crossing_idx = arrays.concat_ranges(
        doc_boundaries - crossing_counts, crossing_counts
    )
    anchors[crossing_idx[crossing_idx < len(anchors)]] = -1
    starts = np.flatnonzero(arrays.run_start_mask(anchors))
    is_valid = anchors[starts] >= 0
    starts, window_counts = (
        starts[is_valid],
        np.diff(starts, append=len(anchors))[is_valid],
    )
    entries = np.zeros(len(starts), ENTRY_DTYPE)
    entries["head"] = (
        sliding_window_view(data, head_len)[anchors[starts]]
        .view(f"S{head_len}")
        .ravel()
    )
    entries["digest"] = arrays.hash_ranges(
        data, starts, window_counts + window - 1
    ) | np.uint64(1)
    entries["chunk"], entries["start"], entries["windows"] = (
        chunk.number,
        slice_start + starts,
        window_counts,
    )
    entries["lead"] = anchors[starts] - starts
    return entries


def _matches(entries: np.ndarray, is_full_match: bool) -> np.ndarray:
    entries = entries[entries["digest"] != MIXED_DIGEST]
    matches = np.zeros(len(entries), MATCH_DTYPE)
    for name, _ in _SEGMENT_FIELDS:
        matches[name] = entries[name]
    matches["whole"] = is_full_match
    if not is_full_match:
        heads = entries["head"].copy().view(np.uint8)
        starts = np.arange(len(entries)) * HEAD_BYTES
        matches["head_hash"] = arrays.hash_ranges(
            heads, starts, np.full(len(entries), HEAD_BYTES)
        ).view(np.int64)
    return matches


def merge_scan(*runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge entries into one suffix array and return it with the matches between adjacent entries.

    Entries with equal segments are full matches. If a head has several distinct segments, one entry per segment is
    a partial match. The array is deduplicated by head, so its size does not depend on how often a passage repeats.
    """
    entries = np.concatenate(runs)
    # The stable sort detects presorted runs and only has to merge them.
    entries = entries.take(np.argsort(entries["head"], kind="stable"))
    is_new_head = arrays.run_start_mask(entries["head"])
    merged = entries.compress(is_new_head)
    head_ids = np.cumsum(is_new_head) - 1
    match_idx = np.flatnonzero(~(is_new_head & np.roll(is_new_head, -1)))
    match_idx = match_idx[
        np.lexsort((entries["digest"][match_idx], head_ids[match_idx]))
    ]
    is_new_segment = arrays.run_start_mask(
        head_ids[match_idx], entries["digest"][match_idx]
    )
    is_mixed = (
        np.bincount(head_ids[match_idx[is_new_segment]], minlength=len(merged)) > 1
    )
    merged["digest"][is_mixed] = MIXED_DIGEST
    full_idx = match_idx[~(is_new_segment & np.roll(is_new_segment, -1))]
    partial_idx = match_idx[is_new_segment & is_mixed[head_ids[match_idx]]]
    return merged, np.concatenate(
        [
            _matches(entries.take(full_idx), True),
            _matches(entries.take(partial_idx), False),
        ]
    )


def build_suffix_array(chunk: Chunk, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's sparse suffix array and the matches within it. Windows never cross document boundaries."""
    slice_starts = range(0, len(chunk.data) - window + 1, SLICE_WINDOWS)
    slice_results = [
        merge_scan(_sample_suffixes(chunk, slice_start, window))
        for slice_start in slice_starts
    ]
    entries, matches = merge_scan(
        np.empty(0, ENTRY_DTYPE), *(entries for entries, _ in slice_results)
    )
    return entries, np.concatenate(
        [matches, *(matches for _, matches in slice_results)]
    )


def context_dtype(window: int) -> np.dtype:
    """Return the dtype of a segment with its text. From the suffix start, ``after`` reads forwards and ``before`` backwards."""
    return np.dtype(
        [
            *_SEGMENT_FIELDS,
            ("after", "u1", (window,)),
            ("before", "u1", (max(window - HEAD_BYTES, 1),)),
        ]
    )


def read_contexts(
    chunk: Chunk,
    window: int,
    starts: np.ndarray,
    window_counts: np.ndarray,
    leads: np.ndarray,
) -> np.ndarray:
    """Read the text of the given segments. Bytes outside a segment are zeroed so that they compress well."""
    contexts = np.zeros(len(starts), context_dtype(window))
    contexts["chunk"], contexts["start"], contexts["windows"], contexts["lead"] = (
        chunk.number,
        starts,
        window_counts,
        leads,
    )
    padded_windows = sliding_window_view(np.pad(chunk.data, window), window)
    before_width = contexts["before"].shape[1]
    contexts["after"] = padded_windows[starts + leads + window] * (
        np.arange(window) < (window_counts + window - 1 - leads)[:, None]
    )
    contexts["before"] = padded_windows[starts + leads][:, ::-1][:, :before_width] * (
        np.arange(before_width) < leads[:, None]
    )
    return contexts


class _SortedRows:
    """Lexicographic ranks of byte strings, with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, rows: np.ndarray) -> None:
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
        mismatches = np.diff(rows[order], axis=0) != 0
        self.common = np.append(
            -1,
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]),
        )
        self.rank = np.argsort(order)
        self.longest = np.maximum(self.common, np.roll(self.common, -1))[self.rank]

    def classes(self, prefix_len: int, indices: np.ndarray) -> np.ndarray:
        """Return a class id for each selected string. Strings with the same first ``prefix_len`` bytes share an id."""
        return np.searchsorted(
            np.flatnonzero(self.common < prefix_len), self.rank[indices], "right"
        )


def find_repeated_windows(contexts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return the ``chunk``, ``start`` and window count of each run of windows shared by two or more segments.

    A window that starts ``lead`` bytes before its suffix is repeated if another segment matches for ``lead`` bytes
    backwards and ``window - lead`` bytes forwards. Two sorts resolve all windows without pairwise comparison.
    """
    after = _SortedRows(contexts["after"])
    before = _SortedRows(contexts["before"])
    leads = contexts["lead"].astype(np.int64)
    min_leads = np.maximum(leads - contexts["windows"] + 1, window - after.longest)
    max_leads = np.minimum(leads, before.longest)
    is_repeated = np.zeros((len(contexts), contexts["before"].shape[1] + 2), bool)
    for lead in range(max_leads.max() + 1):
        candidates = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        composite_keys = after.classes(
            window - lead, candidates
        ) << 32 | before.classes(lead, candidates)
        candidates = candidates[arrays.duplicate_mask(composite_keys)]
        is_repeated[candidates, leads[candidates] - lead] = True
    starts, lengths = arrays.find_true_runs(is_repeated.ravel())
    rows, window_offsets = np.divmod(starts, is_repeated.shape[1])
    return contexts["chunk"][rows], contexts["start"][rows] + window_offsets, lengths
