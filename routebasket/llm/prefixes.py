"""Prefix filtering with token combinations: any two similar sets share a signature (Wang et al., SIGMOD 2016).

All sets sort their tokens in one global order, rarest frequency class first. A rare token is a signature by itself.
A frequent token would generate too many candidates, so its class is partitioned into groups, and the signatures are
the k-combinations of each group's tokens. A set that shares no combination is missing at least ``n - k + 1`` of a
group's ``n`` tokens. The prefix is extended until these counts sum to more than a matching set can be missing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from routebasket.llm.arrays import run_start_mask

# The highest frequency rank of each class but the last. Class 0 holds tokens that occur in only one document.
CLASS_MAX_RANKS = (0, 1, 2, 3, 4, 5, 8, 11, 14, 17, 20, 23)
# Tokens per signature by class: one for a document frequency of up to 32, two up to 2,048, and three beyond.
COMBINATION_SIZES = np.array([1, 1, 1, 1, 1, 1, 2, 2, 3, 3, 3, 3, 3])
# The number of groups per class is chosen so that set size / groups is between this value and twice this value.
TOKENS_PER_GROUP = 4


def _group_bits(set_size: int) -> int:
    return max((set_size // TOKENS_PER_GROUP).bit_length() - 1, 0)


def _extended_prefix(
    tokens: np.ndarray, classes: np.ndarray, min_coverage: int, group_bits: int
) -> list[np.ndarray]:
    is_group_start = run_start_mask(
        classes, tokens >> np.uint64(1) >> np.uint64(63 - group_bits)
    )
    positions = np.arange(len(tokens))
    sizes = COMBINATION_SIZES[classes]
    coverage = np.cumsum(
        positions - np.maximum.accumulate(positions * is_group_start) >= sizes - 1
    )
    prefix_length = min(np.searchsorted(coverage, min_coverage) + 1, len(tokens))
    signatures = [
        tokens[:prefix_length][
            (sizes[:prefix_length] == 1) & (classes[:prefix_length] > 0)
        ]
    ]
    group_starts = np.flatnonzero(
        is_group_start[:prefix_length] & (sizes[:prefix_length] > 1)
    ).tolist()
    for start, end in zip(
        group_starts, [*group_starts[1:], prefix_length], strict=False
    ):
        if end - start >= sizes[start]:
            signatures.append(
                np.array(list(combinations(tokens[start:end], sizes[start]))).sum(
                    axis=1
                )
            )
    if coverage[-1] < min_coverage:
        # Even the full set does not reach the required coverage. This only matters if the same is true of the
        # matching set, in which case both fall back to single-token signatures.
        signatures.append(tokens[:min_coverage][classes[:min_coverage] > 0])
    return signatures


def compute_signatures(
    tokens: np.ndarray, ranks: np.ndarray, percent: int
) -> np.ndarray:
    """Return the signatures of a sorted token set for a Jaccard similarity threshold of ``percent``."""
    min_match_size = -(-percent * len(tokens) // 100)
    min_coverage = len(tokens) - min_match_size + 1
    if not len(tokens) or len(tokens) - np.count_nonzero(ranks) >= min_coverage:
        return tokens[:0]
    classes = np.searchsorted(CLASS_MAX_RANKS, ranks)
    order = np.argsort(classes, kind="stable")
    # Both sets of a pair must use the same grouping, that of the smaller set, so cover every size it could have.
    bit_widths = range(_group_bits(min_match_size), _group_bits(len(tokens)) + 1)
    signatures = [
        part
        for bits in bit_widths
        for part in _extended_prefix(tokens[order], classes[order], min_coverage, bits)
    ]
    return np.unique(np.concatenate(signatures))
