"""A pair of blocked Bloom filters for detecting candidate duplicate hashes.

Each hash sets a few bits in one 64-bit word. Bits already set in the *once* filter are also set in the *twice*
filter, so a duplicate hash always matches the *twice* filter and a unique hash rarely does. Independently built
pairs are merged with ``twice = twice_a | twice_b | (once_a & once_b)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, call_function, col, lit, pmod, shiftright

from routebasket.llm.arrays import pack_records, run_start_mask, unpack_records
from routebasket.llm.documents import map_groups
from routebasket.operators.partitioning import skew_aware_join
from routebasket.sources.storage import materialize

HASHES_PER_WORD = 4
# Each of these six-bit hash fields selects a bit within a word; the remaining high bits select the word.
BIT_INDEX_SHIFTS = (0, 6, 12, 18)
WORD_SHIFT = 24
PAGE_WORDS = 1 << 14
UPDATE_DTYPE = np.dtype([("word", "<u2"), ("once", "<i8"), ("twice", "<i8")])


def _word_and_mask(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in BIT_INDEX_SHIFTS]
    )
    return (hashes >> WORD_SHIFT) % words, mask


def _word_and_mask_columns(hashes: Column, words: int) -> tuple[Column, Column]:
    one = lit(1).cast("long")
    bits = [
        call_function("shiftleft", one, shiftright(hashes, shift).bitwiseAND(63))
        for shift in BIT_INDEX_SHIFTS
    ]
    return pmod(shiftright(hashes, WORD_SHIFT), lit(words)), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _merge(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries with the same word index by pairwise reduction."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    once = once[order]
    twice = twice[order]
    while not (is_run_start := run_start_mask(word_idx)).all():
        positions = np.arange(len(word_idx))
        is_left = (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
        right_idx = positions[~is_left]
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        word_idx = word_idx[is_left]
        once = once[is_left]
        twice = twice[is_left]
    return word_idx, once, twice


def _build_local_filters(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_idx, mask = _word_and_mask(batch[0].to_numpy(), words)
        word_idx, once, twice = _merge(word_idx, mask, np.zeros_like(mask))
        updates = np.rec.fromarrays(
            [word_idx % PAGE_WORDS, once, twice], dtype=UPDATE_DTYPE
        )
        yield pa.record_batch(
            list(pack_records(word_idx // PAGE_WORDS, updates)), ["page", "updates"]
        )


def _merge_page(key: tuple, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    page = np.empty(0, UPDATE_DTYPE)
    for batch in batches:
        entries = np.concatenate([page, unpack_records(batch["updates"], UPDATE_DTYPE)])
        page = np.rec.fromarrays(
            _merge(entries["word"], entries["once"], entries["twice"]),
            dtype=UPDATE_DTYPE,
        )
    page = page[page["twice"] != 0]
    return pa.record_batch(
        {
            "word": page["word"].astype(np.int64) + key[0] * PAGE_WORDS,
            "twice": page["twice"].copy(),
        }
    )


def find_candidate_duplicates(
    df: DataFrame, hash_col: str, max_broadcast_bytes: int
) -> DataFrame:
    """Return the rows whose 64-bit hash in ``hash_col`` is duplicated, with a false positive rate under 1%.

    ``df`` should be materialized. The filters are sized from its row count and merged page by page. If the *twice*
    filter fits in ``max_broadcast_bytes``, it is broadcast so that rows are filtered without a shuffle; otherwise it
    is materialized and joined.
    """
    words = 1 + df.count() // HASHES_PER_WORD
    local_filters_df = df.select(hash_col).mapInArrow(
        partial(_build_local_filters, words), "page long, updates binary"
    )
    twice_filter_df = map_groups(
        local_filters_df, ("page",), _merge_page, "word long, twice long"
    )
    if 8 * words > max_broadcast_bytes:
        word_idx, mask = _word_and_mask_columns(col(hash_col), words)
        joined_df = skew_aware_join(
            df.withColumn("word", word_idx), materialize(twice_filter_df), "word"
        )
        return joined_df.filter(col("twice").bitwiseAND(mask) == mask).select(
            *df.columns
        )

    sparse_filter = twice_filter_df.toArrow()
    dense_filter = np.zeros(words, np.int64)
    dense_filter[sparse_filter["word"].to_numpy()] = sparse_filter["twice"].to_numpy()
    broadcast_filter = df.sparkSession.sparkContext.broadcast(dense_filter)

    def might_be_duplicate(hashes: pa.Array) -> pa.Array:
        word_idx, mask = _word_and_mask(hashes.to_numpy(), words)
        return pa.array(broadcast_filter.value[word_idx] & mask == mask)

    return df.filter(arrow_udf(might_be_duplicate, "boolean")(hash_col))
