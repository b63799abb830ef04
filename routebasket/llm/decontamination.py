"""Detect and remove documents that contain exact or approximate matches of benchmark items."""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from routebasket.llm import arrays, cgk
from routebasket.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    unique_column_name,
    text_or_empty,
    with_verdict,
)
from routebasket.sources.storage import materialize, release_materialized

SLICE_BYTES = 1 << 20
MAX_REPETITIONS = 24
RECALL_TRIALS = 1000
LEAKS_SCHEMA = "doc_id long, text_hash long, item_id long, whole boolean, edits int"


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a benchmark item. Lengths and edits are in bytes, after normalizing case and punctuation.

    Attributes:
        edit_rate: maximum edit distance, as a fraction of the length.
        recall: target recall for copies at the maximum edit rate, assuming randomly placed single-byte edits.
            Hash tables are added until simulated copies reach this recall. Exact copies are always found.
        excerpt_bytes: length of an excerpt (about 14 words) that counts as a match without the rest of the item.
        min_item_bytes: minimum item length. Shorter items, such as "yes", are not evidence of a leak and never match.
        block_bytes: amount of benchmark text indexed and sent to the tasks per pass; the index is about ten times
            this size. A larger benchmark is processed in multiple passes with the same criteria.
    """

    edit_rate: float = 0.1
    recall: float = 0.95
    excerpt_bytes: int = 80
    min_item_bytes: int = 24
    block_bytes: int = 8 << 20
    seed: int = 42


class ItemIndex:
    """Locality-sensitive hash index over a block of benchmark items.

    Attributes:
        recall: minimum recall measured on simulated copies, across all item length buckets.
    """

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        data, offsets = cgk.normalize_texts(items["text"].combine_chunks())
        self.rule = rule
        self.ids = items["item_id"].to_pylist()
        self.texts = [
            data[start:end].tobytes().rstrip() for start, end in pairwise(offsets)
        ]
        self.tables: list[cgk.HashTable] = []
        self.recall = 1.0

        rng = np.random.default_rng(rule.seed)
        starts = cgk.find_word_starts(data)
        item_idx = np.searchsorted(offsets, starts, "right") - 1
        lengths = np.array(
            [
                len(text) if len(text) >= rule.min_item_bytes else 0
                for text in self.texts
            ],
            np.int64,
        )
        walk_sizes = np.array(
            [
                min(cgk.MAX_WALK_BYTES, (1 << length.bit_length()) // 2)
                for length in lengths.tolist()
            ]
        )
        for walk_size in np.unique(walk_sizes[walk_sizes > 0]).tolist():
            mask = (walk_sizes[item_idx] == walk_size) & (
                starts - offsets[item_idx] + walk_size <= lengths[item_idx]
            )
            windows = (
                cgk.gather_window_bytes(data, starts[mask]),
                item_idx[mask],
                (starts - offsets[item_idx])[mask],
            )
            self._repeat_until_recalled(walk_size, windows, rng)

    def _repeat_until_recalled(
        self, walk_size: int, windows: tuple, rng: np.random.Generator
    ) -> None:
        sampled_items = rng.choice(np.unique(windows[1]), RECALL_TRIALS)
        copies = [self._edited(self.texts[item_idx], rng) for item_idx in sampled_items]
        data = np.concatenate(copies)
        offsets = arrays.lengths_to_offsets([len(copy) for copy in copies])
        detected = np.zeros(RECALL_TRIALS, bool)
        for _ in range(MAX_REPETITIONS):
            self.tables.append(cgk.HashTable(cgk.SampledWalk(walk_size, rng), *windows))
            starts, matched_items, _ = cgk.collisions(self.tables[-1:], data).T
            copy_idx = np.searchsorted(offsets, starts, "right") - 1
            detected[copy_idx[sampled_items[copy_idx] == matched_items]] = True
            if detected.mean() >= self.rule.recall:
                break
        else:
            warnings.warn(
                f"only {detected.mean():.0%} of fully edited copies of some items are found",
                stacklevel=2,
            )
        self.recall = min(self.recall, float(detected.mean()))

    def _edited(self, text: bytes, rng: np.random.Generator) -> np.ndarray:
        """Return a copy of ``text`` with as many random deletions, substitutions and insertions as the rule allows."""
        original = np.frombuffer(text + b" ", np.uint8)
        positions = rng.choice(
            len(text), int(self.rule.edit_rate * len(text)), replace=False
        )
        counts = np.ones(len(original), np.int64)
        counts[positions] = rng.integers(0, 3, len(positions))
        mutated = np.repeat(original, counts)
        write_positions = positions[counts[positions] > 0]
        mutated[arrays.lengths_to_offsets(counts)[write_positions]] = rng.choice(
            original, len(write_positions)
        )
        return mutated

    def _edits(self, pattern: bytes, text: bytes, expected_start: int) -> int | None:
        max_edits = int(self.rule.edit_rate * len(pattern))
        window = text[
            max(expected_start - max_edits, 0) : expected_start
            + len(pattern)
            + max_edits
        ]
        return cgk.bounded_edit_distance(pattern, window, max_edits)

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple[bool, int]]:
        """Map each verified (row, item index) match to a whole-item flag (false for excerpts) and its edit distance."""
        data, offsets = cgk.normalize_texts(texts)
        candidates = cgk.collisions(self.tables, data)
        rows = np.searchsorted(offsets, candidates[:, 0], "right") - 1
        candidates[:, 0] -= offsets[rows]
        doc_texts = {
            row: data[offsets[row] : offsets[row + 1]].tobytes()
            for row in set(rows.tolist())
        }
        matches = {}
        checked = set()
        excerpt_len = self.rule.excerpt_bytes
        for row, (start, item_idx, item_offset) in zip(
            rows.tolist(), candidates.tolist(), strict=True
        ):
            pattern = self.texts[item_idx]
            item_start = start - item_offset
            if (row, item_idx, item_start) not in checked and not matches.get(
                (row, item_idx), (False,)
            )[0]:
                checked.add((row, item_idx, item_start))
                if (
                    edits := self._edits(pattern, doc_texts[row], item_start)
                ) is not None:
                    matches[row, item_idx] = True, edits
            if (row, item_idx) not in matches and 0 < excerpt_len < len(pattern):
                skip = min(item_offset, len(pattern) - excerpt_len)
                if (
                    edits := self._edits(
                        pattern[skip:][:excerpt_len], doc_texts[row], item_start + skip
                    )
                ) is not None:
                    matches[row, item_idx] = False, edits
        return matches


def _search_index(
    index: ItemIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in batches
        for rows in arrays.slice_by_bytes(batch["text"], SLICE_BYTES)
    ):
        if matches := index.leaks(docs["text"]):
            yield pa.record_batch(
                {
                    **{
                        name: docs[name].take([row for row, _ in matches])
                        for name in DOC_KEY_COLUMNS
                    },
                    "item_id": pa.array(
                        [index.ids[item_idx] for _, item_idx in matches], pa.int64()
                    ),
                    "whole": [is_whole for is_whole, _ in matches.values()],
                    "edits": pa.array(
                        [edits for _, edits in matches.values()], pa.int32()
                    ),
                }
            )


def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, output_col: str
) -> DataFrame:
    items = materialize(
        benchmark.select(
            col("item_id").cast("long"), text_or_empty().alias("text")
        ).distinct()
    )
    # Add a fixed per-item overhead, since even very short items use memory.
    num_blocks = (
        1
        + (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0)
        // rule.block_bytes
    )
    match_dfs = []
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        index = ItemIndex(
            block_items.sort_by([("item_id", "ascending"), ("text", "ascending")]), rule
        )
        match_dfs.append(
            materialize(
                select_keyed_text(docs).mapInArrow(
                    partial(_search_index, index), LEAKS_SCHEMA
                )
            )
        )
    leaks = sort_array(collect_set(struct("item_id", "whole", "edits")))
    doc_leaks = materialize(
        reduce(DataFrame.union, match_dfs)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(leaks.alias(output_col))
    )
    release_materialized(items, *match_dfs)
    return doc_leaks


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``leaks`` array with an (``item_id``, ``whole``, ``edits``) struct per benchmark item found in ``text``.

    Candidates are generated from sampled CGK embeddings (see ``cgk``) and verified by exact edit distance, so
    every reported match satisfies the rule. ``benchmark`` must have ``item_id`` and ``text`` columns.

    Texts are never truncated. Null and empty texts, on either side, never match. Null IDs are preserved,
    duplicate items count once, and duplicate documents each get the same array. If the benchmark is empty, all
    arrays are empty. Other columns pass through, but an existing ``leaks`` column is overwritten.
    """
    annotated = with_verdict(
        docs, _find_leaks_by_document(docs, benchmark, rule, "leaks"), "leaks"
    )
    return annotated.withColumn("leaks", coalesce("leaks", array()))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no matches, preserving all input columns."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated = with_verdict(
        docs, _find_leaks_by_document(docs, benchmark, rule, leaks_col), leaks_col
    )
    return annotated.filter(col(leaks_col).isNull()).drop(leaks_col)
