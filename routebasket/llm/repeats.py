"""Exact substring deduplication using a log-structured index of suffix arrays.

Each new batch of text gets a sparse suffix array (see ``suffixes``), which is merge-scanned against every existing
level. Levels of similar size are then merged using the logarithmic method (Bentley and Saxe, 1980), so the number
of levels and the number of times an entry is rewritten are both logarithmic. All levels are co-partitioned into
shards by the leading bytes of the suffix (its head), and a task scans one shard at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from routebasket.llm import arrays, suffixes
from routebasket.llm.chunks import (
    LARGE_ROW_WRITE_OPTIONS,
    Chunk,
    map_chunks,
    revisit_chunks,
    store_chunks,
)
from routebasket.llm.documents import map_groups, choose_num_partitions
from routebasket.llm.suffixes import ENTRY_DTYPE, HEAD_BYTES, MATCH_DTYPE, merge_scan
from routebasket.sources.storage import SharedPath, materialize, release_materialized

TEXT_BYTES_PER_SHARD = 6 << 20
# A level is merged into a newer one unless it is more than this many times as large.
LEVEL_MERGE_RATIO = 1.5
# A head with more partial matches than this is a hot key; its windows are shuffled individually to avoid skew.
HOT_HEAD_THRESHOLD = 2000
SEGMENTS_PER_BATCH = 256

NEW_LEVEL = -1
SHARD_SCHEMA = "shard long, level long, entries binary, matches binary"
MATCHES_SCHEMA = (
    "chunk long, start long, windows long, lead long, head_hash long, whole long"
)
# Each row holds either one run of repeated windows or, in ``lone``, the packed start offsets of single windows.
RUNS_SCHEMA = "chunk long, start long, windows long, lone binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
WINDOW_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("chunk", "<i8"), ("start", "<u4"), ("settled", "?")]
)
RUN_DTYPE = np.dtype([("chunk", "<i8"), ("start", "<i8"), ("windows", "<i8")])
# Record types shuffled from chunks to shards.
CONTEXTS, WINDOWS, SETTLED_RUNS = range(3)


def _build_shards(window: int, shards: int, chunk: Chunk) -> pa.RecordBatch:
    """Partition a chunk's suffix array into shards, adding one extra row for matches within the chunk."""
    entries, matches = suffixes.build_suffix_array(chunk, window)
    head_words = entries["head"].copy().view(np.uint64).reshape(-1, HEAD_BYTES // 8)
    shard_ids, payloads = arrays.pack_records(
        reduce(lambda acc, word: arrays.mix64(acc + word), head_words.T) % shards,
        entries,
    )
    return pa.record_batch(
        {
            "shard": np.append(shard_ids, chunk.number % shards),
            "level": np.full(len(shard_ids) + 1, NEW_LEVEL),
            "entries": pa.concat_arrays([payloads, pa.array([b""])]),
            "matches": [b""] * len(shard_ids) + [matches.tobytes()],
        }
    )


def _scan_shard(
    staying: int, key: tuple, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Scan a shard's new entries against all its levels, merging in the levels numbered ``staying`` or higher."""
    new_entries = np.empty(0, ENTRY_DTYPE)
    levels = {}
    all_matches = []
    for batch in batches:
        is_new = pc.equal(batch["level"], NEW_LEVEL)
        new_entries, matches = merge_scan(
            new_entries,
            arrays.unpack_records(batch["entries"].filter(is_new), ENTRY_DTYPE),
        )
        all_matches += [matches, arrays.unpack_records(batch["matches"], MATCH_DTYPE)]
        levels |= {
            row["level"]: row["entries"]
            for row in batch.filter(pc.invert(is_new)).to_pylist()
        }
    for level in sorted(levels):
        merged, matches = merge_scan(
            np.frombuffer(levels[level], ENTRY_DTYPE), new_entries
        )
        all_matches.append(matches)
        new_entries = merged if level >= staying else new_entries
    row = {
        "shard": key[0],
        "level": staying,
        "entries": new_entries.tobytes(),
        "matches": np.concatenate(all_matches).tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _unpack_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packed in (value for batch in batches for value in batch["matches"]):
        matches = np.frombuffer(packed.as_buffer(), MATCH_DTYPE)
        yield pa.record_batch(
            {name: matches[name].astype(np.int64) for name in MATCH_DTYPE.names}
        )


def _pack_single_windows(
    chunk: Chunk, window: int, shards: int, start: np.ndarray, window_counts: np.ndarray
) -> dict:
    """Return the distinct windows of the given segments, and the runs of windows repeated within the chunk.

    Segments must be in ascending order. Both outputs are packed by shard. Each window is hashed twice: one hash
    is the partition key and the other is the fingerprint used for comparison.
    """
    hashes = [np.empty((2, 0), np.uint64)]
    for i in range(0, len(start), SEGMENTS_PER_BATCH):
        window_starts = arrays.concat_ranges(
            start[i : i + SEGMENTS_PER_BATCH], window_counts[i : i + SEGMENTS_PER_BATCH]
        )
        lengths = np.full(len(window_starts), window)
        hashes.append(
            np.array(
                [
                    arrays.hash_ranges(chunk.data, window_starts, lengths, seed)
                    for seed in (1, 2)
                ]
            )
        )
    shard_hashes, fingerprints = np.hstack(hashes)
    records = np.zeros(len(shard_hashes), WINDOW_DTYPE)
    records["fingerprint"], records["chunk"] = fingerprints, chunk.number
    records["start"] = arrays.concat_ranges(start, window_counts)
    # Duplicates within the chunk are resolved locally. One copy is still shuffled so other chunks can match it.
    _, unique_idx, inverse, counts = np.unique(
        fingerprints, return_index=True, return_inverse=True, return_counts=True
    )
    records["settled"] = counts[inverse] > 1
    duplicate_starts = records["start"][records["settled"]]
    run_idx = np.flatnonzero(
        arrays.run_start_mask(duplicate_starts - np.arange(len(duplicate_starts)))
    )
    runs = np.zeros(len(run_idx), RUN_DTYPE)
    runs["chunk"], runs["start"], runs["windows"] = (
        chunk.number,
        duplicate_starts[run_idx],
        np.diff(run_idx, append=len(duplicate_starts)),
    )
    return {
        WINDOWS: arrays.pack_records(
            shard_hashes[unique_idx] % shards, records.take(unique_idx)
        ),
        SETTLED_RUNS: arrays.pack_records(
            arrays.mix64(runs["chunk"].astype(np.uint64)) % shards, runs
        ),
    }


def _fetch_contexts(
    window: int, shards: int, chunk: Chunk, partial_matches: pa.Table
) -> pa.Table:
    # Several scans may report the same segment; deduplicate so that it does not match itself.
    unique_matches = partial_matches.take(
        np.unique(partial_matches["start"].to_numpy(), return_index=True)[1]
    )
    start, window_counts, lead, head_hash, is_hot = (
        unique_matches[name].to_numpy()
        for name in ("start", "windows", "lead", "head_hash", "crowded")
    )
    contexts = suffixes.read_contexts(
        chunk, window, start[~is_hot], window_counts[~is_hot], lead[~is_hot]
    )
    packed_by_kind = {
        CONTEXTS: arrays.pack_records(head_hash[~is_hot] % shards, contexts),
        **_pack_single_windows(
            chunk, window, shards, start[is_hot], window_counts[is_hot]
        ),
    }
    return pa.concat_tables(
        pa.table(
            {
                "shard": shard_ids,
                "kind": np.full(len(shard_ids), kind),
                "records": payloads,
            }
        )
        for kind, (shard_ids, payloads) in packed_by_kind.items()
    )


def _compare_windows(
    window: int, _: tuple, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Find the repeated windows in a shard.

    Individually shuffled windows are separated from their neighbours, so they are packed into one row per chunk
    instead of forming runs.
    """
    shard_rows = pa.concat_batches(batches)

    def unpack_kind(kind: int, dtype: np.dtype) -> np.ndarray:
        return arrays.unpack_records(
            shard_rows["records"].filter(pc.equal(shard_rows["kind"], kind)), dtype
        )

    resolved_runs = unpack_kind(SETTLED_RUNS, RUN_DTYPE)
    contexts = unpack_kind(CONTEXTS, suffixes.context_dtype(window))
    run_parts = [[resolved_runs[name] for name in RUN_DTYPE.names]]
    if len(contexts):
        run_parts.append(suffixes.find_repeated_windows(contexts, window))
    run_columns = [np.concatenate(column) for column in zip(*run_parts, strict=True)]
    single_windows = unpack_kind(WINDOWS, WINDOW_DTYPE)
    single_windows = single_windows[
        arrays.duplicate_mask(single_windows["fingerprint"])
        & ~single_windows["settled"]
    ]
    chunk_ids, packed_starts = arrays.pack_records(
        single_windows["chunk"], single_windows["start"]
    )
    nulls = pa.nulls(len(chunk_ids), pa.int64())
    outputs = (
        [*run_columns, pa.nulls(len(run_columns[0]), pa.binary())],
        [chunk_ids, nulls, nulls, packed_starts],
    )
    return pa.concat_batches(
        pa.record_batch(columns, [*RUN_DTYPE.names, "lone"]) for columns in outputs
    )


def _remove_spans(window: int, chunk: Chunk, answers: pa.Table) -> pa.Table:
    """Merge a chunk's runs of repeated windows into per-document spans and remove them from the text."""
    single_starts = arrays.unpack_records(answers["lone"], WINDOW_DTYPE["start"])
    start = np.append(answers["start"].drop_null().to_numpy(), single_starts)
    window_counts = np.append(
        answers["windows"].drop_null().to_numpy(), np.ones_like(single_starts)
    )
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(
        (start + window_counts)[order] + window - 1
    )
    doc_idx = np.searchsorted(chunk.offsets, start, "right") - 1
    is_span_start = arrays.run_start_mask(doc_idx) | (start > np.roll(end, 1))
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    doc_idx = doc_idx[is_span_start]
    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(chunk.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(doc_idx, np.arange(len(chunk.offsets)))
    spans = pa.StructArray.from_arrays(
        [start - chunk.offsets[doc_idx], end - chunk.offsets[doc_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_bytes": np.diff(chunk.offsets),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.to_binary_array(
                chunk.data[keep_mask],
                chunk.offsets - arrays.lengths_to_offsets(end - start)[span_offsets],
            ),
        }
    )


@dataclass(frozen=True)
class Level:
    """A materialized suffix array with one row per shard, and the size in bytes of the text it indexes."""

    table: DataFrame
    n_bytes: int


class SuffixIndex:
    """An incremental index that tracks repeated substrings across all documents added to it.

    Args:
        min_bytes: minimum length of a repeated substring, in UTF-8 bytes.
        expected_bytes: expected total text size, which determines the number of shards. Defaults to the size of
            the text in the first ``add`` call.
        crowded_head: number of partial matches above which a head is treated as a hot key. Affects only the
            comparison strategy, never the result.

    Attributes:
        levels: index levels, oldest and largest first. Unless saved, an index lasts until the application ends.
    """

    def __init__(
        self,
        min_bytes: int = 200,
        expected_bytes: int = 0,
        crowded_head: int = HOT_HEAD_THRESHOLD,
    ) -> None:
        if not 1 <= min_bytes <= suffixes.MAX_WINDOW_BYTES:
            raise ValueError(f"min_bytes is from 1 to {suffixes.MAX_WINDOW_BYTES}")
        self.window = min_bytes
        self.expected_bytes = expected_bytes
        self.crowded_head = crowded_head
        self.levels: list[Level] = []
        self._texts: list[DataFrame] = []
        self._matches: list[DataFrame] = []
        self._shards = self._next_chunk = 0

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Store the documents and index them sequentially in the given number of batches."""
        chunks = store_chunks(docs, self._next_chunk, batches)
        self._texts.append(chunks)
        batch_stats = (
            chunks.groupBy("batch").agg(F.sum("n_bytes"), F.max("chunk")).collect()
        )
        n_bytes = max(self.expected_bytes, sum(size for _, size, _ in batch_stats))
        self._shards = self._shards or choose_num_partitions(
            docs.sparkSession, n_bytes, TEXT_BYTES_PER_SHARD
        )
        for batch, size, last_chunk in sorted(batch_stats):
            self._next_chunk = max(self._next_chunk, last_chunk + 1)
            self._insert(chunks.filter(col("batch") == batch), size)

    def save(self, folder: str) -> None:
        """Write the index to a new folder so that a later application can ``load`` and extend it."""
        chunks, matches = self._tables()
        tables = {"texts": chunks, "matches": matches} | {
            f"level-{n}": level.table for n, level in enumerate(self.levels)
        }
        for name, table in tables.items():
            table.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/{name}")
        metadata = [
            self.window,
            self._shards,
            self._next_chunk,
            [level.n_bytes for level in self.levels],
        ]
        SharedPath(chunks.sparkSession, f"{folder}/index.json").write_text(
            json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixIndex:
        """Load a saved index. The saved files are never modified."""
        window, shards, next_chunk, level_sizes = json.loads(
            SharedPath(spark, f"{folder}/index.json").read_text()
        )
        index = cls(window)
        index._shards, index._next_chunk = shards, next_chunk
        index._texts, index._matches = (
            [spark.read.parquet(f"{folder}/{name}")] for name in ("texts", "matches")
        )
        index.levels = [
            Level(spark.read.parquet(f"{folder}/level-{n}"), size)
            for n, size in enumerate(level_sizes)
        ]
        return index

    def _tables(self) -> tuple[DataFrame, DataFrame]:
        """Return all stored chunks and all matches found so far."""
        if not self._texts:
            raise ValueError("nothing has been added to the index")
        chunks = reduce(DataFrame.union, self._texts)
        return chunks, reduce(
            DataFrame.union,
            self._matches or [chunks.sparkSession.createDataFrame([], MATCHES_SCHEMA)],
        )

    def _insert(self, chunks: DataFrame, n_bytes: int) -> None:
        target_level = len(self.levels)
        while (
            target_level
            and self.levels[target_level - 1].n_bytes <= LEVEL_MERGE_RATIO * n_bytes
        ):
            target_level -= 1
            n_bytes += self.levels[target_level].n_bytes
        new_rows = map_chunks(
            chunks, partial(_build_shards, self.window, self._shards), SHARD_SCHEMA
        )
        all_rows = reduce(
            DataFrame.union,
            (level.table.withColumn("matches", lit(b"")) for level in self.levels),
            new_rows,
        )
        table = materialize(
            map_groups(
                all_rows, ("shard",), partial(_scan_shard, target_level), SHARD_SCHEMA
            ),
            options=LARGE_ROW_WRITE_OPTIONS,
        )
        self._matches.append(
            materialize(
                table.select("matches").mapInArrow(_unpack_matches, MATCHES_SCHEMA)
            )
        )
        release_materialized(*(level.table for level in self.levels[target_level:]))
        self.levels[target_level:] = [Level(table, n_bytes)]

    def _extended(self, chunks: DataFrame, partial_matches: DataFrame) -> DataFrame:
        """Re-read the text to find the exact boundaries of partial matches."""
        head_counts = partial_matches.groupBy("head_hash").count()
        # Materialize so that the join is either a broadcast or uses plain shuffles, where Spark can split a skewed key.
        hot_heads = materialize(head_counts.filter(col("count") > self.crowded_head))
        joined = partial_matches.join(hot_heads, "head_hash", "left")
        requests = joined.select(
            "chunk",
            "start",
            "windows",
            "lead",
            "head_hash",
            isnotnull("count").alias("crowded"),
        )
        fetch = partial(_fetch_contexts, self.window, self._shards)
        fetched = revisit_chunks(
            chunks, requests, fetch, "shard long, kind long, records binary"
        )
        return map_groups(
            fetched, ("shard",), partial(_compare_windows, self.window), RUNS_SCHEMA
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate all documents added so far. See ``remove_repeated_substrings`` for the output schema."""
        chunks, matches = self._tables()
        is_full_match = col("whole") == 1
        runs = matches.filter(is_full_match).select(
            "chunk", "start", "windows", lit(None).cast("binary").alias("lone")
        )
        runs = runs.union(self._extended(chunks, matches.filter(~is_full_match)))
        return revisit_chunks(
            chunks, runs, partial(_remove_spans, self.window), RESULT_SCHEMA
        )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, batches: int = 3
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere in the input.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end exclusive) and
    the ``kept`` bytes, which may end mid-character. All occurrences are removed, including overlapping ones and
    those within one document. Matches never cross document boundaries. The result does not depend on ``batches``.

    Null text is treated as empty, and long texts are never truncated. Each row is a separate document regardless
    of its id, so duplicate rows match each other and are all removed. Other columns are ignored, and empty input
    produces empty output.
    """
    index = SuffixIndex(min_bytes)
    index.add(docs, batches)
    release_materialized(*(level.table for level in index.levels))
    return index.deduplicated()
