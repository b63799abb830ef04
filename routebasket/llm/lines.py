"""Line-level deduplication: remove lines repeated across many documents, such as banners and licence notices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from routebasket.llm.arrays import to_binary_array, slice_by_bytes
from routebasket.llm.bloom import find_candidate_duplicates
from routebasket.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    unique_column_name,
    text_or_empty,
    with_verdict,
)
from routebasket.operators.partitioning import skew_aware_join
from routebasket.sources.storage import materialize, release_materialized

SLICE_BYTES = 4 << 20
ASCII_WHITESPACE = " \t\n\v\f\r"
DIGEST_BYTES = 32
LINE_KEYS_SCHEMA = (
    "doc_id long, text_hash long, line_no int, digest binary, key_hash long"
)


@dataclass(frozen=True)
class LineRule:
    """Line deduplication settings. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.

    Attributes:
        min_chars: lines whose key has fewer code points are never dropped.
        min_documents: a key is a duplicate if it occurs under at least this many distinct ids.
        keep: ``first`` or ``last``: keep all occurrences of a duplicate key under the smallest or largest id.
        max_broadcast_bytes: a larger Bloom filter is joined instead of broadcast. The result is the same.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep: str = "first"
    max_broadcast_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.keep not in ("first", "last") or self.min_documents < 2:
            raise ValueError(
                "keep is 'first' or 'last', and min_documents is at least 2"
            )


def _extract_line_keys(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], SLICE_BYTES)
    ):
        lines = pc.split_pattern(docs["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), ASCII_WHITESPACE))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        doc_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        digest_buffer = b"".join(
            sha256(key).digest()
            for key in keys.take(line_indices).cast(pa.binary()).to_pylist()
        )
        digests = np.frombuffer(digest_buffer, np.int64)
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_indices) for name in DOC_KEY_COLUMNS},
                "line_no": pa.array(
                    line_indices - lines.offsets.to_numpy()[doc_indices], pa.int32()
                ),
                "digest": to_binary_array(
                    digests, np.arange(len(line_indices) + 1) * DIGEST_BYTES
                ),
                "key_hash": digests[:: DIGEST_BYTES // 8],
            }
        )


def find_lines_to_drop(docs: DataFrame, rule: LineRule, output_col: str) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and the sorted 0-based line numbers to drop (``output_col``) per affected document.

    Two Bloom filters select the keys that may occur more than once. Only those candidates are shuffled, to confirm
    them by SHA-256 digest and to choose the document that keeps them.
    """
    keys = materialize(
        select_keyed_text(docs).mapInArrow(
            partial(_extract_line_keys, rule.min_chars), LINE_KEYS_SCHEMA
        )
    )
    candidates = materialize(
        find_candidate_duplicates(keys, "key_hash", rule.max_broadcast_bytes).drop(
            "key_hash"
        )
    )
    canonical_id = (F.min if rule.keep == "first" else F.max)("doc_id")
    key_stats = candidates.groupBy("digest").agg(
        count_distinct("doc_id").alias("holders"), canonical_id.alias("keeper")
    )
    duplicate_keys = materialize(
        key_stats.filter(col("holders") >= rule.min_documents).drop("holders")
    )
    duplicate_lines = skew_aware_join(candidates, duplicate_keys, "digest").filter(
        ~col("doc_id").eqNullSafe(col("keeper"))
    )
    lines_to_drop = materialize(
        duplicate_lines.groupBy(*DOC_KEY_COLUMNS).agg(
            sort_array(collect_set("line_no")).alias(output_col)
        )
    )
    release_materialized(keys, candidates, duplicate_keys)
    return lines_to_drop


def _drop_lines(line_numbers: Column, text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # Wrap the lines in a one-element array so that the text is split once, not once per remaining line.
    return when(line_numbers.isNull(), text).otherwise(
        transform(array(split(text, "\n")), join_remaining_lines)[0]
    )


def dedup_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return ``doc_id``, the original ``n_lines``, the 0-based ``dropped_lines`` and the remaining ``text`` per row.

    Texts of any length are split on ``\\n``; a null or empty text is one empty line. Rows with the same id count
    once towards document frequency but remain separate rows in the result. A row with a null id does not count
    towards it and loses all its duplicate lines. Other columns are ignored, and empty input gives empty output.
    """
    annotated = with_verdict(
        docs.select("doc_id", "text"),
        find_lines_to_drop(docs, rule, "dropped"),
        "dropped",
    )
    return annotated.select(
        "doc_id",
        (regexp_count(text_or_empty(), lit("\n")) + 1).cast("long").alias("n_lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped_lines"),
        _drop_lines(col("dropped"), text_or_empty()).alias("text"),
    )


def remove_duplicate_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all rows and columns. A null text stays null."""
    dropped_col = unique_column_name(docs, "dropped")
    annotated = with_verdict(
        docs, find_lines_to_drop(docs, rule, dropped_col), dropped_col
    )
    return annotated.withColumn(
        "text", _drop_lines(col(dropped_col), col("text").cast("string"))
    ).drop(dropped_col)
