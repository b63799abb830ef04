"""Word shingles hashed to 64-bit tokens, and their corpus-wide document frequencies."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebasket.llm import arrays
from routebasket.llm.chunks import Chunk, map_chunks
from routebasket.llm.documents import map_groups, choose_num_partitions

TEXT_BYTES_PER_BUCKET = 8 << 20


def shingle_sets(chunk: Chunk, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each document.

    A document with fewer than ``words`` words has a single shingle, or none if it has no words.
    Text is split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data = np.frombuffer(chunk.data.tobytes().lower(), np.uint8)
    # Append a space to each document so its last word does not merge with the next document's first.
    data = np.insert(data, chunk.offsets[1:], 32)
    starts, lengths = arrays.find_true_runs((data != 32) & ((data < 9) | (data > 13)))
    doc_offsets = np.searchsorted(starts, chunk.offsets + np.arange(len(chunk.offsets)))
    # Likewise, pad each document with empty words so that a short document still fills a shingle.
    word_hashes = np.insert(
        arrays.hash_ranges(data, starts, lengths), np.repeat(doc_offsets[1:], words), 0
    )
    tokens = np.zeros(len(word_hashes) - words + 1, np.uint64)
    for shift in range(words):
        tokens = arrays.mix64(tokens + word_hashes[shift : shift + len(tokens)])
    token_sets = []
    for row, (start, end) in enumerate(pairwise(doc_offsets.tolist())):
        doc_tokens = np.sort(
            tokens[start + row * words :][
                : max(end - start - words + 1, min(end - start, 1))
            ]
        )
        token_sets.append(doc_tokens[arrays.run_start_mask(doc_tokens)])
    return token_sets


def _build_rank_requests(words: int, buckets: int, chunk: Chunk) -> pa.RecordBatch:
    """Bucket a chunk's distinct tokens by their high 32 bits. Only the low 32 bits are shuffled."""
    tokens, counts = np.unique(
        np.concatenate(shingle_sets(chunk, words)), return_counts=True
    )
    token_buckets = (tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    bucket_ids, low_bits = arrays.pack_records(token_buckets, tokens.astype(np.uint32))
    # Nearly all counts are 1, so encode them sparsely and send only those above 1.
    bucket_starts = np.searchsorted(token_buckets, bucket_ids.astype(np.uint64))
    repeated_idx = np.flatnonzero(counts > 1)
    extra_counts = np.column_stack(
        [
            tokens[repeated_idx].astype(np.uint32),
            (counts[repeated_idx] - 1).astype(np.uint32),
        ]
    )
    packed_extras = arrays.to_binary_array(
        extra_counts.ravel(),
        8 * np.append(np.searchsorted(repeated_idx, bucket_starts), len(repeated_idx)),
    )
    chunk_ids = np.full(len(bucket_ids), chunk.number)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "chunk": chunk_ids,
            "halves": low_bits,
            "extras": packed_extras,
        }
    )


def _build_rank_responses(
    _: tuple, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    requests = pa.concat_batches(batches)
    data, offsets = arrays.flatten_bytes(requests["halves"])
    distinct_tokens, inverse, counts = np.unique(
        np.frombuffer(data, np.uint32), return_inverse=True, return_counts=True
    )
    repeated_tokens, extra_counts = (
        arrays.unpack_records(requests["extras"], np.uint32).reshape(-1, 2).T
    )
    np.add.at(counts, np.searchsorted(distinct_tokens, repeated_tokens), extra_counts)
    ranks = arrays.to_binary_array(
        np.ceil(np.log2(counts)).astype(np.uint8)[inverse], offsets // 4
    )
    return pa.record_batch(
        {"bucket": requests["bucket"], "chunk": requests["chunk"], "ranks": ranks}
    )


def frequency_ranks(chunks: DataFrame, words: int) -> DataFrame:
    """Compute each token's document frequency and return per-chunk ranks in the format ``ranked_sets`` reads.

    Counts are pre-aggregated per chunk, so a common token does not become a hot key. About one token in
    three thousand collides with another and shares its counter, which can only overestimate its frequency.
    """
    n_bytes = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    build_requests = partial(
        _build_rank_requests,
        words,
        choose_num_partitions(chunks.sparkSession, n_bytes, TEXT_BYTES_PER_BUCKET),
    )
    requests_df = map_chunks(
        chunks, build_requests, "bucket long, chunk long, halves binary, extras binary"
    )
    return map_groups(
        requests_df,
        ("bucket",),
        _build_rank_responses,
        "bucket long, chunk long, ranks binary",
    )


def ranked_sets(
    chunk: Chunk, words: int, responses: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each document's tokens and their ranks, ``ceil(log2(document frequency))``. Unique tokens have rank 0."""
    token_sets = shingle_sets(chunk, words)
    _, inverse = np.unique(np.concatenate(token_sets), return_inverse=True)
    ranks = arrays.unpack_records(responses.sort_by("bucket")["ranks"], np.uint8)[
        inverse
    ]
    return zip(
        token_sets,
        np.split(
            ranks,
            arrays.lengths_to_offsets([len(tokens) for tokens in token_sets])[1:-1],
        ),
        strict=True,
    )
