"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Compute corpus-wide shingle frequencies and the prefix signatures of each set (see ``prefixes``).
2. Collapse any number of equivalent documents, such as exact duplicates or pages of one template, into one node.
3. Choose the smallest node with each signature as its leader. All nodes that have any signature of a leader form
   that leader's neighbourhood, so a set is shuffled once per neighbourhood, not once per signature or candidate.
4. Split large neighbourhoods into blocks. Each task takes a pair of blocks (a tile), finds the pairs that share a
   signature and verifies them against the full sets. Candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from routebasket.llm.arrays import to_list_array, lengths_to_offsets
from routebasket.llm.chunks import (
    LARGE_ROW_WRITE_OPTIONS,
    Chunk,
    revisit_chunks,
    store_chunks,
)
from routebasket.llm.components import connected_components
from routebasket.llm.documents import (
    DOC_KEY_COLUMNS,
    map_groups,
    split_by_key,
    unique_column_name,
    with_verdict,
)
from routebasket.llm.prefixes import compute_signatures
from routebasket.llm.shingles import frequency_ranks, ranked_sets
from routebasket.sources.storage import materialize, release_materialized

# Approximate target number of tokens, and approximate maximum number of sets, per block.
BLOCK_TOKENS = 1 << 18
BLOCK_SETS = 256
MATRIX_CELLS = 1 << 22

PROFILE_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_key binary, signatures array<long>, tokens array<long>"


@dataclass(frozen=True)
class Similarity:
    """Two documents match if ``100 * intersection >= percent * union`` for their sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent is from 1 to 100"
            )


def _equivalence_key(tokens: np.ndarray, ranks: np.ndarray, percent: int) -> bytes:
    """Return a key shared by documents that match each other and have the same overlap with every other document.

    This covers identical sets, and sets of equal size that differ only in a few tokens unique to each document.
    """
    shared = tokens[ranks > 0]
    key_tokens = (
        shared
        if 100 * len(shared) >= percent * (2 * len(tokens) - len(shared))
        else tokens
    )
    return blake2b(
        key_tokens, digest_size=16, salt=len(tokens).to_bytes(8, "little")
    ).digest()


def _profile_documents(
    similarity: Similarity, chunk: Chunk, answers: pa.Table
) -> pa.Table:
    """Return one row per document. Tokens are stored only for a set's first occurrence, and only if it may match."""
    sizes = []
    keys = []
    prefixes = []
    token_sets = []
    seen_keys = set()
    for tokens, ranks in ranked_sets(chunk, similarity.words, answers):
        key = (
            _equivalence_key(tokens, ranks, similarity.percent) if len(tokens) else None
        )
        prefix = (
            tokens[:0]
            if key in seen_keys
            else compute_signatures(tokens, ranks, similarity.percent)
        )
        seen_keys.add(key)
        sizes.append(len(tokens))
        keys.append(key)
        prefixes.append(prefix)
        token_sets.append(tokens if len(prefix) else prefix)

    def to_list_column(rows: list[np.ndarray]) -> pa.Array:
        return to_list_array(
            np.concatenate(rows).view(np.int64),
            lengths_to_offsets([len(row) for row in rows]),
        )

    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "text_hash": chunk.text_hashes,
            "n_shingles": sizes,
            "set_key": pa.array(keys, pa.binary()),
            "signatures": to_list_column(prefixes),
            "tokens": to_list_column(token_sets),
        }
    )


def _intersection_sizes(
    rows: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the lists at indices ``left`` and those at ``right``."""
    _, col_indices, counts = np.unique(
        rows.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[col_indices] > 1
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows).to_numpy()
    )[is_shared]
    col_indices = (np.cumsum(counts > 1) - 1)[col_indices[is_shared]]
    n_cols = col_indices.max(initial=-1) + 1
    width = max(min(MATRIX_CELLS // len(rows), n_cols), 1)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_cols, width):
        in_slice = (col_indices >= start) & (col_indices < start + width)
        incidence = np.zeros((len(rows), width), np.float32)
        incidence[row_indices[in_slice], col_indices[in_slice] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _verify_tile(
    percent: int, key: tuple, tile: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the two row indices, the intersection size and the union size of each matching pair in a tile."""
    _, low_block, high_block = key
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    # A pair that also shares a signature of a smaller leader is verified under that leader, so it is emitted once.
    candidates = (_intersection_sizes(tile["own"], left, right) > 0) & (
        _intersection_sizes(tile["earlier"], left, right) == 0
    )
    i, j = np.nonzero(np.triu(candidates, 1) if low_block == high_block else candidates)
    intersection = (
        _intersection_sizes(tile["tokens"], left, right)[i, j] if len(i) else i
    )
    sizes = pc.list_value_length(tile["tokens"]).to_numpy().astype(np.int64)
    union = sizes[left[i]] + sizes[right[j]] - intersection
    is_match = 100 * intersection >= percent * union
    return (
        left[i[is_match]],
        right[j[is_match]],
        intersection[is_match],
        union[is_match],
    )


def _find_all_edges(
    percent: int, key: tuple, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    tile = pa.concat_batches(batches)
    src, dst, intersection, union = _verify_tile(percent, key, tile)
    ids = tile["first_id"]
    return pa.record_batch(
        {
            "a": ids.take(src),
            "b": ids.take(dst),
            "intersection": intersection,
            "union": union,
        }
    )


def _find_spanning_edges(
    percent: int, key: tuple, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Return an edge from each matched node to its component root, with its matching document count, within a tile."""
    tile = pa.concat_batches(batches)
    src, dst, *_ = _verify_tile(percent, key, tile)
    src, dst = np.append(src, dst), np.append(dst, src)
    roots = np.arange(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    np.add.at(match_counts, src, tile["copies"].to_numpy()[dst])
    matched = np.flatnonzero(match_counts)
    nodes = tile["node"].to_numpy()
    return pa.record_batch(
        {
            "a": nodes[matched],
            "b": nodes[roots[matched]],
            "partners": match_counts[matched],
        }
    )


class _JoinIndex:
    """The materialized intermediate tables of a similarity join."""

    def __init__(
        self, docs: DataFrame, similarity: Similarity, block_sets: int
    ) -> None:
        self.percent = similarity.percent
        self.block_sets = block_sets
        chunks = store_chunks(docs)
        ranks = frequency_ranks(chunks, similarity.words)
        profiles = revisit_chunks(
            chunks, ranks, partial(_profile_documents, similarity), PROFILE_SCHEMA
        )
        self.profiles = materialize(
            profiles.withColumn("node", monotonically_increasing_id()),
            options=LARGE_ROW_WRITE_OPTIONS,
        )
        release_materialized(chunks)
        self.nodes = materialize(
            self.profiles.filter(col("n_shingles") > 0)
            .groupBy("set_key")
            .agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
            )
        )

    def _led_signatures(self) -> DataFrame:
        """Return, per node, the signatures it shares with other nodes, each paired with its leader."""
        signatures = self.profiles.filter(size("signatures") > 0).select(
            "node", "n_shingles", "signatures"
        )
        postings = signatures.join(self.nodes, "node", "left_semi").withColumn(
            "signature", explode("signatures")
        )
        signature_stats = postings.groupBy("signature").agg(
            F.min("node").alias("leader"), count("*").alias("holders")
        )
        # Materialize so that the join has plain shuffles on both sides and Spark can split skewed partitions.
        leaders = materialize(
            signature_stats.filter(col("holders") > 1).drop("holders")
        )
        signature_leaders = collect_list(struct("signature", "leader")).alias("led")
        by_node = materialize(
            postings.join(leaders, "signature")
            .groupBy("node", "n_shingles")
            .agg(signature_leaders)
        )
        release_materialized(leaders)
        return by_node

    def verified(self, kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on every pair of blocks in each neighbourhood and materialize the result."""
        by_node = self._led_signatures()
        members = by_node.withColumn("leader", explode(array_distinct("led.leader")))
        block_fraction = greatest(
            col("n_shingles") / BLOCK_TOKENS, lit(1 / self.block_sets)
        )
        block_counts = members.groupBy("leader").agg(
            ceil(F.sum(block_fraction)).alias("blocks")
        )
        multi_block = materialize(block_counts.filter(col("blocks") > 1))
        # A set that shares no signature cannot match, so exclude its tokens from the shuffle.
        token_sets, _ = split_by_key(
            self.profiles.filter(size("signatures") > 0).select("node", "tokens"),
            by_node,
            "node",
        )
        token_sets = token_sets.join(self.nodes, "node")
        member_sets = (
            members.join(multi_block, "leader", "left")
            .fillna({"blocks": 1})
            .join(token_sets, "node")
        )
        tiles = member_sets.withColumn(
            "other", explode(sequence(lit(0), col("blocks") - 1))
        ).select(
            *("leader", "other", "node", "first_id", "copies", "tokens"),
            pmod(xxhash64("node"), col("blocks")).alias("block"),
            F.filter("led", lambda x: x["leader"] == col("leader"))["signature"].alias(
                "own"
            ),
            F.filter("led", lambda x: x["leader"] < col("leader"))["signature"].alias(
                "earlier"
            ),
        )
        tiles = tiles.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        edges = materialize(
            map_groups(
                tiles, ("leader", "low", "high"), partial(kernel, self.percent), schema
            )
        )
        release_materialized(by_node, multi_block)
        return edges

    def per_document(self, by_set: DataFrame) -> DataFrame:
        """Left-join documents to a materialized table on ``set_key``; Spark can split a skewed duplicate group."""
        return self.profiles.select(*DOC_KEY_COLUMNS, "n_shingles", "set_key").join(
            by_set, "set_key", "left"
        )


def _compute_classes(
    docs: DataFrame, similarity: Similarity, block_sets: int
) -> DataFrame:
    index = _JoinIndex(docs, similarity, block_sets)
    edges = index.verified(_find_spanning_edges, "a long, b long, partners long")
    match_counts = edges.groupBy(col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    matched_nodes = materialize(
        index.nodes.join(match_counts, "node", "left")
        .withColumn("n_links", coalesce("partners", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(connected_components(edges), "node", "left")
        .select(
            "set_key", "first_id", "n_links", coalesce("root", "node").alias("root")
        )
    )
    component_ids = materialize(
        matched_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    classes = materialize(
        index.per_document(matched_nodes.join(component_ids, "root")).select(
            *(*DOC_KEY_COLUMNS, "n_shingles", "root"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
    )
    release_materialized(
        index.profiles, index.nodes, edges, matched_nodes, component_ids
    )
    return classes


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of other matching rows) per row.

    ``component_id`` is the smallest non-null id in the connected component, or null if all its ids are null.
    Texts are never truncated. A null text or one without words has an empty set and matches nothing. Every row
    is treated as a separate document, so duplicate rows match each other. Other columns are ignored, and empty
    input gives empty output. ``block_sets`` controls task size and does not affect the result.
    """
    return _compute_classes(docs, similarity, block_sets).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of document groups and the group membership, without expanding duplicates into pairs.

    Members of a group all match each other and have the same overlap with any other document. A group's id is its
    smallest document id. Pairs have ``left_id``, ``right_id``, ``intersection`` and ``union``; the membership has
    ``doc_id`` and ``group_id``, which is null for an empty set. Edge cases are handled as in ``similarity_classes``.
    """
    index = _JoinIndex(docs, similarity, block_sets)
    edges = index.verified(
        _find_all_edges, "a long, b long, intersection long, `union` long"
    )
    sorted_ids = sort_array(array("a", "b"))
    pairs = edges.select(
        sorted_ids[0].alias("left_id"),
        sorted_ids[1].alias("right_id"),
        "intersection",
        "union",
    )
    return pairs, index.per_document(index.nodes).select(
        "doc_id", col("first_id").alias("group_id")
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the smallest id from each connected component, preserving all columns."""
    sort_key = struct(col("doc_id").isNull(), *DOC_KEY_COLUMNS)
    classes = _compute_classes(docs, similarity, BLOCK_SETS)
    matched = classes.filter(col("n_links") > 0)
    canonical_keys = materialize(
        matched.groupBy("root").agg(F.min(sort_key).alias("keeper"))
    )
    verdict_col = unique_column_name(docs, "verdict")
    is_canonical = bool_or(sort_key == col("keeper")).alias("stays")
    verdict_expr = struct(
        is_canonical, count("*").alias("rows"), F.min("root").alias("root")
    ).alias(verdict_col)
    verdicts = materialize(
        matched.join(canonical_keys, "root").groupBy(*DOC_KEY_COLUMNS).agg(verdict_expr)
    )
    release_materialized(classes, canonical_keys)
    # Only matched documents have a verdict. The rest are not shuffled, however large the verdict table grows.
    candidates, unmatched = split_by_key(docs, verdicts, "doc_id")
    retained = with_verdict(candidates, verdicts, verdict_col).filter(
        coalesce(col(verdict_col)["stays"], lit(True))
    )
    has_duplicate_key = coalesce(
        col(verdict_col)["stays"] & (col(verdict_col)["rows"] > 1), lit(False)
    )
    if verdicts.filter(has_duplicate_key).isEmpty():
        return unmatched.union(retained.drop(verdict_col))
    # Rows with the same id and text share a verdict, so they still need to be deduplicated.
    duplicates = retained.filter(has_duplicate_key).select(
        col(verdict_col)["root"].alias("root"), struct("*").alias("row")
    )
    deduplicated = (
        duplicates.groupBy("root")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return unmatched.union(
        retained.filter(~has_duplicate_key).union(deduplicated).drop(verdict_col)
    )
