"""Exact top-k inner product search with pivot-based pruning (LAESA: Micó, Oncina and Vidal, 1994).

Each vector's distances to a set of pivots are precomputed. By the triangle inequality, the largest difference
between a query's and a candidate's pivot distances is a lower bound on their distance, which gives an upper bound
on their inner product. Candidates are scored in descending order of that bound until none can enter the top k.

The same bound prunes work before the shuffle. Candidates are partitioned into cells by nearest pivot, and a cell's
min and max pivot distances bound all its candidates. Each query first searches a sample, whose k-th best score is
a lower bound for the final top-k scores, and is then routed only to the cells that can reach that score.

Pruning is most effective on clustered data, and saves little on uniformly distributed high-dimensional data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from routebasket.llm.arrays import to_list_array, lengths_to_offsets
from routebasket.sources.storage import materialize

# Below this squared norm, every inner product fits in a 64-bit integer.
MAX_SQUARED_LENGTH = 9.2e18
# Bounds are widened by this fraction of the squared norms involved, well above double-precision rounding error.
ROUNDING_MARGIN = 1e-9
INITIAL_STEP_SIZE = 64
NO_LOWER_BOUND = np.iinfo(np.int64).min
PIVOT_DISTANCES_SCHEMA = "vec_id long, vector array<long>, distances array<double>"
HITS_SCHEMA = "row_no long, query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null unless all are finite and scores fit in a long."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_norm < MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


def _to_padded_matrix(
    rows: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(rows).to_numpy()
    values = pc.list_flatten(rows).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _distances_to_pivot(vectors: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        vectors - np.pad(pivot, (0, vectors.shape[1] - len(pivot))), axis=1
    )


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, _distances_to_pivot(sample, pivots[-1])
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _add_pivot_distances(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
        distances = np.column_stack(
            [_distances_to_pivot(vectors, pivot) for pivot in pivots]
        )
        yield batch.append_column(
            "distances",
            to_list_array(
                distances.ravel(), lengths_to_offsets([len(pivots)] * len(batch))
            ),
        )


def _squared_lengths(distances: np.ndarray) -> np.ndarray:
    """Compute squared norms from the distance to pivot 0 (the origin), with a margin so they never underestimate."""
    return distances[..., 0] ** 2 + ROUNDING_MARGIN * distances.max(axis=-1) ** 2


class PivotTable:
    """A block of candidate vectors and their precomputed pivot distances."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.squared_lengths = _squared_lengths(distances)
        self.scored = 0

    @classmethod
    def of(cls, table: pa.Table) -> PivotTable:
        return cls(
            table["vec_id"].to_numpy(),
            _to_padded_matrix(table["vector"]),
            _to_padded_matrix(table["distances"]),
        )

    def score_bounds(self, distances: np.ndarray) -> np.ndarray:
        distance_bounds = np.zeros(len(self.ids))
        for candidate_distances, query_distance in zip(
            self.by_pivot, distances, strict=False
        ):
            np.maximum(
                distance_bounds,
                np.abs(candidate_distances - query_distance),
                out=distance_bounds,
            )
        return (
            self.squared_lengths + _squared_lengths(distances) - distance_bounds**2
        ) / 2

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        exclude_id: int | None,
        min_score: int = NO_LOWER_BOUND,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``k`` candidates scoring at least ``min_score``, except ``exclude_id``."""
        bounds = self.score_bounds(distances)
        pending = np.flatnonzero((bounds >= min_score) & (self.ids != exclude_id))
        pending = pending[np.argsort(-bounds[pending])]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        step = max(k, INITIAL_STEP_SIZE)
        # The comparison is inclusive because a candidate whose bound equals min_score can still win the tie-break.
        while len(rows := pending[:step][bounds[pending[:step]] >= min_score]):
            self.scored += len(rows)
            new_scores = self.vectors.take(rows, axis=0) @ query
            qualifies = new_scores >= min_score
            ids = np.append(ids, self.ids[rows[qualifies]])
            scores = np.append(scores, new_scores[qualifies])
            top_idx = np.lexsort((ids, -scores))[:k]
            ids = ids[top_idx]
            scores = scores[top_idx]
            pending = pending[step:]
            step = 2 * step
            min_score = scores[-1] if len(scores) == k else min_score
        return ids, scores

    def search_all(
        self, queries: pa.Table | pa.RecordBatch, min_scores, k: int, skip_own_id: bool
    ) -> Iterator[tuple]:
        """Yield the ``search`` result for each query row. Queries must already have their pivot distances."""
        width = self.vectors.shape[1]
        query_matrices = _to_padded_matrix(queries["vector"], width)[
            :, :width
        ], _to_padded_matrix(queries["distances"])
        for query, distances, query_id, min_score in zip(
            *query_matrices, queries["vec_id"].to_pylist(), min_scores, strict=True
        ):
            yield self.search(
                query, distances, k, query_id if skip_own_id else None, min_score
            )


def _sample_rows(
    df: DataFrame, key_col: str, total_rows: int, sample_size: int
) -> pa.Table:
    """Sample at most ``sample_size`` rows. Filtering by hash first stops every task from sending that many rows."""
    key_hash = xxhash64(key_col)
    return (
        df.filter(pmod(key_hash, lit(max(total_rows // sample_size, 1))) == 0)
        .orderBy(key_hash)
        .limit(sample_size)
        .toArrow()
    )


def _route_queries(
    sample: PivotTable,
    cells: pa.Table,
    k: int,
    skip_own_id: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each query's minimum score (``floor``) and the ``cells`` that may contain a candidate reaching it."""
    cell_ids = cells["cell"].to_numpy()
    min_distances = _to_padded_matrix(cells["nearest"])
    max_distances = _to_padded_matrix(cells["farthest"])
    max_squared_norms = _squared_lengths(max_distances)
    for batch in batches:
        sample_results = sample.search_all(
            batch, [NO_LOWER_BOUND] * len(batch), k, skip_own_id
        )
        min_scores = [
            scores[-1] if len(scores) == k else NO_LOWER_BOUND
            for _, scores in sample_results
        ]
        target_cells = []
        for distances, min_score in zip(
            _to_padded_matrix(batch["distances"]), min_scores, strict=True
        ):
            distance_bounds = np.maximum(
                min_distances - distances, distances - max_distances
            ).max(axis=1, initial=0)
            target_cells.append(
                cell_ids[
                    (
                        max_squared_norms
                        + _squared_lengths(distances)
                        - distance_bounds**2
                    )
                    / 2
                    >= min_score
                ]
            )
        batch = batch.append_column("floor", pa.array(min_scores, pa.int64()))
        yield batch.append_column("cells", pa.array(target_cells, pa.list_(pa.int64())))


def _search_tile(
    candidates: pa.Table, queries: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [np.empty((4, 0), np.int64)]
    if len(candidates) and len(queries):
        results = PivotTable.of(candidates).search_all(
            queries, queries["floor"].to_numpy(), k, skip_own_id
        )
        query_keys = queries["row_no"].to_pylist(), queries["vec_id"].to_pylist()
        for row_no, query_id, (ids, scores) in zip(*query_keys, results, strict=True):
            hits.append(np.stack(np.broadcast_arrays(row_no, query_id, ids, scores)))
    return pa.table(list(np.hstack(hits)), ["row_no", "query_id", "vec_id", "score"])


def _cell_block_count(cell_sizes: Mapping[int, int], block_rows: int) -> Column:
    """Return the number of blocks in each row's cell, or null if the cell is not in ``cell_sizes``."""
    map_entries = [
        lit(value)
        for cell, size in cell_sizes.items()
        for value in (cell, -(-size // block_rows))
    ]
    return try_element_at(create_map(*map_entries).cast("map<long, long>"), col("cell"))


def _group_into_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_block_col: str,
    num_other_blocks: Column,
) -> GroupedData:
    bucketed = df.withColumn(block_col, pmod(xxhash64("row_no"), num_blocks))
    replicated = bucketed.withColumn(
        other_block_col, explode(sequence(lit(0), num_other_blocks - 1))
    )
    return replicated.groupBy("cell", "candidate_block", "query_block")


def _quantize_valid_vectors(df: DataFrame, scale: int) -> DataFrame:
    return df.select(
        col("vec_id").cast("long"), quantize(col("embedding"), scale).alias("vector")
    ).dropna()


class PivotIndex:
    """A reusable index of candidates materialized with their pivot distances. See ``top_k`` for the arguments."""

    def __init__(
        self,
        candidates: DataFrame,
        scale: int = 1024,
        pivots: int = 32,
        sample: int = 4096,
        block_rows: int = 8192,
    ) -> None:
        self.scale = scale
        self.block_rows = block_rows
        total_rows = candidates.count()
        sampled = _sample_rows(
            _quantize_valid_vectors(candidates, scale), "vec_id", total_rows, sample
        )
        self.pivots = choose_pivots(_to_padded_matrix(sampled["vector"]), pivots)
        # Having more cells than blocks would only produce small blocks. The origin is not used as a cell centre.
        centre_distances = F.slice("distances", 2, 1 + total_rows // block_rows)
        cell = coalesce(
            array_position(centre_distances, array_min(centre_distances)), lit(0)
        )
        assigned = self._measured(candidates).withColumns(
            {"cell": cell, "row_no": monotonically_increasing_id()}
        )
        self.rows = materialize(assigned)
        distance_cols = [col("distances")[pivot] for pivot in range(len(self.pivots))]
        range_aggs = array(*map(F.min, distance_cols)).alias("nearest"), array(
            *map(F.max, distance_cols)
        ).alias("farthest")
        self.cells = (
            self.rows.groupBy("cell")
            .agg(count("*").alias("size"), *range_aggs)
            .toArrow()
        )
        self.sample = PivotTable.of(
            _sample_rows(self.rows, "row_no", total_rows, sample)
        )

    def _measured(self, df: DataFrame) -> DataFrame:
        return _quantize_valid_vectors(df, self.scale).mapInArrow(
            partial(_add_pivot_distances, self.pivots), PIVOT_DISTANCES_SCHEMA
        )

    def visits(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return one row per query and ``cell`` that may contain one of the query's top ``k`` candidates."""
        route = partial(_route_queries, self.sample, self.cells, k, skip_own_id)
        routed = self._measured(queries).mapInArrow(
            route, f"{PIVOT_DISTANCES_SCHEMA}, floor long, cells array<long>"
        )
        materialized = materialize(
            routed.withColumn("row_no", monotonically_increasing_id())
        )
        return materialized.withColumn("cell", explode("cells")).drop("cells")

    def search(
        self, queries: DataFrame, k: int = 10, skip_own_id: bool = True
    ) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        routed_queries = self.visits(queries, k, skip_own_id)
        num_query_blocks = _cell_block_count(
            dict(routed_queries.groupBy("cell").count().collect()), self.block_rows
        )
        num_candidate_blocks = _cell_block_count(
            {cell["cell"]: cell["size"] for cell in self.cells.to_pylist()},
            self.block_rows,
        )
        hits = (
            _group_into_tiles(
                self.rows,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            )
            .cogroup(
                _group_into_tiles(
                    routed_queries,
                    "query_block",
                    num_query_blocks,
                    "candidate_block",
                    num_candidate_blocks,
                )
            )
            .applyInArrow(
                lambda candidate_block, query_block: _search_tile(
                    candidate_block, query_block, k, skip_own_id
                ),
                HITS_SCHEMA,
            )
        )
        rank = row_number().over(
            Window.partitionBy("row_no").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: int = 1024,
    skip_own_id: bool = True,
    pivots: int = 32,
    pivot_sample: int = 4096,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the integer inner
    product of the quantized vectors, with ties broken by the smaller id. Each cell's candidates and routed queries
    are split into blocks of about ``block_rows``, and a task searches one pair of blocks, so skewed cells are spread
    across tasks and neither side is broadcast. Pivots and score thresholds come from a sample of ``pivot_sample``
    candidates and affect only performance.

    Rows with a null id or a vector that ``quantize`` rejects are dropped. Shorter vectors are zero-padded. Rows are
    not deduplicated: each candidate row is scored separately, and each query row gets its own results. With
    ``skip_own_id``, candidates with the query's id are excluded. A query with fewer than ``k`` candidates returns
    all of them.
    """
    return PivotIndex(candidates, scale, pivots, pivot_sample, block_rows).search(
        queries, k, skip_own_id
    )
