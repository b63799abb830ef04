"""Store a corpus as compressed chunks of whole documents, giving every byte a stable address.

Multi-pass operators identify a position by chunk ID and offset. This keeps their records small, distinguishes
duplicate rows, and lets results be joined back to the corpus without shuffling uncompressed text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from routebasket.llm.arrays import flatten_bytes, to_list_array, slice_by_bytes
from routebasket.llm.documents import select_keyed_text
from routebasket.sources.storage import materialize

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = "doc_ids array<long>, text_hashes array<long>, offsets array<long>, n_bytes long, data binary"

# By default, Parquet buffers 100 rows before its first page size check, which is too many for large rows.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


@dataclass(frozen=True)
class Chunk:
    """Concatenated UTF-8 bytes of a group of documents; document ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    number: int
    doc_ids: pa.Array
    text_hashes: pa.Array
    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> Chunk:
        data = pa.decompress(
            table["data"][row].as_buffer(), table["n_bytes"][row].as_py(), "zstd"
        )
        doc_ids, text_hashes, offsets = (
            table[name][row].values for name in ("doc_ids", "text_hashes", "offsets")
        )
        return cls(
            table["chunk"][row].as_py(),
            doc_ids,
            text_hashes,
            offsets.to_numpy(),
            np.frombuffer(data, np.uint8),
        )


def _compress_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], CHUNK_BYTES)
    ):
        data, offsets = flatten_bytes(docs["text"])
        columns = {
            "doc_ids": docs["doc_id"],
            "text_hashes": docs["text_hash"],
            "offsets": offsets,
        }
        row = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {
                **row,
                "n_bytes": [len(data)],
                "data": [pa.compress(data, "zstd", asbytes=True)],
            }
        )


def store_chunks(
    docs: DataFrame, first_chunk_id: int = 0, batches: int = 1
) -> DataFrame:
    """Materialize all texts as chunks with unique IDs from ``first_chunk_id``, evenly partitioned by ``batch``."""
    chunks = (
        select_keyed_text(docs)
        .mapInArrow(_compress_chunks, CHUNK_SCHEMA)
        .withColumn("chunk", monotonically_increasing_id())
    )
    # The bits above the lowest 33 hold the partition ID; adding it starts each task's round-robin at a different batch.
    batch_id = pmod(shiftright("chunk", 33) + col("chunk") % (1 << 33), lit(batches))
    batched_chunks = chunks.withColumns(
        {"chunk": col("chunk") + first_chunk_id, "batch": batch_id}
    )
    return materialize(batched_chunks, ["batch"], LARGE_ROW_WRITE_OPTIONS)


def map_chunks(
    chunks: DataFrame, kernel: Callable[[Chunk], pa.RecordBatch], schema: str
) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            kernel(Chunk.read(batch, row))
            for batch in batches
            for row in range(len(batch))
        )

    return chunks.mapInArrow(apply_kernel, schema)


def revisit_chunks(
    chunks: DataFrame,
    answers: DataFrame,
    kernel: Callable[[Chunk, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``chunks`` and ``answers`` on ``chunk``, and apply a kernel to each chunk and its matching rows."""
    cogrouped = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk_rows, answer_rows: kernel(Chunk.read(chunk_rows), answer_rows),
        schema,
    )
