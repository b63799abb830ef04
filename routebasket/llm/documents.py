"""Shared Spark helpers for reading documents, applying Arrow kernels and joining per-document results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from routebasket.llm.arrays import groups, slice_by_bytes

# Results use a composite key of ID and text hash, so null or duplicate IDs never conflate different texts.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")

# Caps the bitmap at 16 MB of rows. With ten million keys, the false positive rate is about one in seven.
BITMAP_WORDS = 1 << 20


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and ``text``, so input columns cannot collide with temporary ones."""
    text = text_or_empty()
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def with_verdict(docs: DataFrame, verdicts: DataFrame, name: str) -> DataFrame:
    """Left join column ``name`` from ``verdicts``, which is unique on ``DOC_KEY_COLUMNS``; unmatched rows get null."""
    join_key = unique_column_name(docs, "identity")
    keyed_verdicts = verdicts.select(struct(*DOC_KEY_COLUMNS).alias(join_key), name)
    doc_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return (
        docs.drop(name)
        .withColumn(join_key, doc_key)
        .join(keyed_verdicts, join_key, "left")
        .drop(join_key)
    )


def split_by_key(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches on an integer ``key``.

    The keys of the materialized ``lookup_df`` are broadcast as a fixed-size bitmap (a single-hash Bloom filter), so
    the first result can contain false positives. This prunes most rows before a join but does not replace the join.
    Null is treated like any other key.
    """
    num_words = min(lookup_df.count() // 2 + 1, BITMAP_WORDS)
    word_col = unique_column_name(df, "bitmap_word")
    bits_col = unique_column_name(df, "bitmap_bits")
    key_hash = xxhash64(col(key).cast("long"))
    word_idx = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_idx = key_hash.bitwiseAND(63).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bitmap = lookup_df.groupBy(word_idx.alias(word_col)).agg(bitmask.alias(bits_col))
    joined = df.withColumn(word_col, word_idx).join(broadcast(bitmap), word_col, "left")
    is_candidate = getbit(coalesce(col(bits_col), lit(0)), bit_idx) == 1
    return joined.filter(is_candidate).drop(word_col, bits_col), joined.filter(
        ~is_candidate
    ).drop(word_col, bits_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply a kernel returning one value per text, in slices of about ``slice_bytes``. Nulls become empty strings."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield kernel(texts[row_slice].cast(pa.string()).fill_null(""))

    # Kernels are deterministic, but this flag stops Spark from inlining the UDF into a filter and evaluating it twice.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(
        text.cast("string")
    )


def map_groups(
    df: DataFrame,
    keys: tuple[str, ...],
    kernel: Callable[[tuple, Iterator[pa.RecordBatch]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by integer keys and stream each group's batches through a kernel."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in groups(batches, *keys):
            if len(result := kernel(key, group)):
                yield result

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_kernel, schema)
    )


def choose_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count that respects ``max_partition_size`` and gives each core at least four partitions."""
    return max(
        -(-total_size // max_partition_size), 4 * spark.sparkContext.defaultParallelism
    )
