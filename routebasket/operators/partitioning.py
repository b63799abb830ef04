"""Skew-resistant joins, window calculations and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    getbit,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from routebasket.functions.values import coalesce_zero, total
from routebasket.sources.storage import fits_broadcast, materialize

# Salting this many of the most frequent keys leaves no unsalted key with more than 0.1% of the rows.
HOT_KEYS = 1000
STREAM_SALTS = 16

# Caps the bitmap at 16 MB of rows. With ten million customers, the false positive rate is about one in seven.
BITMAP_WORDS = 1 << 20

# Each (group, block count) row is a few dozen bytes, so this limits the broadcast to a few megabytes.
MAX_BROADCAST_GROUPS = 100_000

# One load is the maximum number of matrix cells per task. Splitting has overhead, so only groups above
# one load are split; once a group is split, smaller blocks and tasks give better load balancing.
BLOCKS_PER_LOAD = 4
TASKS_PER_LOAD = 16


def is_small(lookup: DataFrame) -> bool:
    """Return whether a materialized table fits the session's broadcast threshold or has few enough rows to broadcast."""
    return fits_broadcast(lookup) or lookup.count() <= HOT_KEYS


def _allocate_salts(counts: DataFrame, key: str, salts: int) -> DataFrame:
    """Allocate salt buckets to the most frequent keys in proportion to their row counts."""
    hot_keys = (
        counts.select(key, "count").orderBy(desc("count")).limit(HOT_KEYS).toArrow()
    )
    row_counts = hot_keys["count"].to_numpy()
    salts_per_key = pa.array(np.ceil(salts * row_counts / row_counts.sum()), pa.int32())
    return counts.sparkSession.createDataFrame(
        pa.table({key: hot_keys[key], "salts": salts_per_key})
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup with one row per key, handling skew in the join key.

    A small lookup is broadcast. Otherwise, the most frequent keys are salted and their lookup rows are
    replicated for each salt. Key frequencies are unavailable for a streaming input, so all its keys are salted.

    Args:
        spread_by: columns hashed together with the partition ID to determine a row's salt.
        counts: optional precomputed row ``count`` per key, which saves a pass over ``df``.
    """
    if is_small(lookup):
        return df.join(broadcast(lookup), key, how)
    if df.isStreaming:
        df, lookup = (
            side.withColumn("salts", lit(STREAM_SALTS)) for side in (df, lookup)
        )
    else:
        counts = df.groupBy(key).count() if counts is None else counts
        hot_keys = _allocate_salts(
            counts,
            key,
            2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        df, lookup = (
            side.join(broadcast(hot_keys), key, "left").fillna({"salts": 1})
            for side in (df, lookup)
        )
    salted = df.withColumn(
        "salt", pmod(F.hash(spark_partition_id(), *spread_by), col("salts"))
    )
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def prefilter_by_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop rows with no match in the materialized ``customers`` table to reduce the size of a later shuffle.

    If the customers are too large to broadcast, a bitmap of their hashed codes is broadcast instead. The
    bitmap allows false positives, so this is only an optimization and does not replace the join.
    """
    codes = customers.select("customer_code")
    if fits_broadcast(codes):
        return df.join(broadcast(codes), "customer_code", "left_semi")
    code_hash = F.hash("customer_code")
    word_index = pmod(shiftright(code_hash, 6), lit(BITMAP_WORDS))
    bit_index = code_hash.bitwiseAND(63)
    word_bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    bitmap = codes.groupBy(word_index.alias("bitmap_word")).agg(
        word_bits.alias("bitmap_bits")
    )
    with_bitmap = df.withColumn("bitmap_word", word_index).join(
        broadcast(bitmap), "bitmap_word"
    )
    return with_bitmap.filter(getbit("bitmap_bits", bit_index) == 1).select(*df.columns)


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Add each named amount's running sum within ``keys``, and its group total as ``<name>_total``.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned evenly;
    each partition is summed independently and offset by the total of the preceding ones. ``order_by`` must
    have no ties, and the keys must not be null.
    """
    # Range boundaries are sampled, so materialize to ensure both passes see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "range_no")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {
                f"{name}_before": coalesce_zero(F.sum(name).over(preceding_window))
                for name in amounts
            }
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in amounts}
        )
        .drop(*amounts)
    )
    running_window = (
        Window.partitionBy(*keys, "range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(f"{name}_before") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    with_totals = partitioned.join(offsets, [*keys, "range_no"]).withColumns(
        running_sums
    )
    return with_totals.drop("range_no", *(f"{name}_before" for name in amounts))


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a one-based row number within each group, scaling to groups of any size."""
    return add_running_totals(df, keys, order_by, **{output_column: lit(1)}).drop(
        f"{output_column}_total"
    )


def keep_latest_periods(
    df: DataFrame, keys: Sequence[str], period: str, num_periods: int
) -> DataFrame:
    """Keep the latest ``num_periods`` rows per key. The input must already have one row per key and period."""
    recency_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc_nulls_last(period))
    )
    return (
        df.withColumn("recency", recency_rank)
        .filter(col("recency") <= num_periods)
        .drop("recency")
    )


class GroupSalting:
    """Size-based salting that hashes each large group's customers into a number of blocks proportional to its size.

    Args:
        group_sizes: one row per group, where ``cells`` is the size of the matrices built for that group.
        max_cells: the threshold above which a group is split.

    Attributes:
        split: the number of ``blocks`` for each split group, or ``None`` if no group is split.
    """

    def __init__(
        self, group_sizes: DataFrame, group_column: str, max_cells: int
    ) -> None:
        self.group = group_column
        load = col("cells") / max_cells
        self._total_load, num_oversized = group_sizes.agg(
            total(load), count_if(load > 1)
        ).first()
        num_blocks = ceil(load * BLOCKS_PER_LOAD).cast("int").alias("blocks")
        self.split = None
        if num_oversized:
            block_counts = materialize(
                group_sizes.filter(load > 1).select(group_column, num_blocks)
            )
            self.split = (
                broadcast(block_counts)
                if num_oversized <= MAX_BROADCAST_GROUPS
                else block_counts
            )

    def spread(self, df: DataFrame, passes: int = 1) -> DataFrame:
        """Repartition by group and ``block``, sizing the partition count for ``passes`` passes over all cells.

        Spark would size partitions by input bytes, which is a poor estimate of the compute cost here.
        """
        spark = df.sparkSession
        max_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        return df.repartition(
            min(max_partitions, 1 + int(self._total_load * passes * TASKS_PER_LOAD)),
            self.group,
            "block",
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to a ``block`` by hashing its ``customer_code``."""
        block = pmod(xxhash64("customer_code"), col("blocks")).cast("int")
        return self._counted(df).withColumn("block", block).drop("blocks")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate group-level rows, such as a group's products, to every ``block`` of the group."""
        if self.split is None:
            return df.withColumn("block", lit(0))
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        return self._counted(df).withColumn("block", block_ids).drop("blocks")

    def _counted(self, df: DataFrame) -> DataFrame:
        if self.split is None:
            return df.withColumn("blocks", lit(1))
        return df.join(self.split, self.group, "left").fillna({"blocks": 1})
