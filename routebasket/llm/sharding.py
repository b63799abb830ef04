"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a ring, and a key maps to the next node clockwise. Once a shard is full, its
keys overflow clockwise to the next node whose shard has capacity. All keys in an arc share the same probe sequence,
so overflow is planned from per-arc totals and keys are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from routebasket.llm.arrays import GOLDEN_RATIO_64, mix64
from routebasket.operators.partitioning import number_rows, add_running_totals

# The ring and its allocation plan are broadcast, and each has about one row per virtual node.
MAX_VIRTUAL_NODES = 1 << 20


class HashRing:
    """Virtual nodes in clockwise order. A node's position depends only on its shard and its index in that shard."""

    def __init__(self, shards: int, virtual_nodes: int) -> None:
        if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_VIRTUAL_NODES:
            raise ValueError(
                f"a ring has from 1 to {MAX_VIRTUAL_NODES} virtual nodes in all"
            )
        shard_ids, node_ids = np.divmod(
            np.arange(shards * virtual_nodes), virtual_nodes
        )
        positions = mix64(
            (shard_ids << 32 | node_ids).view(np.uint64) + GOLDEN_RATIO_64
        ).view(np.int64)
        ring_order = np.argsort(positions)
        self.shards = shards
        self.places = positions[ring_order]
        self.owners = shard_ids[ring_order].tolist()

    def arc(self, position: Column) -> Column:
        """Return the index of the first node at or after a ring position."""
        node_positions = self.places

        def find_next_node(positions: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(node_positions, positions.to_numpy())
                % len(node_positions)
            )

        return arrow_udf(find_next_node, "long")(position)

    def capacities(self, total_load: int, slack: float) -> list[int]:
        base_load, remainder = divmod(total_load, self.shards)
        return [
            base_load + (shard < remainder) + math.floor(slack * base_load)
            for shard in range(self.shards)
        ]

    def route(
        self, loads: Mapping[int, int], slack: float
    ) -> dict[int, list[tuple[int, int]]]:
        """Allocate each arc's load to shards, returning ``(shard, cumulative load assigned)`` pairs per arc."""
        free_capacity = self.capacities(sum(loads.values()), slack)
        allocations = {}
        # Fill each shard from its own arcs first, so overflow never displaces a key from its primary shard.
        for arc in sorted(loads):
            amount = min(loads[arc], free_capacity[self.owners[arc]])
            free_capacity[self.owners[arc]] -= amount
            allocations[arc] = [(self.owners[arc], amount)]
        for arc, arc_allocations in allocations.items():
            node, assigned_load = arc, arc_allocations[0][1]
            while assigned_load < loads[arc]:
                node = (node + 1) % len(self.owners)
                if amount := min(
                    loads[arc] - assigned_load, free_capacity[self.owners[node]]
                ):
                    free_capacity[self.owners[node]] -= amount
                    assigned_load += amount
                    arc_allocations.append((self.owners[node], assigned_load))
        return allocations


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    key: str = "doc_id",
    weight: Column | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column that numbers each shard's rows from 0 in ring order, without gaps.

    Args:
        weight: a row's load, such as its size in bytes. Defaults to 1; nulls and values below 1 also count as 1.
        slack: the fraction by which a shard may exceed an even share. At 0, row counts differ by at most one,
            and a weighted shard exceeds its share by less than one row. Higher values reduce overflow.

    The result is independent of input order and partitioning. Null keys are treated like any other key. Rows
    with the same key, including duplicates, each get their own slot and overflow if they exceed a shard's capacity.
    Empty input gives empty output. Other columns are preserved, but ``shard`` and ``slot`` are overwritten.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    ring = HashRing(shards, virtual_nodes)
    position = xxhash64(key)
    hashed_df = docs.select(
        struct("*").alias("row"),
        ring.arc(position).alias("arc"),
        greatest(lit(1), lit(1) if weight is None else weight)
        .cast("long")
        .alias("weight"),
        # The last field only breaks ties between exact duplicates, so that they can also be split across tasks.
        struct(
            position, xxhash64(to_json(struct("*"))), monotonically_increasing_id()
        ).alias("turn"),
    )
    running_totals_df = add_running_totals(
        hashed_df, ["arc"], [col("turn")], load=col("weight")
    )
    loads = dict(running_totals_df.groupBy("arc").agg(F.max("load_total")).collect())
    plan_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [
                {"arc": arc, "stops": allocations}
                for arc, allocations in ring.route(loads, slack).items()
            ],
            pa.schema(
                {
                    "arc": pa.int64(),
                    "stops": pa.list_(
                        pa.struct({"shard": pa.int32(), "placed": pa.int64()})
                    ),
                }
            ),
        )
    )
    allocation = F.filter("stops", lambda x: x["placed"] > col("load") - col("weight"))[
        0
    ]
    sharded_df = running_totals_df.join(broadcast(plan_df), "arc").select(
        "row", "turn", allocation["shard"].alias("shard")
    )
    numbered_df = number_rows(sharded_df, ["shard"], [col("turn")], "number")
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return numbered_df.select(
        *passthrough_cols, "shard", (col("number") - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
