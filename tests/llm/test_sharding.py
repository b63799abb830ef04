from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from routebasket.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import CONFLICTING_COLUMNS, make_documents_df, sorted_rows


def reference_shard_assignment(
    key_hashes: dict[int, int], ring: HashRing
) -> dict[int, int]:
    remaining_capacity = ring.capacities(len(key_hashes), 0)
    assignments = {}
    primary_vnode = {
        key: int(np.searchsorted(ring.places, key_hash)) % len(ring.places)
        for key, key_hash in key_hashes.items()
    }
    for max_probes in (1, len(ring.owners)):
        for key in sorted(
            key_hashes.keys() - assignments.keys(),
            key=lambda key: (primary_vnode[key], key_hashes[key]),
        ):
            for shard in (
                ring.owners[(primary_vnode[key] + step) % len(ring.owners)]
                for step in range(max_probes)
            ):
                if remaining_capacity[shard]:
                    remaining_capacity[shard], assignments[key] = (
                        remaining_capacity[shard] - 1,
                        shard,
                    )
                    break
    return assignments


def collect_shard_assignments(docs_df, *args, **kwargs) -> dict[int, int]:
    return dict(
        assign_shards(docs_df, *args, **kwargs).select("doc_id", "shard").collect()
    )


def test_clockwise_overflow_matches_sequential_reference(spark):
    docs_df = spark.range(1003).toDF("doc_id")
    assignments = collect_shard_assignments(docs_df.repartition(5), 8, virtual_nodes=3)
    assert assignments == reference_shard_assignment(
        dict(docs_df.select("doc_id", xxhash64("doc_id")).collect()), HashRing(8, 3)
    )
    assert set(Counter(assignments.values()).values()) == {125, 126}


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        collect_shard_assignments(spark.range(20_000).toDF("doc_id"), num_shards)
        for num_shards in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * len(before) / 17


def test_weighted_shard_load_exceeds_mean_by_less_than_max_row_weight(spark):
    loads = Counter()
    for key, shard in collect_shard_assignments(
        spark.range(1, 500).toDF("doc_id"), 5, weight=col("doc_id"), virtual_nodes=2
    ).items():
        loads[shard] += key
    assert max(loads.values()) < loads.total() / 5 + 499


@pytest.mark.parametrize("copies", [0, 30])
def test_edge_case_rows_get_balanced_shards_and_contiguous_slots(
    spark, tmp_path, copies
):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (2, "long " * 400_000),
        *[(3, "copy")] * copies,
    ]
    assigned_df = assign_shards(make_documents_df(spark, rows), 6)
    assert assigned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS[:2],
        *CONFLICTING_COLUMNS[4:],
        "shard",
        "slot",
    ]
    assert sorted_rows(assigned_df.select("doc_id", "text").collect()) == sorted_rows(
        rows
    )
    write_shards(assigned_df, f"{tmp_path}/shards")
    shard_dirs = sorted(tmp_path.glob("shards/shard=*"))
    slots = [
        pq.read_table(sorted(shard_dir.glob("part-*")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert slots == [
        list(range(len(rows[shard::6]))) for shard in range(min(len(rows), 6))
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
