"""Tests for the query plan properties that let the jobs scale to large, skewed tables."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from routebasket import Inputs
from routebasket.operators import interactions, partitioning
from routebasket.operators.baskets import frequent_baskets, order_sizes
from routebasket.operators.partitioning import (
    GroupSalting,
    skew_aware_join,
    add_running_totals,
    prefilter_by_customers,
)
from routebasket.plans.data_reports import approx_coverage_rollup
from routebasket.plans.features import recent_suggestions, stock_cover_by_day
from routebasket.plans.preparation import prepare_due_sales
from routebasket.plans.rules import (
    apply_rules,
    popularity_candidates,
    screen_candidates,
)
from routebasket.session import session_options
from routebasket.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    select,
)


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(stock_cover_by_day(spark, sample))
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "sales_extract" in line
    ]
    assert (
        "EqualTo(batch_date,20240516)" in scan
        and "GreaterThanOrEqual(sale_date,2024-05-04)" in scan
    )
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == [
        "company",
        "product_key",
        "sale_date",
        "batch_date",
        "cases",
        "branch",
    ]


def test_rules_plan_has_no_python_udfs_non_equi_joins_or_sales_rescans(spark, sample):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|sales_extract",
        get_executed_plan(apply_rules(spark, sample)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_distributes_hot_keys_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(partitioning, "HOT_KEYS", 3)
    # Keys 0 and 1 each account for a third of the rows, all exact duplicates. The lookup contains only even keys.
    skewed_df = spark.range(9000, numPartitions=64).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key"
    )
    lookup_df = materialize(
        spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_options(
        spark, {**no_broadcast_or_aqe, "spark.sql.shuffle.partitions": "64"}
    ):
        joined_rows = (
            skew_aware_join(skewed_df, lookup_df, "key", how)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:2] for row in joined_rows],
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )
    assert (
        max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 10
    )


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcasts
):
    df = spark.range(-3000, 3000).toDF("customer_code")
    retained_codes = {
        code
        for (code,) in prefilter_by_customers(
            df, materialize(df.filter("customer_code % 3 = 0"))
        ).collect()
    }
    assert retained_codes >= set(range(-3000, 3000, 3)) and len(retained_codes) < 2020


def test_preparation_scans_sales_twice_when_lookups_are_too_large_to_broadcast(
    spark, awkward, no_broadcasts
):
    sales_df = Inputs(spark, awkward)["sales_extract"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    due_sales_df = prepare_due_sales(
        spark,
        Inputs(
            spark,
            awkward,
            sales_extract=sales_df.mapInArrow(count_rows, sales_df.schema),
        ),
    )
    assert_same_rows(due_sales_df.collect(), select(awkward, "FROM prepare_due_sales"))
    assert rows_read.value == 2 * sales_df.count()


def count_shuffles_above_scan(plan: str, column: str) -> int:
    """Count the shuffles between the plan root and the single file scan that reads `column`."""
    lines, count = plan.splitlines(), 0
    (scan_idx,) = [
        idx for idx, line in enumerate(lines) if "FileScan" in line and column in line
    ]
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    depth = depths[scan_idx]
    for idx in reversed(range(scan_idx)):
        if depths[idx] < depth:
            depth = depths[idx]
            count = count + lines[idx][depths[idx] :].startswith("Exchange")
    return count


def test_recent_run_file_name_filter_is_pushed_down_to_history_scan(spark, sample):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(recent_suggestions(spark, sample))
    assert "PushedFilters: [In(file_name, [orders_" in plan and "RLIKE" not in plan


def test_route_sizes_use_two_shuffles_and_handle_nulls_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(
        interactions,
        "number_rows",
        lambda df, keys, order, name: df.withColumn(name, lit(1)),
    )
    sales = [
        (30, 1, 5, 7),
        (30, 1, 5, 7),
        (30, 1, 5, 8),
        (30, 1, None, 8),
        (30, 2, None, None),
        (30, None, 5, 7),
    ]
    sales_df = materialize(
        spark.createDataFrame(
            sales, "company int, route long, customer_code long, sku long"
        )
    )
    sizes_df = interactions.compute_route_sizes(sales_df, min_skus=2)
    assert count_shuffles_above_scan(get_executed_plan(sizes_df), "customer_code") == 2
    assert_same_rows(
        sizes_df.drop("size_rank").collect(),
        [(30, 1, 4, 1, 2, "1"), (30, 2, 1, 0, 0, "pool")],
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(900).select("id", least(col("id") % 10, lit(2)).alias("key"))
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = add_running_totals(df, ["key"], [desc("id")], amount=col("id"))
    assert len(totals_df.inputFiles()) == 8
    expected = []
    for key in range(3):
        ids = [row_id for row_id in reversed(range(900)) if min(row_id % 10, 2) == key]
        expected += [
            (row_id, running_total, sum(ids))
            for row_id, running_total in zip(ids, accumulate(ids))
        ]
    assert collect_sorted_rows(totals_df, "id", "amount", "amount_total") == sorted(
        expected
    )


def test_only_large_groups_are_salted_and_blocks_are_balanced(spark):
    customers_df = spark.range(1050).select(
        col("id").alias("customer_code"), (col("id") < 1000).alias("hot")
    )
    salting = GroupSalting(
        customers_df.groupBy("hot").agg(F.count("*").alias("cells")),
        "hot",
        max_cells=800,
    )
    block_sizes = collect_sorted_rows(
        salting.assign(customers_df).groupBy("hot", "block").count()
    )
    assert [row[:2] for row in block_sizes] == collect_sorted_rows(
        salting.copy(customers_df.select("hot").distinct())
    )
    assert len(block_sizes) == 1 + 5 and max(count for _, _, count in block_sizes) < 250


def test_orders_of_rare_length_count_towards_total_without_building_baskets(spark):
    orders_df = spark.range(1100).selectExpr(
        "1 AS run_date",
        "30 AS compania",
        "least(id, 100) AS cliente",
        "id AS line_no",
        "int(id < 90) AS producto",
    )
    assert collect_sorted_rows(
        frequent_baskets(orders_df, order_sizes(orders_df), 0.05)
    ) == [("0", 10, 101), ("1", 90, 101)]


def test_sketch_rollup_is_within_5_percent_of_exact_counts(spark, sample, empty):
    exact_counts = {
        row[:2]: row[2:] for row in select(sample, "FROM exact_coverage_rollup")
    }
    estimates = {
        row[:2]: row[2:] for row in approx_coverage_rollup(spark, sample).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for key, (line_count, *distinct_counts) in exact_counts.items():
        assert estimates[key][0] == line_count
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(estimates[key][1:], distinct_counts)
        )
    assert approx_coverage_rollup(spark, empty).isEmpty()
