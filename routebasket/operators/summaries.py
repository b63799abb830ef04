"""Compact sales aggregates that answer coverage queries without rescanning the sales lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from routebasket.functions.dates import month_start
from routebasket.operators.sales import filter_not_null

# 2^13 HyperLogLog registers: at most 8 kB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13


def build_coverage_sketches(lines: DataFrame) -> DataFrame:
    """Count lines and build mergeable HLL sketches of customers and customer-product pairs per branch and month."""
    customer_hash = xxhash64("company", "customer_code")
    return (
        filter_not_null(lines, "branch", "sale_date")
        .groupBy("branch", month_start(col("sale_date")).alias("sale_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(customer_hash, SKETCH_BITS).alias("customers"),
            hll_sketch_agg(xxhash64(customer_hash, "sku"), SKETCH_BITS).alias("pairs"),
        )
    )


def roll_up_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per branch and month, per branch, per month and overall. Null keys mark totals."""
    return sketches.cube("branch", "sale_month").agg(
        F.sum("line_count").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("customers", "pairs")
        ),
    )


def compute_frequency_quantiles(pairs: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute the buyer count and purchase frequency quantiles for each product.

    Uses a histogram with one bin per frequency, which is exact and smaller than a quantile sketch.
    """
    product_window = Window.partitionBy("sku")
    histogram = (
        pairs.groupBy("sku", "frequency")
        .count()
        .withColumn("up_to", F.sum("count").over(product_window.orderBy("frequency")))
        .withColumn("buyers", F.sum("count").over(product_window))
    )
    quantiles = (
        F.min(
            when(col("up_to") * 100 >= col("buyers") * percent, col("frequency"))
        ).alias(f"p{percent}")
        for percent in percents
    )
    return histogram.groupBy("sku", "buyers").agg(*quantiles)
