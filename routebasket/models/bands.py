"""Frequency bands: k-means clustering of each group's purchase frequencies, and the ratings derived from it.

A frequency counts calendar days, so Spark can reduce a group of any size to a histogram of at most a few
hundred bins. One-dimensional k-means has an exact solution, so it needs no seed or convergence check.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    array_size,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from routebasket.operators.partitioning import skew_aware_join
from routebasket.settings import Model
from routebasket.sources.storage import materialize


def best_maxima(values: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the maximum of each of the k clusters that minimise squared error, given ascending weighted values."""
    moments = weights * values.astype(float) ** np.arange(3)[:, None]
    prefix_sums = np.cumsum(moments, axis=1)
    # Entry [i, j] describes the cluster containing values i to j.
    count, sums, squares = prefix_sums[:, None, :] - (prefix_sums - moments)[:, :, None]
    cluster_cost = np.where(count > 0, squares - sums**2 / np.maximum(count, 1), np.inf)
    min_cost, previous_ends = cluster_cost[0], []
    for _ in range(min(k, len(values)) - 1):
        split_costs = min_cost[:-1, None] + cluster_cost[1:]
        previous_ends.append(split_costs.argmin(axis=0))
        min_cost = split_costs.min(axis=0)
    ends = [len(values) - 1]
    for previous_end in reversed(previous_ends):
        ends.append(previous_end[ends[-1]])
    return values[ends[::-1]]


def _histogram_band_maxima(k: Column) -> Column:
    @pandas_udf("array<int>")
    def band_maxima(
        frequencies: pd.Series, pair_counts: pd.Series, num_bands: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(best_maxima, frequencies, pair_counts, num_bands), dtype=object
        )

    return band_maxima("histogram.frequency", "histogram.pairs", k)


def _build_histograms(pairs: DataFrame, group_col: str) -> DataFrame:
    bins = pairs.groupBy(group_col, "frequency").agg(F.count("*").alias("pairs"))
    return bins.groupBy(group_col).agg(
        sort_array(collect_list(struct("frequency", "pairs"))).alias("histogram")
    )


def _cluster_histogram_bins(histograms: DataFrame, group_col: str) -> DataFrame:
    """Return one row per group, ``k`` and frequency, with the cluster ``maxima`` and the bin's ``cluster_no``."""
    bins = histograms.withColumn("maxima", _histogram_band_maxima(col("k"))).select(
        group_col, "k", "maxima", inline("histogram")
    )
    lower_clusters = F.filter(
        "maxima", lambda cluster_max: cluster_max < col("frequency")
    )
    return bins.withColumn("cluster_no", array_size(lower_clusters) + 1)


def describe_bands(pairs: DataFrame, group_col: str, num_bands: int) -> DataFrame:
    """Return each band's size, range and centroid. Groups with few distinct frequencies have fewer bands."""
    bins = _cluster_histogram_bins(
        _build_histograms(pairs, group_col).withColumn("k", lit(num_bands)), group_col
    )
    return bins.groupBy(group_col, "cluster_no").agg(
        F.sum("pairs").alias("pairs"),
        F.min("frequency").alias("min_frequency"),
        F.max("frequency").alias("max_frequency"),
        (F.sum(col("pairs") * col("frequency")) / F.sum("pairs")).alias("centre"),
    )


def band_thresholds(pairs: DataFrame, group_col: str, num_bands: int) -> DataFrame:
    """Return each group's thresholds as ``cuts``: the maximum frequency of every band except the highest."""
    maxima = _build_histograms(pairs, group_col).select(
        group_col, _histogram_band_maxima(lit(num_bands)).alias("maxima")
    )
    return maxima.select(
        group_col, F.slice("maxima", 1, array_size("maxima") - 1).alias("cuts")
    )


def banded_rating(thresholds_col: str, num_bands: int) -> Column:
    """Return ``num_bands`` minus the number of thresholds above ``frequency``. Ties get the higher rating."""
    return num_bands - array_size(
        F.filter(thresholds_col, lambda threshold: threshold > col("frequency"))
    )


def add_band_rating(pairs: DataFrame, group_col: str, num_bands: int) -> DataFrame:
    """Add the group's ``cuts`` and the banded ``rating`` to materialized pairs."""
    thresholds = materialize(band_thresholds(pairs, group_col, num_bands))
    return skew_aware_join(pairs, thresholds, group_col).withColumn(
        "rating", banded_rating("cuts", num_bands)
    )


def add_rating(pairs: DataFrame, group_col: str, model: Model) -> DataFrame:
    """Add a ``rating`` column to materialized pairs, using the model's rating scheme."""
    if model.rating == "frequency":
        return pairs.withColumn("rating", col("frequency"))
    return add_band_rating(pairs, group_col, model.bands)


def band_quality(
    pairs: DataFrame, group_col: str, min_bands: int, max_bands: int
) -> DataFrame:
    """Compute each group's squared error and mean silhouette for every k from ``min_bands`` to ``max_bands``.

    A point's mean squared distance to a cluster is its squared distance to the centroid plus the cluster's
    variance, so no pairwise distances are needed.
    """
    # Repartition because the histograms are so small that Spark would run all the clustering in a single task.
    histograms = _build_histograms(pairs, group_col).repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, group_col
    )
    trials = histograms.withColumn(
        "k", explode(sequence(lit(min_bands), lit(max_bands)))
    )
    bins = _cluster_histogram_bins(
        trials.where(col("k") <= array_size("histogram")), group_col
    )
    trial_window = Window.partitionBy(group_col, "k")
    cluster_window = Window.partitionBy(group_col, "k", "cluster_no")
    frequency = col("frequency")
    weight = col("pairs")
    size = col("size")

    def mean_squared_distance(cluster: Column) -> Column:
        return (frequency - cluster["centre"]) ** 2 + cluster["variance"]

    bins_with_stats = (
        bins.withColumn("size", F.sum(weight).over(cluster_window))
        .withColumn("centre", F.sum(weight * frequency).over(cluster_window) / size)
        .withColumn("error", weight * (frequency - col("centre")) ** 2)
        .withColumn(
            "own",
            struct(
                "cluster_no",
                "centre",
                (F.sum("error").over(cluster_window) / size).alias("variance"),
            ),
        )
        .withColumn(
            "others", array_remove(collect_set("own").over(trial_window), col("own"))
        )
    )
    intra_distance = try_divide(mean_squared_distance(col("own")) * size, size - 1)
    nearest_distance = array_min(transform("others", mean_squared_distance))
    silhouette = when(
        size > 1,
        (nearest_distance - intra_distance)
        / greatest(nearest_distance, intra_distance),
    ).otherwise(0.0)
    return bins_with_stats.groupBy(group_col, "k", "maxima").agg(
        F.sum("error").alias("cost"),
        (F.sum(weight * silhouette) / F.sum(weight)).alias("silhouette"),
    )
