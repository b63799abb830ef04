"""Category priority weights per subtrade (business type). Categories with lower weights are offered first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    nth_value,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from routebasket.functions.values import coalesce_false, total
from routebasket.operators.sales import filter_not_null
from routebasket.settings import WeightOverride

# Fallback for a category with no weight in a subtrade. Sorts ahead of demoted categories.
DEFAULT_WEIGHT = 5

# A subtrade with at most this many categories uses the volume rank as the weight.
SHORT_LIST_THRESHOLD = 5

# Volumes with a coefficient of variation at or below this threshold are treated as evenly distributed.
LOW_VARIATION_THRESHOLD = 1.2


def compute_category_volumes(lines: DataFrame) -> DataFrame:
    """Sum cases per subtrade and category, including returns. Null subtrades are kept as their own group."""
    return (
        filter_not_null(lines, "category")
        .groupBy("subtrade", "category")
        .agg(total("cases").alias("volume"))
    )


def compute_tiered_weights(volumes: DataFrame) -> DataFrame:
    """Assign category weights by volume rank within each non-null subtrade.

    With more than ``SHORT_LIST_THRESHOLD`` categories, the top four get 1, 1, 2, 2. Any other category gets 3
    if its volume is within a factor of the fourth-ranked volume (4 for evenly distributed volumes, else 2),
    and is otherwise demoted to its rank plus 2.
    """
    volume_window = Window.partitionBy("subtrade").orderBy(desc("volume"), "category")
    unbounded_window = volume_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    category_count = count("*").over(unbounded_window)
    mean_volume = F.sum("volume").over(unbounded_window).cast("double") / category_count
    ranked = filter_not_null(volumes, "subtrade").withColumns(
        {
            "volume_rank": row_number().over(volume_window),
            "variation": try_divide(
                stddev_pop("volume").over(unbounded_window), mean_volume
            ),
            "categories": category_count,
            "fourth_volume": nth_value("volume", 4).over(unbounded_window),
        }
    )
    rank = col("volume_rank")
    # The epsilon prevents floating-point error from misclassifying a variation exactly at the threshold.
    volume_factor = when(
        col("variation") <= LOW_VARIATION_THRESHOLD + 1e-12, 4
    ).otherwise(2)
    weight = (
        when(col("categories") <= SHORT_LIST_THRESHOLD, rank)
        .when(rank <= 2, 1)
        .when(rank <= 4, 2)
        .when(col("volume") * volume_factor >= col("fourth_volume"), 3)
        .otherwise(rank + 2)
    )
    return ranked.select(
        "subtrade",
        "category",
        "volume",
        "volume_rank",
        "variation",
        weight.alias("weight"),
    )


def _is_overridden(override: WeightOverride) -> Column:
    is_listed = coalesce_false(
        col("subtrade").isin([name for name in override.subtrades if name is not None])
    )
    return is_listed | isnull("subtrade") if None in override.subtrades else is_listed


def override_weights(weights: DataFrame, override: WeightOverride | None) -> DataFrame:
    """Replace all weights of the overridden subtrades with the manual ones, and record each weight's ``origin``."""
    computed_weights = weights.select(
        "subtrade", "category", "weight", lit("computed").alias("origin")
    )
    if override is None:
        return computed_weights
    weight_map = map_from_arrays(
        lit(list(override.weights)), lit(list(override.weights.values()))
    )
    manual_weights = (
        weights.sparkSession.range(1, numPartitions=1)
        .select(
            explode(
                array_distinct(lit(list(override.subtrades)).cast("array<string>"))
            ).alias("subtrade")
        )
        .select(
            "subtrade",
            explode(weight_map.cast("map<string, int>")).alias("category", "weight"),
        )
        .withColumn("origin", lit("override"))
    )
    return computed_weights.filter(~_is_overridden(override)).unionByName(
        manual_weights
    )


def join_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Left join ``weight`` and ``origin`` from the output of ``override_weights`` on subtrade and category."""
    lookup = weights.withColumnsRenamed(
        {"subtrade": "for_subtrade", "category": "for_category"}
    )
    join_condition = col("subtrade").eqNullSafe(col("for_subtrade")) & (
        col("category") == col("for_category")
    )
    joined = df.join(lookup, join_condition, "left").drop(
        "for_subtrade", "for_category"
    )
    return joined.fillna({"weight": DEFAULT_WEIGHT, "origin": "default"})
