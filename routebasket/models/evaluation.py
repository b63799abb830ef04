"""Temporal holdout evaluation of how well the models predict first purchases, against a popularity baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count_if,
    desc,
    row_number,
    sort_array,
    struct,
)

from routebasket.models.als import size_blocks, train_factors
from routebasket.models.ranking import rank_products
from routebasket.settings import Model
from routebasket.sources.storage import materialize_all


def holdout_hits(
    pairs: DataFrame, group_col: str, model: Model, top_k: int
) -> DataFrame:
    """Count each ranker's top-k hits for every customer with a first purchase in the holdout period.

    ``pairs`` must be materialized and hold the training period's ``frequency``. Pairs with frequency 0 were bought
    only in the holdout period. Neither ranker trains on them, and they count only if the group had sold the
    product before.
    """
    customer_key = [group_col, "customer_code"]
    is_seen = col("frequency") > 0
    train_pairs = pairs.filter(is_seen)
    blocks = size_blocks(train_pairs, group_col, model)
    popularity_window = Window.partitionBy(group_col).orderBy(desc("count"), "sku")
    fitted = materialize_all(
        factors=train_factors(train_pairs, blocks, "frequency", model),
        popularity=train_pairs.groupBy(group_col, "sku")
        .count()
        .withColumn("place", row_number().over(popularity_window)),
    )

    # A product's rank among unseen products is its overall rank minus the number of seen products ranked above it.
    running_window = (
        Window.partitionBy(*customer_key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    held_out = (
        pairs.join(fitted["popularity"], [group_col, "sku"])
        .withColumn(
            "unseen_place", col("place") - count_if(is_seen).over(running_window)
        )
        .filter(~is_seen)
        .groupBy(*customer_key)
        .agg(
            collect_list("sku").alias("new_skus"),
            count_if(col("unseen_place") <= top_k).alias("popularity_hits"),
        )
    )
    predictions = (
        rank_products(fitted["factors"], blocks, seen=train_pairs, top=top_k)
        .groupBy(*customer_key)
        .agg(
            sort_array(collect_list(struct("model_rank", "sku")))["sku"].alias(
                "top_skus"
            )
        )
    )
    return held_out.join(predictions, customer_key).select(
        *customer_key,
        array_size("new_skus").alias("held_out"),
        "top_skus",
        array_size(array_intersect("top_skus", "new_skus")).alias("hits"),
        col("popularity_hits").cast("int"),
    )
