"""Popularity baseline: every customer in a model group gets the group's products ranked by number of buyers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number, when

from routebasket.operators.interactions import model_group, assign_model_groups
from routebasket.operators.partitioning import GroupSalting, skew_aware_join
from routebasket.settings import Model
from routebasket.sources.storage import materialize_all


@dataclass(frozen=True)
class PopularityModel:
    """The fitted baseline: each route's model group, and each group's products with their score and rank."""

    groups: DataFrame
    blocks: GroupSalting
    ranking: DataFrame

    def candidates(self, customers: DataFrame) -> DataFrame:
        """Join each ``route`` and ``customer_code`` row to its group's full ranking, preserving other columns.

        The join fans out far beyond what its input size suggests, so large groups are salted.
        """
        salted_customers = self.blocks.spread(
            self.blocks.assign(skew_aware_join(customers, self.groups, "route"))
        )
        return salted_customers.join(
            self.blocks.copy(self.ranking), ["model_group", "block"]
        ).drop("block")


def _rank_by_popularity(sales_lines: DataFrame, model: Model) -> DataFrame:
    buyer_if_dated = when(col("sale_date").isNotNull(), col("customer_code"))
    buyer_counts = sales_lines.groupBy("route", "sku").agg(
        count_distinct(buyer_if_dated).alias("buyers")
    )
    group_expr = model_group(
        count("*").over(Window.partitionBy("route")), model.min_route_skus
    )
    scores = (
        buyer_counts.withColumn("model_group", group_expr)
        .filter(col("buyers") > 0)
        .groupBy("model_group", "sku")
        .agg(F.sum("buyers").cast("double").alias("score"))
    )
    rank_window = Window.partitionBy("model_group").orderBy(desc("score"), "sku")
    return scores.withColumn("model_rank", row_number().over(rank_window))


def fit_popularity(sales_lines: DataFrame, model: Model) -> PopularityModel:
    """Fit the baseline on materialized sales lines in which every customer has exactly one route."""
    fitted = materialize_all(
        groups=assign_model_groups(sales_lines, model.min_route_skus),
        ranking=_rank_by_popularity(sales_lines, model),
    )
    # Estimate a group's customer count from its best seller's buyer count to avoid another scan of the sales lines.
    group_sizes = (
        fitted["ranking"]
        .groupBy("model_group")
        .agg((F.max("score") * count("*")).alias("cells"))
    )
    return PopularityModel(
        blocks=GroupSalting(group_sizes, "model_group", model.block_cells), **fitted
    )
