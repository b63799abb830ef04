"""Output formats for the selected recommendations (picks): order lines and the analyst detail report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from routebasket.functions.codes import BRANCH_WIDTH, COMPANY_WIDTH, pad_code
from routebasket.operators.customers import (
    CUSTOMER_KEY_COLUMNS,
    first_values,
    classify_regularity,
    classify_tenure,
)
from routebasket.settings import Settings

# Sales line columns required by the detail report in addition to those the rules use.
LABEL_COLUMNS = ("trade", "created", "visit_days", "cadence", "last_visit")

DETAIL_COLUMNS = (
    "customer_id",
    "category",
    "sku",
    "category_count",
    "description",
    "trade",
    "subtrade",
    "regularity",
    "created",
    "tenure",
    "segment",
    "visit_days",
    "cadence",
    "last_visit",
    "company",
    "branch",
    "customer_code",
    "module",
    "route",
    "weight",
    "category_rank",
)


def order_lines(picks: DataFrame, settings: Settings) -> DataFrame:
    """Map each pick to a one-case line in the order file schema, followed by its segment, category and rank."""
    return picks.select(
        lit(settings.scope.country).alias("pais"),
        pad_code(col("company"), COMPANY_WIDTH).alias("compania"),
        pad_code(col("branch"), BRANCH_WIDTH).alias("sucursal"),
        col("customer_code").alias("cliente"),
        col("module").alias("modulo"),
        col("sku").alias("producto"),
        lit(1).alias("cajas"),
        lit(0).alias("unidades"),
        lit(settings.target_date).alias("fecha"),
        "segment",
        "category",
        "category_rank",
    )


def build_customer_labels(lines: DataFrame, run_date: date) -> DataFrame:
    """Build ``LABEL_COLUMNS``, regularity and tenure per customer. ``trade`` is set to null for irregular customers."""
    regularity = classify_regularity(lines, run_date).select(
        *CUSTOMER_KEY_COLUMNS, "regularity_class", "regularity"
    )
    labels = (
        first_values(lines, LABEL_COLUMNS)
        .drop("first_sale")
        .join(regularity, list(CUSTOMER_KEY_COLUMNS), "left")
    )
    trade = when(col("regularity") == "Irregular", None).otherwise(col("trade"))
    return labels.withColumns(
        {"trade": trade, "tenure": classify_tenure(col("created"), run_date)}
    ).drop("company")


def enrich_picks(
    picks: DataFrame, labels: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Add the remaining ``DETAIL_COLUMNS`` to the picks. Joining the labels never duplicates or drops a pick."""
    return picks.join(labels, "customer_code", "left").join(descriptions, "sku", "left")
