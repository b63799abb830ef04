"""Customer attributes derived from sales lines.

Every operator here pre-aggregates a customer's lines within each task, so that a heavily skewed
customer contributes only a few rows to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    when,
)

from routebasket.functions.codes import customer_id
from routebasket.functions.dates import month_number
from routebasket.functions.values import (
    earliest_value,
    coalesce_false,
    coalesce_zero,
    total,
)
from routebasket.operators.sales import filter_not_null
from routebasket.operators.visits import DEFAULT_SEGMENT
from routebasket.settings import Scope

CUSTOMER_KEY_COLUMNS = ("company", "customer_code")
NEW_CUSTOMER_DAYS = 365


def first_values(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each customer's ``first_sale`` and, independently per column, the earliest non-null value by sale date."""
    distinct_values = lines.groupBy(*CUSTOMER_KEY_COLUMNS, *columns).agg(
        F.min("sale_date").alias("since")
    )
    first_value_exprs = (
        earliest_value(col(name), col("since")).alias(name) for name in columns
    )
    return distinct_values.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        *first_value_exprs, F.min("since").alias("first_sale")
    )


def classify_tenure(created: Column, run_date: date) -> Column:
    """Return ``new_client`` within a year of creation, ``old_client`` after that, or ``nf`` (not found) for a null date."""
    cutoff_date = lit(run_date - timedelta(days=NEW_CUSTOMER_DAYS))
    return (
        when(created.isNull(), "nf")
        .when(created > cutoff_date, "new_client")
        .otherwise("old_client")
    )


def classify_regularity(lines: DataFrame, run_date: date) -> DataFrame:
    """Classify customers by their active months in the last twelve (``m12``) and six (``m6``) complete months.

    Only a customer's twelve latest active months are considered. Activity in the current month or any
    later month counts toward that limit.
    """
    months_ago = month_number(lit(run_date)) - month_number(col("sale_date"))
    sale_ages = filter_not_null(lines, "sale_date").select(
        *CUSTOMER_KEY_COLUMNS, months_ago.alias("age")
    )
    # whole_months is a bitmask: bit n - 1 is set if the customer made a purchase n months ago.
    activity = sale_ages.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        expr("bit_or(if(age BETWEEN 1 AND 12, shiftleft(1, age - 1), 0))").alias(
            "whole_months"
        ),
        count_distinct(when(col("age") <= 0, col("age"))).alias("later_months"),
    )
    max_active_months = greatest(12 - col("later_months"), lit(0))

    def count_active_months(months: int) -> Column:
        active_months = bit_count(
            coalesce_zero("whole_months").bitwiseAND(2**months - 1)
        )
        return least(active_months, max_active_months).cast("int").alias(f"m{months}")

    m12, m6 = col("m12"), col("m6")
    regularity_class = (
        when(m6 < 4, "Irregular")
        .when(m6 < 6, "Riesgo")
        .when(m12 == 6, "Regular")
        .when(m12 < 12, "Frecuente")
        .otherwise("Super")
    )
    regularity = when(col("regularity_class") == "Irregular", "Irregular").otherwise(
        "Regular"
    )
    return (
        activity.select(
            *CUSTOMER_KEY_COLUMNS, count_active_months(12), count_active_months(6)
        )
        .withColumn("regularity_class", regularity_class)
        .withColumn("regularity", regularity)
    )


def deduplicate_segments(raw_segments: DataFrame) -> DataFrame:
    """Deduplicate the analyst's segment file by ``customer_id``, keeping the minimum label without normalizing it."""
    return (
        filter_not_null(raw_segments, "customer_id")
        .groupBy("customer_id")
        .agg(F.min("segment").alias("segment"))
    )


def attach_segments(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Overwrite ``segment`` with the label from ``deduplicate_segments``, falling back to the default segment."""
    joined = df.drop("segment").join(segments, "customer_id", "left")
    return joined.withColumn("segment", coalesce("segment", lit(DEFAULT_SEGMENT)))


def segment_assignments(
    lines: DataFrame, segments: DataFrame, scope: Scope
) -> DataFrame:
    """Return each customer's segment from the file, demoted line count, and the segment of their earliest line.

    Lines with a zero or negative amount are demoted to the default segment. Lines with a null amount are not.
    """
    line_counts = lines.groupBy(
        "customer_code", coalesce_false(col("net_amount") <= 0).alias("demoted")
    ).agg(count("*").alias("lines"), F.min("sale_date").alias("since"))
    with_segments = attach_segments(
        line_counts.withColumn("customer_id", customer_id(scope)), segments
    )
    effective_segment = when(col("demoted"), DEFAULT_SEGMENT).otherwise(col("segment"))
    return with_segments.groupBy("customer_code", "customer_id", "segment").agg(
        total(when(col("demoted"), col("lines"))).alias("demoted_lines"),
        earliest_value(effective_segment, col("since")).alias("demoted_segment"),
    )
