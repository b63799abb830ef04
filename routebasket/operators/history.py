"""Suggestion history: repeat suppression, repeat detection and conversion metrics.

A history DataFrame has the columns ``run_date``, ``customer_id`` and ``sku``. A run is identified by its visit date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    get,
    lag,
    lit,
    posexplode,
    sort_array,
    when,
)

from routebasket.functions.codes import (
    COMPANY_WIDTH,
    customer_id,
    customer_key,
    last_token,
    pad_code,
)
from routebasket.functions.values import safe_divide, total
from routebasket.settings import Scope, Settings
from routebasket.sources.order_files import (
    parse_file_name_date,
    order_file_name,
    with_run_date,
)

HISTORY_COLUMNS = ("run_date", "customer_id", "sku")


def _with_customer_and_sku(order_lines: DataFrame, scope: Scope) -> DataFrame:
    key = customer_key(scope.country, col("compania"), col("cliente"))
    return order_lines.withColumns({"customer_id": key, "sku": col("producto")})


def orders_with_run_date(order_lines: DataFrame, scope: Scope) -> DataFrame:
    """Keep lines from validly named order files, adding ``run_date`` (from the file name), ``customer_id`` and ``sku``."""
    return _with_customer_and_sku(with_run_date(order_lines), scope)


def filter_company_orders(orders: DataFrame, scope: Scope) -> DataFrame:
    """Like ``with_customer_code``, but uses the key columns in ``orders_with_run_date`` output to avoid parsing."""
    company_orders = orders.filter(
        col("compania") == pad_code(lit(scope.company), COMPANY_WIDTH)
    )
    return company_orders.withColumn("customer_code", col("cliente"))


def with_customer_code(df: DataFrame, scope: Scope) -> DataFrame:
    """Keep rows whose ``customer_id`` belongs to the company in scope, and add the parsed ``customer_code``."""
    parsed = df.withColumn(
        "customer_code", last_token(col("customer_id")).try_cast("bigint")
    )
    return parsed.filter(col("customer_id") == customer_id(scope))


def _latest_run_dates(
    run_dates: DataFrame, settings: Settings, known_runs: Sequence[date]
) -> list[date]:
    """Collect the latest of the given distinct run dates. The result is small, and literals let Spark prune the history."""
    num_runs = settings.rules.suggested_runs
    target_date = settings.target_date
    latest_rows = (
        run_dates.filter(col("run_date") < lit(target_date))
        .orderBy(desc("run_date"))
        .take(num_runs)
    )
    dates = {row.run_date for row in latest_rows} | {
        day for day in known_runs if day < target_date
    }
    return sorted(dates, reverse=True)[:num_runs]


def filter_latest_runs(
    history: DataFrame, settings: Settings, known_runs: Sequence[date] = ()
) -> DataFrame:
    """Filter the history to the latest runs before the target date, so a rerun does not suppress its own suggestions.

    The lookback is measured in runs, not days. It includes ``known_runs``, even if they produced no suggestions.
    """
    dates = _latest_run_dates(
        history.select("run_date").distinct(), settings, known_runs
    )
    return history.filter(col("run_date").isin(dates))


def filter_recent_order_files(
    order_lines: DataFrame, settings: Settings, known_runs: Sequence[date] = ()
) -> DataFrame:
    """Like ``filter_latest_runs`` on ``orders_with_run_date``, but filters by file name to allow predicate pushdown."""
    # Spark would push a filter on a plain grouping key below the aggregation and evaluate it on every line.
    file_names = (
        order_lines.groupBy("file_name")
        .count()
        .select(when(col("count") > 0, col("file_name")))
    )
    dates = _latest_run_dates(
        with_run_date(file_names.toDF("file_name")), settings, known_runs
    )
    recent_lines = order_lines.filter(
        col("file_name").isin([order_file_name(day) for day in dates])
    )
    return _with_customer_and_sku(
        recent_lines.withColumn("run_date", parse_file_name_date(col("file_name"))),
        settings.scope,
    )


def count_suggestions_by_pair(history: DataFrame) -> DataFrame:
    """Return the run count and latest run date for each suggested customer-product pair."""
    run_count = count_distinct("run_date").cast("int").alias("runs")
    return history.groupBy("customer_id", "sku").agg(
        run_count, F.max("run_date").alias("last_run")
    )


def aggregate_suggestion_history(history: DataFrame) -> DataFrame:
    """Return each pair's run count and two latest run dates. Supports streaming, with one date per run in state."""
    dates = sort_array(collect_set("run_date"), asc=False)
    return (
        history.groupBy("customer_id", "sku")
        .agg(dates.alias("dates"))
        .select(
            "customer_id",
            "sku",
            array_size("dates").alias("runs"),
            get("dates", 0).alias("last_run"),
            get("dates", 1).alias("previous_run"),
        )
    )


def find_early_repeats(history: DataFrame, lookback_runs: int) -> DataFrame:
    """Find suggestions that repeat a customer-product pair within ``lookback_runs`` runs of its previous suggestion."""
    # There is at most one run per calendar day, so the collected array stays small regardless of history size.
    run_dates = (
        history.select("run_date")
        .distinct()
        .agg(sort_array(collect_list("run_date")).alias("runs"))
    )
    indexed_runs = run_dates.select(posexplode("runs").alias("run_no", "run_date"))
    suggestions = (
        history.select(*HISTORY_COLUMNS)
        .distinct()
        .join(broadcast(indexed_runs), "run_date")
    )
    pair_window = Window.partitionBy("customer_id", "sku").orderBy("run_date")
    gaps = suggestions.select(
        "customer_id",
        "sku",
        "run_date",
        lag("run_date").over(pair_window).alias("previous_run"),
        (col("run_no") - lag("run_no").over(pair_window)).alias("runs_between"),
    )
    early_repeats = gaps.filter(col("runs_between") <= lookback_runs)
    return early_repeats.withColumn(
        "days_between", datediff("run_date", "previous_run")
    )


def compute_conversion(
    orders: DataFrame, lines: DataFrame, settings: Settings, window_days: int = 7
) -> DataFrame:
    """Compute conversions and revenue per past run and product, counting purchases within ``window_days`` days."""
    past_orders = filter_company_orders(
        orders.filter(col("run_date") < lit(settings.target_date)), settings.scope
    )
    suggestions = past_orders.select("run_date", "customer_code", "sku").distinct()
    first_run_date = past_orders.agg(F.min("run_date")).scalar()
    # Pre-aggregate to one row per pair and day, so join fan-out is bounded by days rather than by line count.
    purchases = (
        lines.filter((col("cases") > 0) & (col("sale_date") >= first_run_date))
        .groupBy(
            col("customer_code").alias("buyer"),
            col("sku").alias("bought_sku"),
            "sale_date",
        )
        .agg(F.sum("net_amount").alias("net_amount"))
    )
    join_condition = (
        (col("customer_code") == col("buyer"))
        & (col("sku") == col("bought_sku"))
        & datediff("sale_date", "run_date").between(0, window_days - 1)
    )
    outcomes = (
        suggestions.join(purchases, join_condition, "left")
        .groupBy("run_date", "customer_code", "sku")
        .agg(count("buyer").alias("purchases"), F.sum("net_amount").alias("net_amount"))
    )
    suggestion_count = count("*")
    conversion_count = count_if(col("purchases") > 0)
    rates = outcomes.groupBy("run_date", "sku").agg(
        suggestion_count.alias("suggestions"),
        conversion_count.alias("converted"),
        safe_divide(conversion_count, suggestion_count).alias("conversion_rate"),
        total("net_amount").cast("decimal(28,2)").alias("net_amount"),
    )
    return rates.withColumn(
        "complete", date_add("run_date", window_days - 1) <= lit(settings.run_date)
    )
