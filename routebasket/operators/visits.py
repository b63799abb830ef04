"""Filter and deduplicate the visit plan, and determine when each customer is due for a visit."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from routebasket.functions.codes import customer_id
from routebasket.functions.dates import iso_weekday
from routebasket.functions.text import has_token, map_lookup
from routebasket.functions.values import coalesce_false
from routebasket.settings import Scope, Settings

# Maps the plan's segment codes to names. All other codes, including S3, map to DEFAULT_SEGMENT.
SEGMENTS = {"S1": "BLINDAR", "S2": "DESARROLLAR", "S4": "MANTENER"}
DEFAULT_SEGMENT = "OPTIMIZAR"

# Weekly customers always pass the cadence check. Other cadences require more than this many elapsed days.
WEEKLY_CADENCE = "F1"
MIN_DAYS_BETWEEN_VISITS = {"F2": 13, "F3": 20, "F4": 27}

# A missing last visit defaults to this many days before the run date.
DEFAULT_DAYS_SINCE_VISIT = 7

TIE_BREAKERS = ("route", "module", "branch", "visit_days", "cadence", "segment_code")


def is_in_scope(scope: Scope) -> Column:
    """Return whether a plan row matches the scope's company and channel."""
    return (col("company") == scope.company) & (col("channel") == scope.channel)


def filter_visits_to_scope(visits: DataFrame, scope: Scope) -> DataFrame:
    """Filter plan rows to the scope's company, channel and routes."""
    route = col("route")
    return visits.filter(
        is_in_scope(scope)
        & (route.isNotNull() if scope.routes is None else route.isin(*scope.routes))
    )


def build_current_plan(visits: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate the plan to the row with the latest visit per in-scope customer, and add its segment.

    A null last visit is filled first, so it takes precedence over an older recorded one. Ties are broken by
    ``TIE_BREAKERS`` ascending, nulls last. Deduplication uses an aggregate, so it supports streaming input.
    """
    scoped_visits = filter_visits_to_scope(visits, settings.scope).withColumn(
        "last_visit",
        coalesce("last_visit", lit(settings.days_ago(DEFAULT_DAYS_SINCE_VISIT))),
    )
    tie_break_fields = [
        field
        for name in TIE_BREAKERS
        for field in (isnull(name).alias(f"no_{name}"), name)
    ]
    sort_key = struct(
        (-unix_date("last_visit")).alias("age"), *tie_break_fields, "last_visit"
    )
    latest_visits = scoped_visits.groupBy("customer_code").agg(
        F.min(sort_key).alias("row")
    )
    return latest_visits.select(
        customer_id(settings.scope),
        "customer_code",
        "row.route",
        "row.module",
        "row.branch",
        "row.visit_days",
        "row.cadence",
        "row.last_visit",
        map_lookup(col("row.segment_code"), SEGMENTS, DEFAULT_SEGMENT).alias("segment"),
    )


def is_scheduled(day: Column) -> Column:
    """Return whether the weekday of ``day`` is in the plan row's ``visit_days``."""
    return has_token(col("visit_days"), iso_weekday(day).cast("string"))


def is_cadence_elapsed(day: Column, last_visit: Column) -> Column:
    """Return whether the row's ``cadence`` allows a visit on ``day``, counting elapsed days up to the day before."""
    cadence = col("cadence")
    elapsed_days = datediff(day, last_visit) - 1
    return coalesce_false(
        (cadence == WEEKLY_CADENCE)
        | (elapsed_days > map_lookup(cadence, MIN_DAYS_BETWEEN_VISITS, None))
    )


def is_due(visit_date: date) -> Column:
    return is_scheduled(lit(visit_date)) & is_cadence_elapsed(
        lit(visit_date), col("last_visit")
    )


def filter_due_tomorrow(plan: DataFrame, settings: Settings) -> DataFrame:
    """Filter the current plan to customers due for a visit on the day after the run date."""
    elapsed_days = datediff(lit(settings.run_date), "last_visit")
    return plan.filter(is_due(settings.target_date)).withColumn(
        "elapsed_days", elapsed_days
    )


def summarize_route_schedules(plan: DataFrame) -> DataFrame:
    """Count total and unscheduled customers per route, and collect the route's distinct weekday schedules."""
    schedule_counts = plan.groupBy("route", "visit_days").agg(
        count("*").alias("customers")
    )
    return schedule_counts.groupBy("route").agg(
        F.sum("customers").alias("customers"),
        F.sum(when(isnull("visit_days"), col("customers")).otherwise(0)).alias(
            "unscheduled"
        ),
        sort_array(collect_list("visit_days")).alias("schedules"),
    )


def build_visit_calendar(plan: DataFrame, start_date: date, num_days: int) -> DataFrame:
    """Count scheduled and visited customers per route and day. Each visit resets the customer's cadence."""
    date_range = sequence(
        lit(start_date), lit(start_date + timedelta(days=num_days - 1))
    )

    def append_visit_if_due(visit_dates: Column, day: Column) -> Column:
        last_visit = coalesce(array_max(visit_dates), "last_visit")
        return when(
            is_cadence_elapsed(day, last_visit), array_append(visit_dates, day)
        ).otherwise(visit_dates)

    # Customers with the same values in these columns share a calendar, so compute it once per group.
    schedule_groups = plan.groupBy("route", "visit_days", "cadence", "last_visit").agg(
        count("*").alias("customers")
    )
    calendars = (
        schedule_groups.withColumn("scheduled", F.filter(date_range, is_scheduled))
        .withColumn(
            "visited",
            aggregate("scheduled", array().cast("array<date>"), append_visit_if_due),
        )
        .withColumn("visit_date", explode(date_range))
    )
    return calendars.groupBy("route", "visit_date").agg(
        *(
            F.sum(
                array_contains(name, col("visit_date")).cast("int") * col("customers")
            ).alias(name)
            for name in ("scheduled", "visited")
        )
    )
