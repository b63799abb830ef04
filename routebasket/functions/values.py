"""Aggregates and column expressions with explicit null and zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)


def coalesce_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def coalesce_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum, treating nulls as 0."""
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from ``old``. A zero baseline gives -1, so new sales count as a decline."""
    return (
        when(old == 0, -1.0)
        .when(new == old, 0.0)
        .otherwise(safe_divide(new - old, old) * 100)
    )


def earliest_value(value: Column, day: Column) -> Column:
    """Aggregate function: return the earliest non-null value. Null dates sort last; ties use the smallest value."""
    sort_key = struct(
        day.isNull().alias("undated"), day.alias("day"), value.alias("value")
    )
    return F.min(when(value.isNotNull(), sort_key))["value"]


def nulls_last(values: Column) -> Column:
    """Move nulls to the end of an array, preserving the order of the other elements."""
    return concat(array_compact(values), F.filter(values, isnull))
