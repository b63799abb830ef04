"""Column expressions for codes and pipe-delimited composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    split_part,
    substring_index,
    when,
)

from routebasket.settings import Scope

COMPANY_WIDTH = 4
BRANCH_WIDTH = 2


def pad_code(code: Column, width: int) -> Column:
    """Zero-pad a code to at least ``width`` characters. Unlike ``lpad``, this never truncates longer codes."""
    code_str = code.cast("string")
    return lpad(code_str, greatest(length(code_str), lit(width)), "0")


def customer_key(country: str, company: Column, customer_code: Column) -> Column:
    """Build a composite customer key such as ``MX|0030|1234``. Returns null if any component is null."""
    return concat(lit(f"{country}|"), company, lit("|"), customer_code.cast("string"))


def customer_id(scope: Scope) -> Column:
    """Build the ``customer_id`` column from ``customer_code`` and the scope's country and company."""
    company = pad_code(lit(scope.company), COMPANY_WIDTH)
    return customer_key(scope.country, company, col("customer_code")).alias(
        "customer_id"
    )


def last_token(key: Column) -> Column:
    return substring_index(key, "|", -1)


def is_numeric_code(token: Column) -> Column:
    """Check whether a token is 1 to 18 ASCII digits, which guarantees that it fits in a bigint."""
    return token.rlike(r"\A[0-9]{1,18}\z")


def extract_code_from_key(key: Column, position: int) -> Column:
    """Extract the numeric code at a 1-based position in a key, or null if it is missing or invalid."""
    token = split_part(key, lit("|"), lit(position))
    return when(is_numeric_code(token), token.try_cast("bigint"))
