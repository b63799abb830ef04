"""Column expressions for string labels and delimited lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    lit,
    split,
    substring,
    when,
)

# The code points with Unicode's White_Space property.
LATIN1_WHITESPACE_CODE_POINTS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0]
NON_LATIN1_WHITESPACE_CODE_POINTS = [
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(
    map(chr, LATIN1_WHITESPACE_CODE_POINTS + NON_LATIN1_WHITESPACE_CODE_POINTS)
)


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Plain ``trim`` would leave tabs and non-breaking spaces."""
    whitespace = lit(WHITESPACE)
    # Trimming a character set is slow and few labels need it, so check the first and last characters first.
    is_padded = whitespace.contains(substring(text, 1, 1)) | whitespace.contains(
        substring(text, -1, 1)
    )
    return when(is_padded, btrim(text, whitespace)).otherwise(text)


def has_token(tokens: Column, token: Column) -> Column:
    """Check whether a ``;``-delimited list contains the exact token, without trimming. Null input gives false."""
    return coalesce(array_contains(split(tokens, ";"), token), lit(False))


def map_lookup(key: Column, mapping: Mapping, default: object) -> Column:
    """Look up ``key`` in a small mapping, falling back to ``default``, which may be a column."""
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items()),
        lit(default),
    )
