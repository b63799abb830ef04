"""Parse delimited text files, each with its own header, into typed rows.

Spark's CSV reader applies one schema to all files by position and silently repairs broken quoting.
Incoming files reorder, add and drop columns, and a malformed line must be quarantined with a reason, so
the lines are split with Spark's string functions instead. Multiline fields are not supported.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from routebasket.functions.dates import iso_date
from routebasket.operators.partitioning import skew_aware_join
from routebasket.sources.layouts import FileLayout
from routebasket.sources.storage import materialize


def parse_file_contents(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the files in a listing whose ``body`` column holds each file's text.

    Returns one row per data line: ``file_key``, the layout's columns, and for a malformed line its
    ``reason`` and the raw ``line``.
    """
    matching_files = files.filter(
        substring_index("file_key", "/", -1).startswith(layout.prefix)
    )
    text = replace("body", lit("\r\n"), lit("\n"))
    split_files = matching_files.select(
        "file_key", array_remove(split(text, "\n"), "").alias("lines")
    )
    with_positions = _resolve_header_positions(
        split_files.withColumn("header", get("lines", 0)), layout
    )
    lines = with_positions.select(
        "file_key",
        "width",
        "positions",
        posexplode_outer("lines").alias("place", "line"),
    )
    return _parse_lines(lines.filter(col("place") > 0), layout)


def parse_folder(spark: SparkSession, folder: str, layout: FileLayout) -> DataFrame:
    """Parse the files under a folder, as ``parse_file_contents`` does. Large files are split across tasks."""
    text_df = spark.read.text(
        folder,
        lineSep="\n",
        pathGlobFilter=f"{layout.prefix}*",
        recursiveFileLookup=True,
    )
    lines = materialize(
        text_df.select(
            col("_metadata.file_path").alias("file_key"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
            regexp_replace("value", r"\r\z", "").alias("line"),
        ).filter(col("line") != "")
    )
    headers = lines.groupBy("file_key").agg(
        F.min("place").alias("header_place"), min_by("line", "place").alias("header")
    )
    with_positions = skew_aware_join(
        lines, materialize(_resolve_header_positions(headers, layout)), "file_key"
    )
    return _parse_lines(
        with_positions.filter(col("place") != col("header_place")), layout
    )


def _split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    escaped_sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid a stack overflow, however long a field is.
    field_pattern = f'(?:"(?:[^"]++|"")*+"|[^"{escaped_sep}]*+)'
    quoted_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field_pattern}){escaped_sep}")
    )

    def unquote(text: Column) -> Column:
        unescaped = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"'), unescaped).otherwise(text)

    return when(~line.contains('"'), split(line, escaped_sep)).when(
        line.rlike(rf"\A{field_pattern}(?:{escaped_sep}{field_pattern})*+\z"),
        transform(quoted_fields, unquote),
    )


def _resolve_header_positions(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Replace ``header`` with its field count (``width``) and the layout columns' ``positions``, once per file.

    A missing column has position -1. ``positions`` is null if the header is invalid.
    """
    header = col("header")
    if layout.positional_without is None:
        expected_headings = lit(
            [layout.headings.get(name, name) for name in layout.columns]
        )
        positions = transform(
            expected_headings,
            lambda heading: (array_position(header, heading) - 1).cast("int"),
        )
        is_valid = header.isNotNull()
    else:
        ignored_headings = list(layout.positional_without)
        positions = array_compact(
            transform(
                header, lambda name, index: when(~name.isin(ignored_headings), index)
            )
        )
        is_valid = array_size(positions) == len(layout.columns)
    return (
        files.withColumn("header", _split_fields(header, layout.separator))
        .withColumns(
            {"width": array_size(header), "positions": when(is_valid, positions)}
        )
        .drop("header")
    )


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast a text field to ``data_type``, or return null if the value is invalid for that type."""
    if data_type == "string":
        return text
    if data_type == "date":
        return iso_date(text)
    if data_type.startswith("decimal"):
        # A cast would silently round digits beyond the scale, so only trailing zeros are allowed there.
        scale = int(data_type.removesuffix(")").partition(",")[2])
        return when(
            text.rlike(rf"\A[+-]?(?=\.?[0-9])[0-9]*(\.[0-9]{{0,{scale}}}0*)?\z"),
            text.try_cast(data_type),
        )
    return when(
        text.rlike(r"\A[+-]?[0-9]+(\.0)?\z"),
        substring_index(text, ".", 1).try_cast(data_type),
    )


def _parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    fields = col("fields")
    selected_fields = transform(
        "positions", lambda position: nullif(get(fields, position), lit(""))
    )
    raw_values = {
        name: get("wanted", index) for index, name in enumerate(layout.columns)
    }
    reason = (
        when(col("positions").isNull(), "unusable header")
        .when(fields.isNull(), "broken quoting")
        .when(array_size(fields) != col("width"), "wrong field count")
    )
    for name, data_type in layout.columns.items():
        if data_type != "string":
            reason = reason.when(
                raw_values[name].isNotNull() & col(name).isNull(), f"bad {name}"
            )
    return (
        lines.withColumn("fields", _split_fields(col("line"), layout.separator))
        .withColumn("wanted", selected_fields)
        .withColumns(
            {
                name: _cast_field(raw_values[name], data_type)
                for name, data_type in layout.columns.items()
            }
        )
        .withColumn("reason", reason)
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .select("file_key", *layout.columns, "reason", "line")
    )
