"""Parse CSV files using each file's own header.

Spark's CSV reader applies one header to all files by position, which silently swaps values
when a vendor reorders its columns. This module splits each file into lines and cells
independently, in a single pass and without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrays_zip,
    col,
    concat,
    contains,
    get,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    transform,
    when,
)

# Quotes escape commas and line breaks only when they open at the start of a cell. Quantifiers
# are possessive, so matching takes linear time and long cells cannot overflow the stack.
_QUOTED_REGEX = r'"(?:[^"]++|"")*+"'
_CELL_REGEX = rf"(?:{_QUOTED_REGEX})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE = rf"({_CELL_REGEX}(?:,{_CELL_REGEX})*+)(?:\r?\n|\z)"
_CELL_AND_COMMA_REGEX = rf"((?:{_QUOTED_REGEX})?+[^,]*+),"


def split_raw_cells(line: Column | str) -> Column:
    """Split a CSV line into cells, preserving their quotes."""
    return when(
        contains(line, lit('"')),
        regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA_REGEX), 1),
    ).otherwise(split(line, ","))


def cell_text(raw_cell: Column) -> Column:
    """Unquote and unescape a cell. Empty cells, quoted or not, become null."""
    unquoted = regexp_replace(raw_cell, r'(?s)\A"(.*)"', "$1")
    return (
        when(raw_cell.isin("", '""'), None)
        .when(startswith(raw_cell, lit('"')), replace(unquoted, lit('""'), lit('"')))
        .otherwise(raw_cell)
    )


def with_csv_lines(files_df: DataFrame, content: Column | str = "content") -> DataFrame:
    """Add each file's column names as ``csv_header`` and its data lines as ``csv_lines``."""
    lines = array_remove(regexp_extract_all(content, lit(_LINE), 1), "")
    return files_df.withColumn("_lines", lines).select(
        *files_df.columns,
        transform(split_raw_cells(get("_lines", 0)), cell_text).alias("csv_header"),
        F.slice("_lines", 2, size("_lines")).alias("csv_lines"),
    )


def parse_csv_records(
    files_df: DataFrame, columns: Sequence[str], *, numbered: bool = False
) -> DataFrame:
    """Explode each file's ``content`` into one row per data line, with ``columns`` as strings.

    Columns are matched by exact name, using the first occurrence of a duplicate. A column is null
    if it is missing from the header or the line is too short. ``numbered`` adds ``record_no``.
    """
    passthrough_cols = [column for column in files_df.columns if column != "content"]
    positions = array(*(array_position("csv_header", column) for column in columns))
    header_indices = transform(positions, lambda position: (position - 1).cast("int"))
    lines_df = (
        with_csv_lines(files_df)
        .withColumn("_places", header_indices)
        .select(
            *passthrough_cols,
            "_places",
            posexplode_outer("csv_lines").alias("_place", "_line"),
        )
        .filter(isnotnull("_line"))
        .withColumn("_cells", split_raw_cells("_line"))
    )
    cells = (
        cell_text(get("_cells", get("_places", index))).alias(column)
        for index, column in enumerate(columns)
    )
    record_no = (
        [(col("_place").cast("bigint") + 1).alias("record_no")] if numbered else []
    )
    return lines_df.select(*passthrough_cols, *record_no, *cells)


def parse_csv_cells(files_df: DataFrame) -> DataFrame:
    """Unpivot each file's ``content`` into one row per cell, for every named column.

    Each row has the ``record_no`` of its line, the column name as ``field`` and the ``value``.
    """
    passthrough_cols = [column for column in files_df.columns if column != "content"]
    return (
        with_csv_lines(files_df)
        .select(
            *passthrough_cols,
            "csv_header",
            posexplode_outer("csv_lines").alias("_place", "_line"),
        )
        .withColumn("_cells", split_raw_cells("_line"))
        .select(*passthrough_cols, "_place", inline(arrays_zip("csv_header", "_cells")))
        .filter(isnotnull("csv_header"))
        .select(
            *passthrough_cols,
            (col("_place").cast("bigint") + 1).alias("record_no"),
            col("csv_header").alias("field"),
            cell_text(col("_cells")).alias("value"),
        )
    )
