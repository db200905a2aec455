"""The export's CSV dialect: rules for splitting records into cells and casting their values.

Cells map to schema columns by position. A cell that is missing, empty or invalid for its column's
type becomes null; the rest of the record is preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from stallworks.sources.schemas import DOUBLE, INT, SOURCE_SCHEMAS, TEXT, TIME

# Quotes inside a quoted cell are escaped by doubling them. Backslashes are literal.
CELL_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
FILE_PATTERN = "*.csv"

# The pattern a cell must match to be cast to each type. Spark's parsers are more lenient (they
# accept "1d" as a double) and would turn malformed cells into plausible values.
CELL_PATTERNS = {
    INT: r"[+-]?[0-9]+",
    DOUBLE: r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Inf",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# A quote opens a quoted cell only at the start of the cell; anywhere else it is literal.
_OPEN_QUOTED_CELL_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+'


def text_schema(table: str) -> StructType:
    """Return the table's schema with every column typed as a string."""
    return StructType([StructField(name, TEXT) for name in SOURCE_SCHEMAS[table].names])


def cast_rows(df: DataFrame, table: str) -> DataFrame:
    """Cast string columns to the types in the schema of `table`."""
    fields = SOURCE_SCHEMAS[table].fields
    return df.select(
        *(
            cast_cell(col(field.name), field.dataType).alias(field.name)
            for field in fields
        )
    )


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a string cell to `data_type`, returning null if it is invalid for that type."""
    if data_type == TEXT:
        return cell
    literal = concat(cell, lit("Z")) if data_type == TIME else cell
    return when(
        cell.rlike(rf"\A(?:{CELL_PATTERNS[data_type]})\z"), literal.try_cast(data_type)
    )


def split_record(record: Column, schema: StructType) -> Column:
    """Parse a record's leading cells into a struct, matching the CSV file reader's behavior."""
    return from_csv(record, lit(schema.simpleString()), CELL_OPTIONS)


def cell_count(record: Column) -> Column:
    """Count the cells in a record, including trailing empty ones."""
    unquoted = _strip_quoted_text(record)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def ends_inside_quotes(line: Column, begins_inside: bool = False) -> Column:
    """Check whether a line ends inside a quoted cell."""
    text = concat(lit('"'), line) if begins_inside else line
    has_open_quote = _strip_quoted_text(text).rlike(_OPEN_QUOTED_CELL_PATTERN)
    return when(line.contains('"'), has_open_quote).otherwise(begins_inside)


def _strip_quoted_text(record: Column) -> Column:
    return regexp_replace(record, _OPEN_QUOTED_CELL_PATTERN + '"', "")
