"""Parsing and type inference for comma-separated text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import DECIMAL, INTEGER

# Strings that pandas treats as missing by default.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# From narrowest to widest: a column takes the widest type among its cells.
CELL_TYPES = ("bigint", "double", "string")

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings, keeping empty lines."""
    return F.split(text, r"\r?\n")


def split_cells(line: Column) -> Column:
    """Split a CSV line into any number of cells, unquoting and unescaping double-quoted values."""

    def unquote(cell: Column) -> Column:
        unquoted = F.substr(cell, F.lit(2), F.length(cell) - 2)
        return F.when(
            cell.rlike(rf"^{_QUOTED_FIELD}\z"),
            F.replace(unquoted, F.lit('""'), F.lit('"')),
        ).otherwise(cell)

    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(line, ",")
    )


def infer_cell_type(cell: Column) -> Column:
    """Return the ``CELL_TYPES`` index of the narrowest type that fits the cell, or null for null input."""
    is_integer = F.when(cell.rlike(INTEGER), cell.try_cast("bigint").isNotNull())
    return F.when(is_integer, 0).when(cell.rlike(DECIMAL), 1).when(cell.isNotNull(), 2)
