"""Parse many small CSV files with differing headers from a DataFrame's ``csv_text`` column.

Spark's CSV reader matches columns by position and does not expose line numbers. Here each line
keeps its own file's header, so columns are resolved by name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.delimited import (
    CELL_TYPES,
    MISSING_TOKENS,
    infer_cell_type,
    split_cells,
    split_lines,
)
from tablewright.functions.expressions import quoted


def explode_csv_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per non-empty line, dropping ``csv_text``.

    Adds ``line_no`` (one-based), ``line``, its ``cells``, the file's lowercased ``header`` and
    ``is_header``. The header is the first non-empty line.
    """
    other_columns = [quoted(name) for name in files_df.columns if name != "csv_text"]
    text = F.regexp_replace("csv_text", "^\N{BYTE ORDER MARK}", "")
    first_line = F.get(F.array_remove("lines", ""), 0)
    with_header_df = files_df.select(
        *other_columns, split_lines(text).alias("lines")
    ).withColumns(
        {
            "header": split_cells(F.lower(first_line)),
            "header_no": F.array_position("lines", first_line),
        }
    )
    lines_df = with_header_df.selectExpr(
        *other_columns,
        "header",
        "header_no",
        "posexplode_outer(lines) AS (position, line)",
    )
    return lines_df.where("line != ''").select(
        *other_columns,
        F.expr("position + 1 AS line_no"),
        "line",
        split_cells(F.col("line")).alias("cells"),
        "header",
        F.expr("position + 1 = header_no AS is_header"),
    )


def cell(name: str) -> Column:
    """Look up a cell by lowercase header name. Return null if the file has no such column."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)


def matches_header_length() -> Column:
    """Check whether a line has as many cells as its file's header."""
    return F.size("cells") == F.size("header")


def infer_columns(files_df: DataFrame) -> DataFrame:
    """Return the file count, cell count, missing count and inferred type for each column name.

    As in pandas, integer columns with missing values are inferred as double. Ragged lines are skipped.
    """
    cells_df = (
        explode_csv_lines(files_df)
        .select(
            "is_header",
            "header",
            F.posexplode(F.when(matches_header_length(), F.col("cells"))).alias(
                "position", "cell"
            ),
        )
        .withColumn("column_name", F.expr("header[position]"))
        .withColumn("missing", F.col("cell").isin(*MISSING_TOKENS))
    )
    is_data = ~F.col("is_header")
    double_index = CELL_TYPES.index("double")
    widest_index = F.max(
        F.when(
            is_data,
            F.when(F.col("missing"), double_index).otherwise(
                infer_cell_type(F.col("cell"))
            ),
        )
    )
    return cells_df.groupBy("column_name").agg(
        F.expr(
            "count_if(is_header AND array_position(header, column_name) = position + 1) AS n_files"
        ),
        F.count_if(is_data).alias("n_cells"),
        F.count_if(is_data & F.col("missing")).alias("n_missing"),
        F.lit(list(CELL_TYPES))[F.coalesce(widest_index, F.lit(double_index))].alias(
            "inferred_type"
        ),
    )
