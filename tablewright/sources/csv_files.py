"""Read and write CSV datasets with a header row."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.delimited import CELL_TYPES, MISSING_TOKENS, infer_cell_type
from tablewright.functions.expressions import (
    unpivot_expressions,
    quoted,
    with_expressions,
)

# Escape quotes by doubling (RFC 4180) and preserve surrounding whitespace. Spark's defaults differ on both.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Code page 949. In Java, "cp949" refers to an IBM code page that lacks some Hangul characters.
KOREAN_WINDOWS_ENCODING = "MS949"
# Above this cell count, a dataset exceeds 100 MB as text and is worth compressing.
MAX_PLAIN_CELLS = 20_000_000
# Gzip files are not splittable, so this limits how much a single task has to read back.
CELLS_PER_GZIP_FILE = 20_000_000

_INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?\z"
_JAVA_CHARSETS_KEY = "spark.sql.legacy.javaCharsets"


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file, or a folder of CSV files with the same header.

    ``multiline`` allows line breaks inside quotes, but limits parallelism to one task per file. If
    unset, an extra pass detects whether any line ends inside a quoted cell. Columns in ``as_text``
    remain strings even if they contain only digits.
    """

    path: str
    delimiter: str = ","
    multiline: bool | None = None
    as_text: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the data, converting missing-value tokens to null and inferring column types from all rows.

        Spark's schema inference supports only one null token, so a single ``NA`` would make a column a string.
        """
        multiline = self.multiline
        if multiline is None:
            multiline = (
                not spark.read.text(self.path)
                .filter(_ends_inside_quotes(self.delimiter))
                .isEmpty()
            )
        reader = spark.read.options(**DIALECT, sep=self.delimiter, multiLine=multiline)
        return _cast_inferred_types(
            reader.csv(self.path, enforceSchema=False, mode="FAILFAST"), self.as_text
        )


def _ends_inside_quotes(delimiter: str) -> Column:
    """Check for an unclosed quoted cell. Only a leading quote opens one; others, such as inch marks, are literal."""
    separator = re.escape(delimiter)
    quoted_prefix = '"(?:[^"]++|"")*+'
    cell_pattern = f'(?:{quoted_prefix}"|(?!"))(?:(?!{separator}).)*+'
    return F.col("value").contains('"') & F.col("value").rlike(
        rf"(?s)^(?:{cell_pattern}{separator})*+{quoted_prefix}\z"
    )


def _cast_inferred_types(raw_df: DataFrame, as_text: Sequence[str]) -> DataFrame:
    columns = {name: quoted(name) for name, dtype in raw_df.dtypes if dtype == "string"}
    null_tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    text_df = with_expressions(
        raw_df,
        {
            name: f"IF({col} IN ({null_tokens}), NULL, {col})"
            for name, col in columns.items()
        },
    )

    columns, value = {
        name: col for name, col in columns.items() if name not in as_text
    }, F.col("value")
    type_index = F.when(
        value.rlike(_INFINITY_PATTERN), CELL_TYPES.index("double")
    ).otherwise(infer_cell_type(value))
    widest_indices = dict(
        unpivot_expressions(text_df, columns.values())
        .dropna()
        .groupBy("series")
        .agg(F.max(type_index))
        .collect()
    )
    dtypes = [
        CELL_TYPES[widest_indices[i]] if i in widest_indices else "double"
        for i in range(len(columns))
    ]
    return with_expressions(
        text_df,
        {
            name: f"CAST({columns[name]} AS {dtype})"
            for name, dtype in zip(columns, dtypes)
        },
    )


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    compress: bool = False,
) -> None:
    """Write a new CSV dataset with headers: one file per task, or size-limited gzip files if ``compress`` is set."""
    columns = columns or df.columns
    writer = df.selectExpr(*map(quoted, columns)).write.options(**DIALECT)
    if compress:
        # On numeric data, zlib's default level takes over 3x as long for only 20% smaller output.
        writer = writer.option("zlib.compress.level", "TWO")
        writer = writer.options(
            compression="gzip",
            maxRecordsPerFile=max(CELLS_PER_GZIP_FILE // len(columns), 1),
        )
    writer.csv(path)


def should_compress(rows: int, columns: int) -> bool:
    """Check whether a dataset of this shape is too large to store uncompressed."""
    return rows * columns > MAX_PLAIN_CELLS


def write_summary_csv(
    summary_df: DataFrame, path: str, encoding: str = "UTF-8"
) -> None:
    """Write a small table, such as a leaderboard, as a single file in any charset supported by Java."""
    conf = summary_df.sparkSession.conf
    previous_value = conf.get(_JAVA_CHARSETS_KEY, None)
    conf.set(_JAVA_CHARSETS_KEY, "true")
    try:
        summary_df.coalesce(1).write.options(**DIALECT, encoding=encoding).csv(path)
    finally:
        if previous_value is None:
            conf.unset(_JAVA_CHARSETS_KEY)
        else:
            conf.set(_JAVA_CHARSETS_KEY, previous_value)
