"""Flattening of a JSON object column by its top-level keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    column,
    collection_literal,
    make_unique_names,
    quoted,
    with_expressions,
)
from tablewright.functions.json_text import parse_json_members
from tablewright.plans.bounded import collect_bounded
from tablewright.plans.lookup import lookup
from tablewright.reporting import report
from tablewright.steps import Step

MAX_KEYS = 1_000_000
COLUMNS_PER_GROUP = 1000


@dataclass(eq=False)
class ParseJson(Step):
    """Parses JSON strings in place with ``parse_json_members``. The operators below expect this format."""

    columns: list[str]

    def inputs(self):
        return self.columns

    def apply(self, df):
        return df.withColumns(
            {
                name: parse_json_members(column(name).cast("string"))
                for name in self.columns
            }
        )


@dataclass(eq=False)
class JsonColumns(Step):
    """Flattens a parsed JSON column into one typed column per fitted key."""

    name: str
    keys: list[str]
    types: list[str]
    outputs: list[str]

    def inputs(self):
        return [self.name]

    def apply(self, df):
        keys = collection_literal(self.keys, "array<string>")
        map_df = df.withColumn(
            self.name,
            F.map_from_arrays(column(self.name)["key"], column(self.name)["text"]),
        )
        values_df = map_df.withColumn(
            "_texts",
            F.transform(keys, lambda key: F.try_element_at(column(self.name), key)),
        )
        cast_exprs = {
            output: f"try_cast(_texts[{i}] AS {self.types[i]})"
            for i, output in enumerate(self.outputs)
        }
        return with_expressions(values_df, cast_exprs, drop=[self.name, "_texts"])

    def in_groups(self, size: int = COLUMNS_PER_GROUP) -> list["JsonColumns"]:
        """Split into steps of at most ``size`` columns each, for storing as tables that share a row key."""
        groups = [
            slice(start, start + size)
            for start in range(0, max(len(self.keys), 1), size)
        ]
        return [
            JsonColumns(
                self.name, self.keys[group], self.types[group], self.outputs[group]
            )
            for group in groups
        ]


def infer_key_types(parsed_df: DataFrame, name: str) -> DataFrame:
    """Return each ``key`` of a parsed column with its value count and the narrowest type that fits its values."""
    # With a plain ``inline``, Spark adds a filter on the array size, which would parse the JSON again.
    return (
        parsed_df.selectExpr(f"inline_outer({quoted(name)})")
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("""CASE WHEN bool_and(kind = 'boolean') THEN 'boolean'
                           WHEN bool_and(kind = 'bigint') THEN 'bigint'
                           WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                           ELSE 'string' END AS column_type"""),
        )
    )


def fit_json_columns(
    parsed_df: DataFrame, name: str, min_values: int = 1
) -> JsonColumns:
    """Infer the schema from all rows. Each key becomes ``<name>_<key>``, with case-only collisions resolved.

    Keys with fewer than ``min_values`` values are skipped, and the number skipped is reported.
    """
    frequent_key = F.when(F.col("n") >= min_values, F.struct("key", "column_type"))
    counts = dict(
        collect_bounded(
            infer_key_types(parsed_df, name).groupBy(frequent_key).count(),
            MAX_KEYS,
            f"keys in {name}",
        )
    )
    report("json keys", column=name, too_rare=counts.pop(None, 0), columns=len(counts))
    key_types = dict(sorted(counts))
    outputs = make_unique_names(
        [f"{name}_{key}" for key in key_types], parsed_df.columns
    )
    return JsonColumns(name, list(key_types), list(key_types.values()), outputs)


def explode_json_members(
    parsed_df: DataFrame, name: str, id_cols: Sequence[str]
) -> DataFrame:
    """Explode a parsed JSON column to long format, which supports any number of keys.

    Returns one row per member, with its key's type inferred from the whole table.
    """

    def get_member_text(*kinds: str) -> Column:
        return F.when(F.col("_member.kind").isin(*kinds), F.col("_member.text"))

    members_df = parsed_df.selectExpr(
        *map(quoted, id_cols), f"explode({quoted(name)}) AS _member"
    )
    key_types_df = infer_key_types(parsed_df, name).selectExpr(
        "key AS _key", "column_type"
    )
    return lookup(
        members_df.withColumn("_key", F.col("_member.key")), key_types_df, ["_key"]
    ).select(
        *map(quoted, id_cols),
        F.concat(F.lit(f"{name}_"), "_key").alias("column_name"),
        "column_type",
        get_member_text("bigint", "double").cast("double").alias("number_value"),
        get_member_text("boolean").cast("boolean").alias("bool_value"),
        get_member_text("string").alias("text_value"),
        get_member_text("nested").alias("nested_json"),
    )
