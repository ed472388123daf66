"""Reading and writing JSON objects without losing types, nulls or precision."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import bind, quoted
from tablewright.functions.missing import null_if_missing

# Spark's defaults omit nulls and truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# Valid inside a JSON string, but some readers treat them as line terminators.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def to_json_document(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize the columns as a single-line JSON object. Nulls and non-finite numbers are written as null."""
    members = ", ".join(
        f"{null_if_missing(df, name)} AS {quoted(name)}" for name in columns
    )
    document = F.to_json(F.expr(f"struct({members})"), LOSSLESS_JSON_OPTIONS)
    for character in _UNICODE_LINE_BREAKS:
        document = F.replace(
            document, F.lit(character), F.lit(f"\\u{ord(character):04x}")
        )
    return document


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object's top-level members, in order, into structs of ``key``, ``text`` and ``kind``.

    ``kind`` is bigint, double, boolean, string or nested. Duplicate keys keep their last value,
    and JSON nulls are omitted. Return null unless the input is exactly one valid object.
    """
    # ``from_json`` ignores trailing content, so wrap the input in an array that ends with a sentinel. The
    # sentinel is the input's own hash, so input that closes the array early cannot forge it.
    sentinel = F.sha1(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed_array = F.from_json(
        wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    # Values are parsed as strings, so 1 and "1" are indistinguishable. Parse again with a prefix
    # on every string literal to tell them apart.
    type_hints = F.from_json(
        F.regexp_replace(text, _STRING_LITERAL, '"s$1"'),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )

    def build_member(entry: Column, hint: Column) -> Column:
        value_type = (
            F.when(hint.startswith("s"), "string")
            .when(hint.isin("true", "false"), "boolean")
            .when(hint.startswith("{") | hint.startswith("["), "nested")
            .when(
                F.when(hint.rlike(r"^-?\d+\z"), hint.try_cast("bigint").isNotNull()),
                "bigint",
            )
            .otherwise("double")
        )
        # A number that overflows a double is parsed as "Infinity", including the quotes.
        value = F.when(hint.startswith('"'), F.btrim(hint, F.lit('"'))).otherwise(
            entry["value"]
        )
        return F.struct(
            entry["key"].alias("key"), value.alias("text"), value_type.alias("kind")
        )

    def extract_members(parsed: Column) -> Column:
        keys, size = F.map_keys(parsed), F.size(parsed)
        members = F.zip_with(
            F.map_entries(parsed), F.map_values(type_hints), build_member
        )
        last_per_key = F.filter(
            members,
            lambda item, i: ~F.array_contains(F.slice(keys, i + 2, size), item["key"]),
        )
        deduplicated = F.when(
            F.size(F.array_distinct(keys)) == size, members
        ).otherwise(last_per_key)
        return F.filter(deduplicated, lambda item: item["text"].isNotNull())

    def extract_if_valid(objects: Column) -> Column:
        is_single_object = (F.size(objects) == 2) & (
            F.try_element_at(F.get(objects, 1), F.lit("end")) == sentinel
        )
        return F.when(is_single_object, extract_members(objects[0]))

    return bind(parsed_array, extract_if_valid)
