"""Parsing numbers from strings: alphanumeric codes, radix literals, decimals and vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\r\f\v"
INTEGER = r"^ *[+-]?[0-9]+ *\z"
DECIMAL = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# The digit limits keep both radixes within the signed 64-bit range.
_BINARY = r"(?i)^0b(?=.)0*+[01]{0,63}\z"
_HEXADECIMAL = r"(?i)^0x(?=.)0*+[1-7]?[0-9a-f]{0,15}\z"

_JSON_NUMBER = r"\s*+-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\s*+"
_NUMBER_LIST = rf"{_JSON_NUMBER}(?:,{_JSON_NUMBER})*+"
_VECTOR = rf"^\s*(?:\[{_NUMBER_LIST}\]|\({_NUMBER_LIST}\))\s*\z"


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def extract_first_number(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as a double, or return null if there is none."""
    return F.nullif(F.regexp_extract(text, "[0-9]+", 0), F.lit("")).cast("double")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null if invalid. Java-specific literals such as ``1d`` are rejected."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL) & (F.abs(value) < float("inf")), value)


def parse_radix_integer(text: Column) -> Column:
    """Parse a ``0b``, ``0x`` or signed decimal literal as a bigint, or return null if malformed or out of range."""
    literal = F.btrim(text, F.lit(ASCII_SPACE))
    digits = F.substr(literal, F.lit(3))
    decimal = (
        F.when(literal.rlike(INTEGER), literal)
        .when(literal.rlike(_HEXADECIMAL), F.conv(digits, 16, 10))
        .when(literal.rlike(_BINARY), F.conv(digits, 2, 10))
    )
    return decimal.try_cast("bigint")


def parse_vector(text: Column) -> Column:
    """Parse comma-separated JSON numbers in brackets or parentheses into an array, or return null if invalid."""
    return F.when(
        text.rlike(_VECTOR),
        F.split(F.translate(text, "[]()", ""), ",").cast("array<double>"),
    )
