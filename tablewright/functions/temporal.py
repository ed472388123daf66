"""Parsing and formatting of dates and times in mixed formats.

All values are timezone-naive, so results do not depend on the session time zone.
"""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default date for time-only values.
ANCHOR_DATE = datetime.date(1900, 1, 1)

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"(?:{_YEAR}-\d\d-\d\d|{_YEAR}/\d\d/\d\d|\d\d?/\d\d?/{_YEAR})"
_TIME_24 = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_TIME_12 = r"(?:0?[1-9]|1[0-2]):[0-5]\d(?::[0-5]\d)? ?[AaPp][Mm]"
_TIME = rf"(?:{_TIME_24}|{_TIME_12})"

# Supported datetime pattern fields and the regex for each (ASCII digits only).
_PATTERN_FIELDS = {
    "yyyy": _YEAR,
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"[01]\d|2[0-3]",
    "H": r"[01]?\d|2[0-3]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def _normalize_date_text(text: Column) -> Column:
    """Rewrite the leading date in the dash-separated year-month-day format that Spark's casts expect."""
    return F.replace(
        F.regexp_replace(text, r"^(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2"),
        F.lit("/"),
        F.lit("-"),
    )


def parse_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd, yyyy/MM/dd or M/d/yyyy format, or return null if invalid."""
    text = F.trim(text)
    return F.when(
        text.rlike(rf"^{_DATE}\z"), _normalize_date_text(text).try_cast("date")
    )


def parse_datetime(text: Column) -> Column:
    """Parse a date, a time of day or both into a timestamp.

    Accepts 24-hour times with optional fractional seconds, and 12-hour times with AM or PM. The time
    defaults to midnight and the date to ``ANCHOR_DATE``. Any other input returns null.
    """
    text = F.trim(text)
    date_prefix = F.when(
        F.left(text, F.lit(3)).contains(":"), f"{ANCHOR_DATE} "
    ).otherwise("")
    parsed = F.concat(
        date_prefix, _normalize_date_text(F.btrim(text, F.lit(" AaPpMm")))
    ).try_cast("timestamp_ntz")

    suffix = F.lower(F.right(text, F.lit(2)))
    half_days = (suffix == "pm").cast("int") - text.rlike("(?:^|[ T])12:").cast("int")
    am_pm_offset = F.when(suffix.endswith("m"), half_days).otherwise(0) * F.lit(
        datetime.timedelta(hours=12)
    )
    return F.when(
        text.rlike(rf"^(?:{_DATE}(?:[ T]{_TIME})?|{_TIME})\z"), parsed + am_pm_offset
    )


def parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse trimmed text as a timestamp that matches the pattern exactly, or return null if invalid.

    Supported fields are yyyy, MM, M, dd, d, HH, H, mm and ss; single-letter fields match one or two digits.
    ``T`` and any character other than an ASCII letter are literals. Omitted fields default to midnight on
    ``ANCHOR_DATE``.
    """
    tokens = [match[0] for match in re.finditer(r"([A-SU-Za-z])\1*|[^']", pattern)]
    letters = [token[0] for token in tokens if re.match("[A-SU-Za-z]", token)]
    if len(set(letters)) != len(letters) or len(letters) != sum(
        token in _PATTERN_FIELDS for token in tokens
    ):
        raise ValueError(
            f"the date pattern {pattern!r} may use each of {list(_PATTERN_FIELDS)} once"
        )
    regex = "".join(
        (
            f"(?<{token[0]}>{_PATTERN_FIELDS[token]})"
            if token in _PATTERN_FIELDS
            else re.escape(token)
        )
        for token in tokens
    )
    fields = {"y": ANCHOR_DATE.year, "M": 1, "d": 1, "H": 0, "m": 0, "s": 0}
    fields |= {name: f"${{{name}}}" for name in letters}
    text = F.trim(text)
    anchored_regex = rf"^{regex}\z"
    normalized = F.regexp_replace(
        text, anchored_regex, "{y}-{M}-{d} {H}:{m}:{s}".format(**fields)
    )
    return F.when(text.rlike(anchored_regex), normalized.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, or return null if invalid."""
    well_formed = text.rlike(rf"^{_YEAR}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def parse_month_first(text: Column) -> Column:
    """Parse a timestamp in M/d/yyyy H:m format (leading zeros optional), or return null if invalid."""
    text = F.trim(text)
    well_formed = text.rlike(rf"^\d\d?/\d\d?/{_YEAR} (?:[01]?\d|2[0-3]):[0-5]?\d\z")
    return F.when(
        well_formed,
        F.concat(_normalize_date_text(text), F.lit(":00")).try_cast("timestamp_ntz"),
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_iso_timestamp(timestamp: Column, utc_offset_hours: int = 0) -> Column:
    """Subtract the UTC offset, truncate to seconds and format as ISO 8601, e.g. 2024-01-05T07:00:00.000."""
    utc_text = format_timestamp(
        timestamp - F.lit(datetime.timedelta(hours=utc_offset_hours))
    )
    return F.concat(F.translate(utc_text, " ", "T"), F.lit(".000"))
