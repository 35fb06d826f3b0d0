"""Parse numbers and dates from display text. Malformed input returns null instead of raising."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    get,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_extract_all,
    replace,
    substring,
    year,
)

# Limit the integer digits, since a longer number could overflow a double to infinity.
_INTEGER_PART = r"\d{1,308}"


def _extract_and_cast(text: Column | str, pattern: str, data_type: str) -> Column:
    # Returns null if nothing matches. `regexp_extract` would return '', and failed casts are slow.
    return get(regexp_extract_all(text, lit(pattern)), 0).try_cast(data_type)


def as_number(text: Column | str, data_type: str) -> Column:
    """Parse an optionally signed number that fits `data_type`. Only 'double' accepts decimals."""
    if data_type == "double":
        return _extract_and_cast(
            text, rf"^([+-]?{_INTEGER_PART}(?:\.\d+)?)\z", data_type
        )
    return _extract_and_cast(text, r"^([+-]?\d+)\z", data_type)


def as_date(text: Column | str) -> Column:
    """Parse a valid year-month-day date with no surrounding text. Month and day may be unpadded."""
    # Keeping one character beyond the maximum date length is enough to reject longer strings.
    return _extract_and_cast(
        substring(text, 1, 11), r"^(?!0000)(\d{4}-\d{1,2}-\d{1,2})\z", "date"
    )


def rank_number(text: Column | str) -> Column:
    """Extract the rank from the last '(Rank #n)' on the first line."""
    return _extract_and_cast(text, r"^[^\n]*\(Rank #(\d+)\)", "int")


def bar_fraction(style: Column | str) -> Column:
    """Parse a score bar's inline style into a fraction: 'width: 85.5%' returns 0.855."""
    number = rf"[+-]?(?:{_INTEGER_PART}(?:\.\d*)?|\.\d+)"
    return (
        _extract_and_cast(
            style, rf"^(?:[^:]*:)?%*[\s\h]*({number})[\s\h]*%*\z", "double"
        )
        / 100
    )


def dollar_amount(text: Column | str) -> Column:
    """The amount right after the first dollar sign: '$1,200 / month' gives 1200."""
    amount = _extract_and_cast(text, r"^[^$]*\$(\d[\d,]*(?:\.\d+)?)", "string")
    return as_number(replace(amount, lit(","), lit("")), "double")


def leading_integer(text: Column | str) -> Column:
    """Extract the leading integer from a weather reading: '-3°C' returns -3."""
    return _extract_and_cast(text, r"^(-?\d+)", "int")


def timestamp_literal(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal, ignoring the session time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(moment: Column | str) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would apply the session time zone."""
    parts = (extract(moment) for extract in (year, month, dayofmonth, hour))
    return make_timestamp_ntz(*parts, lit(0), lit(0))
