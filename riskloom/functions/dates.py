"""Mixed-format timestamp parsing and date differences, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, month, replace, substring, when, year

# yyyy-M-d[ H:m[:s]] with `-` or `/` as the date separator, and optional leading and trailing spaces.
_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)\d{4}[-/]\d\d?[-/]\d\d?(?: \d\d?:\d\d?(?::\d\d?)?)? *\z"
)


def parse_time(text: Column) -> Column:
    """Parse a string as `timestamp_ntz`. Date-only values become midnight; malformed or invalid values become null.

    The format is validated first because a plain cast would also accept a bare year, fractional seconds and time
    zone suffixes.
    """
    normalized = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def format_time_of_day(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` as HH:mm:ss. `date_format` would shift times in a daylight-saving gap."""
    return substring(timestamp.cast("string"), 12, 8)


def months_before(reference_date: Column, date: Column) -> Column:
    """Count calendar months from `date` to `reference_date`, ignoring the day; negative if `date`'s month is later."""
    return (
        (year(reference_date) - year(date)) * 12 + month(reference_date) - month(date)
    )


def days_before(reference_date: Column, date: Column) -> Column:
    """Count days from `date` to `reference_date`; negative if `date` is later."""
    return datediff(reference_date, date)
