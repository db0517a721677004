"""Event timestamps, calendar fields and event ages for log rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, lit, month, year

from riskloom.functions.dates import (
    format_time_of_day,
    days_before,
    months_before,
    parse_time,
)

EVENT_TIME = "event_time"
EVENT_DATE = "event_date"
MONTH_AGE = "month_from_now"
DAY_AGE = "day_from_now"


def with_event_time(df: DataFrame, source_column: str) -> DataFrame:
    """Parse `event_time` and `event_date` from a string column. Rows without a date are kept, with nulls."""
    parsed_df = df.withColumn(EVENT_TIME, parse_time(col(source_column)))
    return parsed_df.withColumn(EVENT_DATE, col(EVENT_TIME).cast("date"))


def with_ages(df: DataFrame, as_of: date | Column) -> DataFrame:
    """Add the number of calendar months and days from `event_date` to `as_of`."""
    ref_date = lit(as_of)
    event_date = col(EVENT_DATE)
    return df.withColumns(
        {
            MONTH_AGE: months_before(ref_date, event_date),
            DAY_AGE: days_before(ref_date, event_date),
        }
    )


def with_calendar_fields(df: DataFrame) -> DataFrame:
    """Add the year, month, hour and time of day of `event_time`."""
    return df.withColumns(
        {
            "event_year": year(EVENT_DATE),
            "event_month": month(EVENT_DATE),
            "event_hour": hour(EVENT_TIME),
            "event_clock": format_time_of_day(col(EVENT_TIME)),
        }
    )
