"""Tests for timestamp parsing and event age calculation."""

from datetime import date, datetime

from riskloom.operators.event_time import (
    with_ages,
    with_calendar_fields,
    with_event_time,
)
from riskloom.operators.trailing import month_starts
from tests.support import collect_by_key


def _parse_event_times(spark, texts):
    return with_event_time(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )


def test_parses_all_supported_timestamp_formats(spark):
    expected = {
        "2017-05-03 09:05:00": datetime(2017, 5, 3, 9, 5),
        "2017/5/3 9:05": datetime(2017, 5, 3, 9, 5),
        "2017/5-3 9:5:7": datetime(2017, 5, 3, 9, 5, 7),
        "  2017/05/03 ": datetime(2017, 5, 3),
        "2016-2-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
    }
    assert (
        collect_by_key(_parse_event_times(spark, expected), "event_time", key="text")
        == expected
    )


def test_invalid_timestamps_parse_to_null(spark):
    # Synthetic examples of corrupt timestamps.
    out_of_range = [
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2017-02-29",
        "2017-13-01",
        "2017-05-03 24:00",
    ]
    wrong_format = [
        "2017",
        "2017-05",
        "17-5-3",
        "2017-05-03T09:05",
        "2017-05-03 09",
        "2017-05-03 09:05:00.5",
    ]
    padded = [
        "2017-05-03  09:05",
        "2017-05-03\n",
        "\t2017-05-03",
        "2017-05-03 09:05Z",
        "2017-05-03 9:05:60",
    ]
    event_times = collect_by_key(
        _parse_event_times(spark, [None, "", *out_of_range, *wrong_format, *padded]),
        "event_time",
        key="text",
    )
    assert set(event_times.values()) == {None}


def test_ages_count_calendar_months_and_whole_days(spark):
    expected = {
        "2017-05-31 23:59:59": (1, 1),
        "2017-05-01": (1, 31),
        "2017-06-01 12:00": (0, 0),
        "2017-07-02": (-1, -31),
        "2014-05-31": (37, 1097),
        "never": (None, None),
    }
    ages_df = with_ages(_parse_event_times(spark, expected), date(2017, 6, 1))
    assert (
        collect_by_key(ages_df, "month_from_now", "day_from_now", key="text")
        == expected
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    row = with_calendar_fields(_parse_event_times(spark, ["2017-03-26 02:30"])).first()
    assert (row.event_hour, row.event_clock) == (2, "02:30:00")


def test_month_starts_cross_year_boundary():
    assert month_starts(date(2017, 1, 20), 3) == [
        date(2016, 11, 1),
        date(2016, 12, 1),
        date(2017, 1, 1),
    ]
