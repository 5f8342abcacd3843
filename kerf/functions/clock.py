"""Arithmetic on wall-clock timestamps and calendar dates.

Event timestamps are timezone-naive. `date_trunc`, `date_format` and `timestamp_diff` would convert them
through the session time zone and shift those in a daylight-saving gap, so they are avoided here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerf.functions.columns import to_column
from kerf.functions.numeric import exact_sum, round_scaled

# Failed casts are slow, so the pattern rejects months above 12 (swapped day and month) up front.
EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-(?:0\d|1[0-2])-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
CONTROL_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def parse_event_time(text: Column, time_format: str | None = None) -> Column:
    """Parse an event timestamp; null if invalid. Defaults to ISO with up to six fractional digits."""
    if time_format:
        parsed = F.from_json(
            F.to_json(F.struct(text.alias("ts"))),
            "ts timestamp_ntz",
            {"timestampNTZFormat": time_format},
        )
        return parsed["ts"]
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_control_date(text: Column) -> Column:
    """Parse a year-month-day date; null if invalid. A plain cast would also accept `2025`."""
    return F.when(text.rlike(CONTROL_DATE_PATTERN), text.try_cast("date"))


def event_date(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(ts).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def minute_of_day(ts: Column | str) -> Column:
    """Return the whole minutes since midnight."""
    return F.hour(ts) * 60 + F.minute(ts)


def floor_time(ts: Column | str, bucket_minutes: int) -> Column:
    """Round `ts` down to a multiple of `bucket_minutes` since midnight."""
    start_minute = (F.floor(minute_of_day(ts) / bucket_minutes) * bucket_minutes).cast(
        "int"
    )
    return event_date(ts).cast("timestamp_ntz") + F.make_dt_interval(mins=start_minute)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds between two timestamps."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")


def total_seconds(seconds: Column | str) -> Column:
    """Aggregate: the sum of fractional seconds, exact to the microsecond; 0 if there are none."""
    return exact_sum(seconds, 6)


def second_of_day(ts: Column | str) -> Column:
    """Return the fractional seconds since midnight."""
    return elapsed_seconds(event_date(ts).cast("timestamp_ntz"), ts)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the minutes between two timestamps, to three decimals. Totals sum these rounded values."""
    return round_scaled(elapsed_seconds(start, end) / 60, 3)


def minutes_to_hours(minutes: Column | str) -> Column:
    """Convert minutes to hours, rounded to two decimals."""
    return round_scaled(to_column(minutes) / 60, 2)
