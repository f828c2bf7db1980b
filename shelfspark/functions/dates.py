"""Date and time expressions, independent of the session time zone. Weeks run from Monday to Sunday."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    datediff,
    dayofmonth,
    first,
    hour,
    lit,
    lpad,
    make_date,
    make_timestamp_ntz,
    timestamp_add,
    trunc,
    unix_date,
    weekofyear,
    when,
)


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing `date`."""
    return trunc(date, "week")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of weeks between two Mondays."""
    return (datediff(end, start) / 7).cast("int")


def previous_week_value(column: str, *keys: str) -> Column:
    """Return `column` for the same keys exactly one week before `week_start`, or null if there is no such row.

    The input must have one row per key and week, which bounds each window partition by the number of weeks.
    """
    window = Window.partitionBy(*keys).orderBy(unix_date("week_start"))
    return first(column).over(window.rangeBetween(-7, -7))


def year_label(date: Column | str, iso: bool = False) -> Column:
    """Format the year as a label such as 'Y2024'. If `iso` is set, use the ISO week-numbering year."""
    thursday = date_add(week_start(date), 3)
    return concat(lit("Y"), F.year(thursday if iso else date).cast("string"))


def week_label(date: Column | str) -> Column:
    """Format the ISO week number as a label such as 'W07'."""
    return concat(lit("W"), lpad(weekofyear(date).cast("string"), 2, "0"))


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if they do not form a valid date."""
    is_valid_year_month = year.between(1, 9999) & month.between(1, 12)
    last_day = when(
        is_valid_year_month, dayofmonth(F.last_day(make_date(year, month, lit(1))))
    )
    return when(day.between(1, last_day), make_date(year, month, day))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        dayofmonth(timestamp),
        hour(timestamp),
        zero,
        zero,
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to a TIMESTAMP_NTZ, or null outside the years 1 to 9999."""
    in_range = millis.between(-62_135_596_800_000, 253_402_300_799_999)
    return timestamp_add(
        "MILLISECOND", when(in_range, millis), lit("1970-01-01").cast("timestamp_ntz")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds between two TIMESTAMP_NTZ values."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")
