"""Strict date and timestamp parsing. Results are timezone-naive, so the session time zone does not affect them."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, make_date, substring, when

from tabulith.functions import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"


def parse_date_or_time(text: ColumnOrName) -> Column:
    """Parse 'yyyy-MM-dd' (as midnight) or 'yyyy-MM-dd HH:mm:ss'. Other formats and invalid values return null."""
    text = as_column(text)
    return when(
        text.rlike(rf"^{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_time_as_utc(text: ColumnOrName) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' with an optional offset up to +/-18:00 into UTC. Any other input returns null."""
    text = as_column(text)
    local_timestamp = substring(text, 1, 19).try_cast("timestamp_ntz")
    minutes = substring(text, 21, 2).cast("int") * 60 + substring(text, 24, 2).cast(
        "int"
    )
    sign = substring(text, 20, 1)
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    utc_timestamp = local_timestamp - expr("INTERVAL 1 MINUTE") * offset_minutes
    return when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}(?:{_OFFSET_PATTERN})?\z"),
        utc_timestamp,
    )


def first_day_of_year(year: ColumnOrName) -> Column:
    """Return 1 January of the given year, or null if the year is outside the range 1 to 9999."""
    year = as_column(year)
    return when(year.between(1, 9999), make_date(year, lit(1), lit(1)))
