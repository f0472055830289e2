"""Column expressions used across the library; all run inside the JVM."""

from cropscope.functions.bands import yield_band_left_closed, yield_band_right_closed
from cropscope.functions.calendar import DEFAULT_CALENDAR, calendar_month
from cropscope.functions.labels import trim_spaces, trim_whitespace
from cropscope.functions.parsing import NUMBER_PATTERN, parse_decimal, parse_year

__all__ = [
    "DEFAULT_CALENDAR",
    "NUMBER_PATTERN",
    "calendar_month",
    "parse_decimal",
    "parse_year",
    "trim_spaces",
    "trim_whitespace",
    "yield_band_left_closed",
    "yield_band_right_closed",
]
