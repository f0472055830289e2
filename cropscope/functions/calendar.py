"""Sowing calendar lookups.

The calendar maps a season label to the month it starts in, given as a dictionary or
as a table (season, month) of any size; a season missing from it (Winter) maps to null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Season to sowing month, as used by the advice form.
DEFAULT_CALENDAR = {"Whole Year": 1, "Summer": 3, "Kharif": 7, "Autumn": 9, "Rabi": 11}


def calendar_month(season: Column | str, calendar: Mapping[str, int] = DEFAULT_CALENDAR) -> Column:
    """Month of the calendar entry whose season equals ``season`` exactly, else null."""
    season = F.col(season) if isinstance(season, str) else season
    if not calendar:
        return F.lit(None).cast("int")
    pairs = []
    for name, month in sorted(calendar.items()):
        pairs += [F.lit(name), F.lit(int(month))]
    return F.try_element_at(F.create_map(*pairs), season)


def with_month(df: DataFrame, calendar: Mapping[str, int] | DataFrame = DEFAULT_CALENDAR) -> DataFrame:
    """``df`` with ``Month``: the month of the entry that equals ``Season`` exactly, else null.

    A calendar table is joined; of several months for one season the earliest counts.
    """
    if not isinstance(calendar, DataFrame):
        return df.withColumn("Month", calendar_month("Season", calendar))
    entries = calendar.groupBy(F.col("season").alias("_season")).agg(F.min("month").cast("int").alias("Month"))
    return df.join(entries, F.col("Season") == F.col("_season"), "left").drop("_season")
