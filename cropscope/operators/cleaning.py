"""Cleaning of raw crop reports.

The cleaning rules, in order:

1. drop rows missing any required field (the year may be missing);
2. keep one copy of rows identical in all eight raw texts;
3. read measures and year as numbers, unreadable text becoming null;
4. trim U+0020 spaces from the four labels;
5. keep rows whose measures are above 0 and whose yield is below 1000.

Because steps 3 to 5 are functions of the raw text alone, two identical raw
rows are either both kept or both removed.  :func:`clean_observations`
therefore filters *before* the de-duplication shuffle, so the shuffle carries
only surviving rows and only the eight raw strings; partial aggregation
collapses copies map-side, so a hot group of copies never reaches one task
whole.  The result equals the rules applied in the stated order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.functions.calendar import DEFAULT_CALENDAR, with_month
from cropscope.functions.labels import trim_spaces
from cropscope.functions.parsing import parse_decimal, parse_decimal_unchecked, parse_year
from cropscope.schema import LABELS, MEASURES, OBSERVATION_FIELDS, REQUIRED_FIELDS

#: Yields at or above this are implausible and dropped.
YIELD_LIMIT = 1000.0


def all_present(columns: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(reports: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows whose required fields are all non-null; every column is kept as is."""
    return reports.where(all_present(required))


def drop_duplicate_rows(reports: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight raw observation texts."""
    return reports.select(*OBSERVATION_FIELDS).dropDuplicates()


def typed_columns(year: str = "Crop_Year") -> dict[str, Column]:
    """Expressions reading the year and the three measures from raw text."""
    exprs = {year: parse_year(year)}
    for m in MEASURES:
        exprs[m] = parse_decimal(m)
    return exprs


def coerce_numeric(reports: DataFrame) -> DataFrame:
    """The eight observation fields with year and measures typed; labels untouched."""
    typed = typed_columns()
    return reports.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in OBSERVATION_FIELDS])


def trim_labels(reports: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """The eight observation fields with surrounding spaces removed from labels."""
    return reports.select(
        *[trim_spaces(c).alias(c) if c in labels else F.col(c) for c in OBSERVATION_FIELDS]
    )


def positive_condition() -> Column:
    """Area, Production and Yield all above 0 (null fails)."""
    cond = F.lit(True)
    for m in MEASURES:
        cond = cond & (F.col(m) > 0)
    return cond


def keep_positive(typed: DataFrame) -> DataFrame:
    """Typed rows whose three measures are positive numbers."""
    return typed.where(positive_condition())


def drop_extreme_yield(typed: DataFrame, limit: float = YIELD_LIMIT) -> DataFrame:
    """Typed rows whose Yield is non-null and below ``limit``."""
    return typed.where(F.col("Yield") < F.lit(limit))


def plausible_raw_condition(limit: float = YIELD_LIMIT) -> Column:
    """On raw text: all required fields present and the parsed measures plausible.

    Each bound uses the parse once; the optimizer folds comparisons into
    the parse's branches, so fewer uses mean fewer parses per row.
    """
    area, production, yld = (parse_decimal_unchecked(m) for m in MEASURES)
    inf = F.lit(float("inf"))
    return (
        all_present()
        & (area > 0)
        & (area < inf)
        & (production > 0)
        & (production < inf)
        & (yld > 0)
        & (yld < F.lit(limit))
    )


def clean_observations(reports: DataFrame, limit: float = YIELD_LIMIT) -> DataFrame:
    """Raw reports to clean rows: complete, de-duplicated, typed, trimmed, plausible.

    Only the eight observation fields count; landing metadata is ignored.  Rows
    that differ only in label padding are different raw rows and both survive.
    The shuffle carries only the eight raw texts of surviving rows; values are
    parsed again after it, which costs less than shipping them.
    """
    raw = reports.select(*OBSERVATION_FIELDS)
    distinct_plausible = raw.where(plausible_raw_condition(limit)).dropDuplicates()
    typed = typed_columns()
    return distinct_plausible.select(
        *[
            trim_spaces(c).alias(c) if c in LABELS else typed[c].alias(c) if c in typed else F.col(c)
            for c in OBSERVATION_FIELDS
        ]
    )


def clean_from_groups(groups: DataFrame, limit: float = YIELD_LIMIT) -> DataFrame:
    """Clean rows from distinct raw rows (for example ``profiling.raw_row_groups``).

    Each distinct raw row that passes the filters is one clean row, exactly as
    in :func:`clean_observations`.
    """
    typed = typed_columns()
    return groups.where(plausible_raw_condition(limit)).select(
        *[
            trim_spaces(c).alias(c) if c in LABELS else typed[c].alias(c) if c in typed else F.col(c)
            for c in OBSERVATION_FIELDS
        ]
    )


def light_clean(reports: DataFrame, calendar: Mapping[str, int] | DataFrame = DEFAULT_CALENDAR) -> DataFrame:
    """The lighter cleaning used when no prepared table exists.

    Measures and year are read as numbers; rows with an unreadable or missing
    measure leave, and so do rows with a yield of 0 or less.  Nothing is
    de-duplicated, trimmed or capped, so repeats stay.  ``Month`` comes from
    the calendar, matched on the untrimmed season.
    """
    typed = coerce_numeric(reports)
    kept = typed.where(
        F.col("Area").isNotNull() & F.col("Production").isNotNull() & (F.col("Yield") > 0)
    )
    return with_month(kept, calendar)


def received_observations(reports: DataFrame, limit: float = YIELD_LIMIT) -> DataFrame:
    """The clean rows with ``received_at``: when the first raw row that each stands for came in."""
    plausible = reports.where(plausible_raw_condition(limit))
    first = plausible.groupBy(*OBSERVATION_FIELDS).agg(F.min("received_at").alias("received_at"))
    typed = typed_columns()
    return first.select(
        *[trim_spaces(c).alias(c) if c in LABELS else typed[c].alias(c) for c in OBSERVATION_FIELDS], "received_at"
    )
