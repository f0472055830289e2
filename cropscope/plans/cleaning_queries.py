"""Queries over raw crop reports: cleaning stages and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropscope.operators import cleaning, profiling
from cropscope.plans import tables
from cropscope.plans.sql_fragments import (
    CLEAN_CTE,
    COMPLETE_WHERE,
    OBSERVATION_LIST,
    TYPED_SELECT,
    number_sql,
    trim_sql,
)


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, trimmed, de-duplicated, plausible observation rows."""
    return tables.clean_rows(spark, folder)


CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with every required field present, all ten columns unchanged."""
    return cleaning.drop_incomplete(tables.reports(spark, folder))


DROP_INCOMPLETE_SQL = f"SELECT * FROM crop_reports WHERE {COMPLETE_WHERE}"


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct combination of the eight raw observation texts."""
    return cleaning.drop_duplicate_rows(tables.reports(spark, folder))


DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {OBSERVATION_LIST} FROM crop_reports"


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with year and measures read as numbers."""
    return cleaning.coerce_numeric(tables.reports(spark, folder))


COERCE_NUMERIC_SQL = f"SELECT {TYPED_SELECT} FROM crop_reports"


def trim_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with label padding removed; measures stay text."""
    return cleaning.trim_labels(tables.reports(spark, folder))


TRIM_LABELS_SQL = (
    f"SELECT {trim_sql('State')} AS State, {trim_sql('District')} AS District, {trim_sql('Crop')} AS Crop, "
    f"Crop_Year, {trim_sql('Season')} AS Season, Area, Production, Yield FROM crop_reports"
)


def keep_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows whose measures are all above 0."""
    return cleaning.keep_positive(cleaning.coerce_numeric(tables.reports(spark, folder)))


KEEP_POSITIVE_SQL = (
    f"SELECT * FROM (SELECT {TYPED_SELECT} FROM crop_reports) t WHERE Area > 0 AND Production > 0 AND Yield > 0"
)


def drop_extreme_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows whose yield is below 1000."""
    return cleaning.drop_extreme_yield(cleaning.coerce_numeric(tables.reports(spark, folder)))


DROP_EXTREME_YIELD_SQL = f"SELECT * FROM (SELECT {TYPED_SELECT} FROM crop_reports) t WHERE Yield < 1000"


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after, and removed by, each cleaning stage."""
    return profiling.cleaning_audit(tables.reports(spark, folder))


CLEANING_AUDIT_SQL = f"""WITH {CLEAN_CTE},
sizes AS (
  SELECT (SELECT count(*) FROM crop_reports) AS raw,
         (SELECT count(*) FROM crop_reports WHERE {COMPLETE_WHERE}) AS complete,
         (SELECT count(*) FROM (SELECT DISTINCT {OBSERVATION_LIST} FROM crop_reports WHERE {COMPLETE_WHERE})) AS dist,
         (SELECT count(*) FROM clean) AS clean
)
SELECT 1 AS stage_no, 'raw' AS stage, raw::BIGINT AS rows_left, 0::BIGINT AS rows_removed FROM sizes
UNION ALL SELECT 2, 'complete', complete::BIGINT, (raw - complete)::BIGINT FROM sizes
UNION ALL SELECT 3, 'distinct', dist::BIGINT, (complete - dist)::BIGINT FROM sizes
UNION ALL SELECT 4, 'clean', clean::BIGINT, (dist - clean)::BIGINT FROM sizes"""


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and unreadable numbers per raw column."""
    return profiling.missing_counts(tables.reports(spark, folder))


def _missing_row(col: str, numeric: bool) -> str:
    bad = f"count(*) FILTER (WHERE {col} IS NOT NULL AND {number_sql(col)} IS NULL)" if numeric else "0"
    return (
        f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL)::BIGINT AS n_null, "
        f"({bad})::BIGINT AS n_unreadable FROM crop_reports"
    )


_RAW_COLUMNS = ("State", "District", "Crop", "Crop_Year", "Season", "Area", "Production", "Yield", "src_file", "received_at")
_NUMERIC_TEXT = ("Crop_Year", "Area", "Production", "Yield")

MISSING_COUNTS_SQL = (
    "SELECT column_name, n_null, n_unreadable, (n_null + n_unreadable)::BIGINT AS n_missing FROM ("
    + " UNION ALL ".join(_missing_row(c, c in _NUMERIC_TEXT) for c in _RAW_COLUMNS)
    + ")"
)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Column positions, names and types of raw reports, with row and column counts."""
    return profiling.table_shape(tables.reports(spark, folder))


TABLE_SHAPE_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(
        f"({i + 1}, '{c}', '{'timestamp' if c == 'received_at' else 'string'}')" for i, c in enumerate(_RAW_COLUMNS)
    )
    + ") v(position, column_name, data_type) "
    + f"CROSS JOIN (SELECT count(*)::BIGINT AS n_rows, {len(_RAW_COLUMNS)} AS n_columns FROM crop_reports) s"
)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw rows in the order of all ten columns."""
    return profiling.preview(tables.reports(spark, folder), 5)


_ORDER_ALL = ", ".join(f"{c} ASC NULLS FIRST" for c in _RAW_COLUMNS)
PREVIEW_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_ORDER_ALL})::INTEGER AS row_no, * "
    f"FROM (SELECT * FROM crop_reports ORDER BY {_ORDER_ALL} LIMIT 5) t"
)
