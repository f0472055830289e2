"""Queries deriving columns, identifiers and label codes from clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropscope.operators import cleaning, features
from cropscope.plans import tables
from cropscope.plans.sql_fragments import (
    CLEAN_CTE,
    HISTORY_CTE,
    TYPED_SELECT,
    frequency_dictionary_cte,
)
from cropscope.schema import OBSERVATION_FIELDS


def season_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with the calendar month of their season."""
    return tables.history(spark, folder)


SEASON_MONTH_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"


def yield_band(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with left-closed yield bands."""
    return features.yield_band(tables.clean_rows(spark, folder))


YIELD_BAND_SQL = f"""WITH {CLEAN_CTE}
SELECT *, CASE WHEN Yield < 1 THEN 'Low' WHEN Yield < 3 THEN 'Medium' WHEN Yield < 10 THEN 'High' ELSE 'Very High' END
  AS Productivity_Category FROM clean"""


def yield_band_right_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with right-closed yield bands."""
    return features.yield_band_right_closed(tables.clean_rows(spark, folder))


YIELD_BAND_RIGHT_CLOSED_SQL = f"""WITH {CLEAN_CTE}
SELECT *, CASE WHEN Yield > 0 AND Yield <= 1 THEN 'Low' WHEN Yield > 1 AND Yield <= 3 THEN 'Medium'
               WHEN Yield > 3 AND Yield <= 10 THEN 'High' WHEN Yield > 10 THEN 'Very High' END
  AS Productivity_Category FROM clean"""


def decade(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with the decade of their crop year."""
    return features.decade(tables.clean_rows(spark, folder))


DECADE_SQL = f"WITH {CLEAN_CTE} SELECT *, (floor(Crop_Year / 10) * 10)::INTEGER AS Decade FROM clean"


def unique_id(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with a unique 64-bit ID."""
    return features.unique_id(tables.clean_rows(spark, folder))


def dense_id(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows numbered 0 to n-1 in the order of all eight columns."""
    return features.dense_id(tables.clean_rows(spark, folder), list(OBSERVATION_FIELDS))


DENSE_ID_SQL = f"""WITH {CLEAN_CTE}
SELECT (row_number() OVER (ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in OBSERVATION_FIELDS)}) - 1)::BIGINT AS ID, *
FROM clean"""


def _encoded_sql(dictionary: str, labels: tuple[str, ...] = ("State", "District", "Crop", "Season")) -> str:
    joins = " ".join(
        f"LEFT JOIN {dictionary} d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.label = c.{c}" for c in labels
    )
    codes = ", ".join(f"d_{c}.code::DOUBLE AS {c}_Index" for c in labels)
    return f"SELECT c.*, {codes} FROM clean c {joins}"


def encode_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with frequency codes of the four labels."""
    return features.encode_by_frequency(tables.settled_rows(spark, folder))


ENCODE_BY_FREQUENCY_SQL = f"WITH {CLEAN_CTE}, {frequency_dictionary_cte()} {_encoded_sql('freq_dict')}"


def encode_alphabetically(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with alphabetical codes of the four labels."""
    return features.encode_alphabetically(tables.settled_rows(spark, folder))


ENCODE_ALPHABETICALLY_SQL = f"WITH {CLEAN_CTE}, {frequency_dictionary_cte()} {_encoded_sql('alpha_dict')}"


def ensure_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-coded rows without State and Season codes, completed alphabetically."""
    encoded = features.encode_by_frequency(tables.settled_rows(spark, folder))
    return features.ensure_encoded(encoded.drop("State_Index", "Season_Index"))


ENSURE_ENCODED_SQL = f"""WITH {CLEAN_CTE}, {frequency_dictionary_cte()}
SELECT c.*, s.code::DOUBLE AS State_Index, d.code::DOUBLE AS District_Index, k.code::DOUBLE AS Crop_Index,
       e.code::DOUBLE AS Season_Index
FROM clean c
LEFT JOIN alpha_dict s ON s.column_name = 'State' AND s.label = c.State
LEFT JOIN freq_dict d ON d.column_name = 'District' AND d.label = c.District
LEFT JOIN freq_dict k ON k.column_name = 'Crop' AND k.label = c.Crop
LEFT JOIN alpha_dict e ON e.column_name = 'Season' AND e.label = c.Season"""


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Label-to-code dictionaries of the four labels, both orderings."""
    return features.category_dictionary(tables.clean_rows(spark, folder))


CATEGORY_DICTIONARY_SQL = f"""WITH {CLEAN_CTE}, {frequency_dictionary_cte()}
SELECT 'frequency' AS ordering, column_name, label, code FROM freq_dict
UNION ALL SELECT 'alphabetical', column_name, label, code FROM alpha_dict"""


def prepare_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-column prepared table."""
    return tables.prepared_rows(spark, folder)


def light_clean_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The lighter cleaning applied to raw reports when no prepared table exists."""
    return cleaning.light_clean(tables.reports(spark, folder), tables.calendar(spark, folder))


LIGHT_CLEAN_FALLBACK_SQL = f"""SELECT t.*, m.month AS Month
FROM (SELECT {TYPED_SELECT} FROM crop_reports) t LEFT JOIN season_months m ON t.Season = m.season
WHERE Area IS NOT NULL AND Production IS NOT NULL AND Yield > 0"""

