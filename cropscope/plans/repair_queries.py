"""Queries for those who mend the source data: recoverable reports and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropscope.operators import repairs
from cropscope.plans import tables
from cropscope.plans.sql_fragments import CLEAN_CTE, CLEAN_SELECT, OBSERVATION_LIST


def recover_missing_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with exactly one missing measure, worked out from the other two."""
    return repairs.recover_missing_measures(tables.reports(spark, folder))


RECOVER_MISSING_MEASURES_SQL = f"""WITH typed AS (
  SELECT {CLEAN_SELECT} FROM (SELECT DISTINCT {OBSERVATION_LIST} FROM crop_reports) d
  WHERE State IS NOT NULL AND District IS NOT NULL AND Crop IS NOT NULL AND Season IS NOT NULL
),
filled AS (
  SELECT State, District, Crop, Crop_Year, Season, Production / Yield AS Area, Production, Yield, 'Area' AS recovered
  FROM typed WHERE Area IS NULL AND Production IS NOT NULL AND Yield > 0
  UNION ALL
  SELECT State, District, Crop, Crop_Year, Season, Area, Area * Yield, Yield, 'Production'
  FROM typed WHERE Production IS NULL AND Area IS NOT NULL AND Yield IS NOT NULL
  UNION ALL
  SELECT State, District, Crop, Crop_Year, Season, Area, Production, Production / Area, 'Yield'
  FROM typed WHERE Yield IS NULL AND Production IS NOT NULL AND Area > 0
)
SELECT * FROM filled WHERE Area > 0 AND Production > 0 AND Yield > 0 AND Yield < 1000"""


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that are one state, district, crop or season in several spellings."""
    return repairs.label_spelling_variants(tables.clean_rows(spark, folder))


_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS label, count(*) AS n_rows FROM clean GROUP BY {c}"
    for c in ("State", "District", "Crop", "Season")
)

LABEL_SPELLING_VARIANTS_SQL = f"""WITH {CLEAN_CTE},
counts AS ({_COUNTS}),
folded AS (
  SELECT *, trim(regexp_replace(replace(lower(label), '&', ' and '), '[\\p{{Z}}\\s\\x0B\\x{{85}}]+', ' ', 'g'), ' ') AS form
  FROM counts
)
SELECT a.column_name, a.label, a.n_rows,
       (SELECT b.label FROM folded b WHERE b.column_name = a.column_name AND b.form = a.form
        ORDER BY b.n_rows DESC, b.label LIMIT 1) AS common_label
FROM folded a
WHERE EXISTS (SELECT 1 FROM folded b WHERE b.column_name = a.column_name AND b.form = a.form AND b.label <> a.label)"""


def misspelled_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that are at most two characters away from another label of their column."""
    return repairs.misspelled_labels(tables.clean_rows(spark, folder))
