"""DuckDB SQL fragments shared by the checking SQL of the queries.

They restate the cleaning rules independently of the Spark code: a number is
the whole text (surrounding whitespace aside) matching the number pattern,
a year is such a number truncated to an integer, labels lose U+0020 padding.
"""

from __future__ import annotations

from cropscope.functions.parsing import NUMBER_PATTERN

_PATTERN = NUMBER_PATTERN.replace("'", "''")


def number_sql(col: str) -> str:
    """SQL reading ``col`` as a finite double, or NULL."""
    v = f"TRY_CAST(regexp_extract({col}, '{_PATTERN}', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def year_sql(col: str) -> str:
    """SQL reading ``col`` as a number truncated to an INTEGER, or NULL."""
    return f"TRY_CAST(trunc({number_sql(col)}) AS INTEGER)"


def trim_sql(col: str) -> str:
    return f"trim({col}, ' ')"


OBSERVATION_LIST = "State, District, Crop, Crop_Year, Season, Area, Production, Yield"

COMPLETE_WHERE = (
    "State IS NOT NULL AND District IS NOT NULL AND Crop IS NOT NULL AND Season IS NOT NULL "
    "AND Area IS NOT NULL AND Production IS NOT NULL AND Yield IS NOT NULL"
)

TYPED_SELECT = (
    f"State, District, Crop, {year_sql('Crop_Year')} AS Crop_Year, Season, "
    f"{number_sql('Area')} AS Area, {number_sql('Production')} AS Production, {number_sql('Yield')} AS Yield"
)

CLEAN_SELECT = (
    f"{trim_sql('State')} AS State, {trim_sql('District')} AS District, {trim_sql('Crop')} AS Crop, "
    f"{year_sql('Crop_Year')} AS Crop_Year, {trim_sql('Season')} AS Season, "
    f"{number_sql('Area')} AS Area, {number_sql('Production')} AS Production, {number_sql('Yield')} AS Yield"
)

#: CTE ``clean``: the clean observation rows of ``crop_reports``.
CLEAN_CTE = f"""clean AS (
  SELECT * FROM (
    SELECT {CLEAN_SELECT}
    FROM (SELECT DISTINCT {OBSERVATION_LIST} FROM crop_reports WHERE {COMPLETE_WHERE}) d
  ) t
  WHERE Area > 0 AND Production > 0 AND Yield > 0 AND Yield < 1000
)"""

#: CTE ``calendar`` plus ``history``: clean rows with the calendar month.
HISTORY_CTE = f"""{CLEAN_CTE},
history AS (
  SELECT c.*, m.month AS Month FROM clean c LEFT JOIN season_months m ON c.Season = m.season
)"""


def trend_measures_sql() -> str:
    return (
        "avg(Yield) AS avg_yield, sum(Production) AS total_production, "
        "sum(Area) AS total_area, count(*)::BIGINT AS n_rows"
    )


def frequency_dictionary_cte(source: str = "clean") -> str:
    """CTE ``freq_dict(column_name, label, code)`` over the four label columns."""
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS label FROM {source}" for c in ("State", "District", "Crop", "Season")
    )
    return f"""labels_long AS ({parts}),
freq_dict AS (
  SELECT column_name, label,
         (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label ASC) - 1)::INTEGER AS code
  FROM labels_long WHERE label IS NOT NULL GROUP BY column_name, label
),
alpha_dict AS (
  SELECT column_name, label,
         (row_number() OVER (PARTITION BY column_name ORDER BY label ASC) - 1)::INTEGER AS code
  FROM labels_long WHERE label IS NOT NULL GROUP BY column_name, label
)"""
