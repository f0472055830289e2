"""Queries summarising clean rows: overviews, season and year trends, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropscope.operators import breaks, profiling, summaries
from cropscope.plans import tables
from cropscope.plans.sql_fragments import CLEAN_CTE, trend_measures_sql
from cropscope.schema import PREPARED_COLUMNS

_MEASURES = trend_measures_sql()


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Size, exact distinct labels and year range of the prepared rows.

    Prepared rows are the clean rows plus derived columns, so the counts are
    taken from the clean rows and the prepared width is reported.
    """
    return summaries.dataset_overview(tables.clean_rows(spark, folder), n_columns=len(PREPARED_COLUMNS))


DATASET_OVERVIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*)::BIGINT AS n_rows, {len(PREPARED_COLUMNS)} AS n_columns,
       count(DISTINCT Crop)::BIGINT AS n_crops, count(DISTINCT State)::BIGINT AS n_states,
       count(DISTINCT District)::BIGINT AS n_districts, count(DISTINCT Season)::BIGINT AS n_seasons,
       min(Crop_Year) AS first_year, max(Crop_Year) AS last_year
FROM clean"""


def approx_dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The overview with sketched distinct counts, for very large inputs."""
    return summaries.approx_dataset_overview(tables.clean_rows(spark, folder), n_columns=len(PREPARED_COLUMNS))


def records_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per season, ranked."""
    return summaries.records_by_season(tables.clean_rows(spark, folder))


RECORDS_BY_SEASON_SQL = f"""WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, Season ASC)::INTEGER AS rank, Season, count(*)::BIGINT AS n_rows
FROM clean GROUP BY Season"""


def season_yield_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Yield mean, deviation, min and max per season."""
    return summaries.season_yield_stats(tables.clean_rows(spark, folder))


SEASON_YIELD_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT Season, avg(Yield) AS avg_yield, stddev_samp(Yield) AS std_yield, min(Yield) AS min_yield, max(Yield) AS max_yield
FROM clean GROUP BY Season"""


def season_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: mean yield, totals and rows, best mean first."""
    return summaries.season_performance(tables.clean_rows(spark, folder))


SEASON_PERFORMANCE_SQL = f"""WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY avg(Yield) DESC, Season ASC)::INTEGER AS rank, Season, {_MEASURES}
FROM clean GROUP BY Season"""


def state_season_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Season performance within each state."""
    return summaries.state_season_performance(tables.clean_rows(spark, folder))


STATE_SEASON_PERFORMANCE_SQL = f"""WITH {CLEAN_CTE}
SELECT State, Season,
       row_number() OVER (PARTITION BY State ORDER BY avg(Yield) DESC, Season ASC)::INTEGER AS rank, {_MEASURES}
FROM clean GROUP BY State, Season"""


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yield, totals and rows per crop year."""
    return summaries.yearly_trend(tables.clean_rows(spark, folder))


YEARLY_TREND_SQL = f"""WITH {CLEAN_CTE}
SELECT Crop_Year, {_MEASURES} FROM clean WHERE Crop_Year IS NOT NULL GROUP BY Crop_Year"""


def crop_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly trend split by crop."""
    return summaries.crop_yearly_trend(tables.clean_rows(spark, folder))


CROP_YEARLY_TREND_SQL = f"""WITH {CLEAN_CTE}
SELECT Crop, Crop_Year, {_MEASURES} FROM clean WHERE Crop_Year IS NOT NULL GROUP BY Crop, Crop_Year"""


def decade_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yield, totals and rows per decade and crop."""
    return summaries.decade_trend(tables.clean_rows(spark, folder))


DECADE_TREND_SQL = f"""WITH {CLEAN_CTE}
SELECT (floor(Crop_Year / 10) * 10)::INTEGER AS Decade, Crop, {_MEASURES}
FROM clean WHERE Crop_Year IS NOT NULL GROUP BY 1, 2"""


def endpoint_yield_change(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yield and production of the first and last crop years, and the change."""
    return summaries.endpoint_yield_change(summaries.yearly_trend(tables.clean_rows(spark, folder)))


ENDPOINT_YIELD_CHANGE_SQL = f"""WITH {CLEAN_CTE},
trend AS (SELECT Crop_Year, {_MEASURES} FROM clean WHERE Crop_Year IS NOT NULL GROUP BY Crop_Year),
f AS (SELECT * FROM trend ORDER BY Crop_Year ASC LIMIT 1),
l AS (SELECT * FROM trend ORDER BY Crop_Year DESC LIMIT 1)
SELECT f.Crop_Year AS first_year, l.Crop_Year AS last_year, f.avg_yield AS first_avg_yield, l.avg_yield AS last_avg_yield,
       f.total_production AS first_production, l.total_production AS last_production,
       CASE WHEN f.Crop_Year = l.Crop_Year THEN 0.0 ELSE (l.avg_yield - f.avg_yield) / f.avg_yield * 100 END AS change_pct
FROM f, l"""


def endpoint_change_by_crop(spark: SparkSession, folder: str) -> DataFrame:
    """Per crop, the change in mean yield between its first and last years."""
    return summaries.endpoint_change_by_crop(summaries.crop_yearly_trend(tables.clean_rows(spark, folder)))


ENDPOINT_CHANGE_BY_CROP_SQL = f"""WITH {CLEAN_CTE},
trend AS (SELECT Crop, Crop_Year, avg(Yield) AS avg_yield FROM clean WHERE Crop_Year IS NOT NULL GROUP BY Crop, Crop_Year),
ends AS (SELECT Crop, min(Crop_Year) AS first_year, max(Crop_Year) AS last_year FROM trend GROUP BY Crop)
SELECT e.Crop, e.first_year, e.last_year, f.avg_yield AS first_avg_yield, l.avg_yield AS last_avg_yield,
       CASE WHEN e.first_year = e.last_year THEN 0.0 ELSE (l.avg_yield - f.avg_yield) / f.avg_yield * 100 END AS change_pct
FROM ends e
JOIN trend f ON f.Crop = e.Crop AND f.Crop_Year = e.first_year
JOIN trend l ON l.Crop = e.Crop AND l.Crop_Year = e.last_year"""


def overall_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Global yield statistics, mean area and mean production."""
    return summaries.overall_productivity(tables.clean_rows(spark, folder))


OVERALL_PRODUCTIVITY_SQL = f"""WITH {CLEAN_CTE}
SELECT avg(Yield) AS avg_yield, stddev_samp(Yield) AS std_yield, min(Yield) AS min_yield, max(Yield) AS max_yield,
       avg(Area) AS avg_area, avg(Production) AS avg_production, count(*)::BIGINT AS n_rows
FROM clean"""


def approx_yield_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched yield quartiles and 90th percentile per crop."""
    return summaries.approx_yield_quantiles(tables.clean_rows(spark, folder))


def yield_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per yield band under both band conventions."""
    return summaries.yield_band_counts(tables.clean_rows(spark, folder))


YIELD_BAND_COUNTS_SQL = f"""WITH {CLEAN_CTE},
bands AS (
  SELECT CASE WHEN Yield < 1 THEN 'Low' WHEN Yield < 3 THEN 'Medium' WHEN Yield < 10 THEN 'High' ELSE 'Very High' END AS lc,
         CASE WHEN Yield > 0 AND Yield <= 1 THEN 'Low' WHEN Yield > 1 AND Yield <= 3 THEN 'Medium'
              WHEN Yield > 3 AND Yield <= 10 THEN 'High' WHEN Yield > 10 THEN 'Very High' END AS rc
  FROM clean
),
names(band) AS (VALUES ('Low'), ('Medium'), ('High'), ('Very High'))
SELECT 'left_closed' AS convention, n.band, (SELECT count(*) FROM bands b WHERE b.lc = n.band)::BIGINT AS n_rows FROM names n
UNION ALL
SELECT 'right_closed', n.band, (SELECT count(*) FROM bands b WHERE b.rc = n.band)::BIGINT FROM names n"""


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min and max of each clean column."""
    return profiling.describe_columns(tables.clean_rows(spark, folder))


def _describe_numeric(c: str) -> str:
    x = f"{c}::DOUBLE"
    return (
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
        f"min({x}) AS min, max({x}) AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM clean"
    )


def _describe_text(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
        f"NULL::DOUBLE AS min, NULL::DOUBLE AS max, min({c}) AS min_text, max({c}) AS max_text FROM clean"
    )


_CLEAN_COLUMNS = ("State", "District", "Crop", "Crop_Year", "Season", "Area", "Production", "Yield")
_NUMERIC = ("Crop_Year", "Area", "Production", "Yield")

DESCRIBE_COLUMNS_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    _describe_numeric(c) if c in _NUMERIC else _describe_text(c) for c in _CLEAN_COLUMNS
)


def describe_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles with count, mean, deviation, min and max of numeric clean columns."""
    return profiling.describe_quartiles(tables.settled_rows(spark, folder), list(_NUMERIC))


DESCRIBE_QUARTILES_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, "
    f"min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}::DOUBLE) AS max FROM clean"
    for c in _NUMERIC
)


def crop_yield_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of each crop's yearly mean yield."""
    return summaries.crop_yield_slope(tables.clean_rows(spark, folder))


def _slope_sql(keys: str) -> str:
    return f"""WITH {CLEAN_CTE},
yearly AS (SELECT {keys}, Crop_Year, avg(Yield) AS avg_yield FROM clean WHERE Crop_Year IS NOT NULL GROUP BY {keys}, Crop_Year)
SELECT {keys}, count(*)::BIGINT AS n_years, min(Crop_Year) AS first_year, max(Crop_Year) AS last_year,
       CASE WHEN count(*) > 1 THEN
         regr_slope(avg_yield, Crop_Year)
       END AS slope
FROM yearly GROUP BY {keys}"""


CROP_YIELD_SLOPE_SQL = _slope_sql("Crop")


def district_yield_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of yearly mean yield per state, district and crop."""
    return summaries.district_yield_trend(tables.clean_rows(spark, folder))


DISTRICT_YIELD_TREND_SQL = _slope_sql("State, District, Crop")


def state_crop_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Number of crops per state and the evenness of their area shares."""
    return summaries.state_crop_diversity(tables.clean_rows(spark, folder))


STATE_CROP_DIVERSITY_SQL = f"""WITH {CLEAN_CTE},
pairs AS (SELECT State, Crop, sum(Area) AS area FROM clean GROUP BY State, Crop),
shares AS (SELECT *, area / sum(area) OVER (PARTITION BY State) AS share FROM pairs)
SELECT State, count(*)::BIGINT AS n_crops, sum(area) AS total_area, -sum(share * ln(share)) AS entropy,
       exp(-sum(share * ln(share))) AS effective_crops
FROM shares GROUP BY State"""


def yield_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows whose yield is far from the median of their state and crop."""
    return profiling.yield_outliers(tables.settled_rows(spark, folder))


YIELD_OUTLIERS_SQL = f"""WITH {CLEAN_CTE},
centred AS (SELECT *, median(Yield) OVER (PARTITION BY State, Crop) AS median_yield FROM clean),
measured AS (SELECT *, median(abs(Yield - median_yield)) OVER (PARTITION BY State, Crop) AS mad FROM centred),
scored AS (SELECT *, CASE WHEN mad > 0 THEN 0.6745 * (Yield - median_yield) / mad END AS robust_z FROM measured)
SELECT * FROM scored WHERE abs(robust_z) > 3.5 OR (mad = 0 AND Yield <> median_yield)"""


def crop_diversity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Number of crops and evenness of their area shares per state and year."""
    return summaries.crop_diversity_by_year(tables.clean_rows(spark, folder))


CROP_DIVERSITY_BY_YEAR_SQL = f"""WITH {CLEAN_CTE},
crops AS (SELECT State, Crop_Year, Crop, sum(Area) AS area FROM clean WHERE Crop_Year IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, area / sum(area) OVER (PARTITION BY State, Crop_Year) AS share FROM crops)
SELECT State, Crop_Year, count(*) AS n_crops, abs(sum(share * ln(share))) AS area_entropy FROM shares GROUP BY ALL"""


def yield_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The year in which each crop's yield level shifted."""
    return breaks.yield_breaks(tables.settled_rows(spark, folder))


YIELD_BREAKS_SQL = f"""WITH {CLEAN_CTE},
dated AS (SELECT Crop, Crop_Year, Yield FROM clean WHERE Crop_Year IS NOT NULL),
splits AS (
  SELECT y.Crop, y.Crop_Year AS break_year, avg(d.Yield) FILTER (d.Crop_Year < y.Crop_Year) AS yield_before,
    avg(d.Yield) FILTER (d.Crop_Year >= y.Crop_Year) AS yield_after,
    var_pop(d.Yield) FILTER (d.Crop_Year < y.Crop_Year) * count(*) FILTER (d.Crop_Year < y.Crop_Year)
      + var_pop(d.Yield) FILTER (d.Crop_Year >= y.Crop_Year) * count(*) FILTER (d.Crop_Year >= y.Crop_Year) AS apart,
    var_pop(d.Yield) * count(*) AS whole, min(d.Yield) < max(d.Yield) AS varies
  FROM (SELECT DISTINCT Crop, Crop_Year FROM dated) y JOIN dated d USING (Crop) GROUP BY y.Crop, y.Crop_Year
),
explained AS (SELECT *, 1 - apart / whole AS explained FROM splits WHERE varies AND yield_before IS NOT NULL),
ranked AS (SELECT *, max(explained) OVER (PARTITION BY Crop) AS best FROM explained)
SELECT Crop, min(break_year) AS break_year, arg_min(yield_before, break_year) AS yield_before,
  arg_min(yield_after, break_year) AS yield_after, arg_min(explained, break_year) AS explained
FROM ranked WHERE explained > best - 1e-9 GROUP BY Crop"""
