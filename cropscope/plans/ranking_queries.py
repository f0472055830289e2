"""Top-k ranking queries over clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropscope.operators import rankings
from cropscope.plans import tables
from cropscope.plans.sql_fragments import CLEAN_CTE


def _top_sql(keys: str, measure: str, name: str, k: int, ascending: bool = False) -> str:
    direction = "ASC" if ascending else "DESC"
    order = f"{name} {direction}, " + ", ".join(f"{c} ASC" for c in keys.split(", "))
    return f"""WITH {CLEAN_CTE},
g AS (SELECT {keys}, {measure} AS {name} FROM clean GROUP BY {keys})
SELECT row_number() OVER (ORDER BY {order})::INTEGER AS rank, {keys}, {name}
FROM g ORDER BY {order} LIMIT {k}"""


def top_crops_by_records(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 crops with the most clean rows."""
    return rankings.top_crops_by_records(tables.clean_rows(spark, folder), 20)


TOP_CROPS_BY_RECORDS_SQL = _top_sql("Crop", "count(*)::BIGINT", "n_rows", 20)


def top_states_by_records(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 states with the most clean rows."""
    return rankings.top_states_by_records(tables.clean_rows(spark, folder), 15)


TOP_STATES_BY_RECORDS_SQL = _top_sql("State", "count(*)::BIGINT", "n_rows", 15)


def top_crops_by_production(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 crops with the highest total production."""
    return rankings.top_crops_by_production(tables.clean_rows(spark, folder), 10)


TOP_CROPS_BY_PRODUCTION_SQL = _top_sql("Crop", "sum(Production)", "total_production", 10)


def top_crops_by_yield(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 crops with the highest mean yield."""
    return rankings.top_crops_by_yield(tables.clean_rows(spark, folder), 10)


TOP_CROPS_BY_YIELD_SQL = _top_sql("Crop", "avg(Yield)", "avg_yield", 10)


def top_crops_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 crops with the largest total area."""
    return rankings.top_crops_by_area(tables.clean_rows(spark, folder), 10)


TOP_CROPS_BY_AREA_SQL = _top_sql("Crop", "sum(Area)", "total_area", 10)


def top_states_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 states with the largest total area."""
    return rankings.top_states_by_area(tables.clean_rows(spark, folder), 10)


TOP_STATES_BY_AREA_SQL = _top_sql("State", "sum(Area)", "total_area", 10)


def top_states_by_production(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 states with the highest total production."""
    return rankings.top_states_by_production(tables.clean_rows(spark, folder), 10)


TOP_STATES_BY_PRODUCTION_SQL = _top_sql("State", "sum(Production)", "total_production", 10)


def top_states_by_yield(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 states with the highest mean yield."""
    return rankings.top_states_by_yield(tables.clean_rows(spark, folder), 10)


TOP_STATES_BY_YIELD_SQL = _top_sql("State", "avg(Yield)", "avg_yield", 10)


def top_state_crop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 state and crop pairs with the highest mean yield."""
    return rankings.top_state_crop_pairs(tables.clean_rows(spark, folder), 15)


TOP_STATE_CROP_PAIRS_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT State, Crop, avg(Yield) AS avg_yield, count(*)::BIGINT AS n_rows FROM clean GROUP BY State, Crop)
SELECT row_number() OVER (ORDER BY avg_yield DESC, State ASC, Crop ASC)::INTEGER AS rank, State, Crop, avg_yield, n_rows
FROM g ORDER BY avg_yield DESC, State ASC, Crop ASC LIMIT 15"""


def underused_crops(spark: SparkSession, folder: str) -> DataFrame:
    """High-yield crops grown on the least land."""
    return rankings.underused_crops(tables.clean_rows(spark, folder), 5)


UNDERUSED_CROPS_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT Crop, avg(Yield) AS avg_yield, sum(Area) AS total_area FROM clean GROUP BY Crop),
a AS (SELECT * FROM g WHERE avg_yield > (SELECT avg(Yield) FROM clean))
SELECT row_number() OVER (ORDER BY total_area ASC, Crop ASC)::INTEGER AS rank, Crop, avg_yield, total_area
FROM a ORDER BY total_area ASC, Crop ASC LIMIT 5"""


def top_crops_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's five crops with the highest mean yield."""
    return rankings.top_crops_per_state(tables.clean_rows(spark, folder), 5)


TOP_CROPS_PER_STATE_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT State, Crop, avg(Yield) AS avg_yield, avg(Production) AS avg_production, count(*)::BIGINT AS n_rows
      FROM clean GROUP BY State, Crop),
r AS (SELECT *, row_number() OVER (PARTITION BY State ORDER BY avg_yield DESC, Crop ASC)::INTEGER AS rank FROM g)
SELECT State, rank, Crop, avg_yield, avg_production, n_rows FROM r WHERE rank <= 5"""
