"""Recommendation queries: offered states, request checks, tiers and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropscope.operators import recommend
from cropscope.operators.revenue import recommend_by_revenue as rank_by_revenue
from cropscope.plans import tables
from cropscope.session import reliable_checkpoint, scratch_path
from cropscope.sources import sinks
from cropscope.plans.sql_fragments import CLEAN_CTE, HISTORY_CTE


def list_states(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct states of the clean rows, numbered in code-point order."""
    return recommend.list_states(tables.clean_rows(spark, folder))


LIST_STATES_SQL = f"""WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY State)::INTEGER AS ordinal, State FROM (SELECT DISTINCT State FROM clean) s"""


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with whether the form accepts it and the first rule it breaks."""
    checked = recommend.validate_requests(tables.requests(spark, folder), tables.clean_rows(spark, folder))
    return checked.select("request_id", "valid", "reason")


VALIDATE_REQUESTS_SQL = f"""WITH {CLEAN_CTE},
states AS (SELECT DISTINCT State FROM clean),
reqs AS (SELECT DISTINCT request_id, state, month, area FROM crop_requests),
checked AS (
  SELECT r.request_id,
    CASE WHEN r.state IS NULL OR r.state NOT IN (SELECT State FROM states) THEN 'unknown_state'
         WHEN r.month IS NULL OR r.month NOT IN (1, 3, 7, 9, 11) THEN 'bad_month'
         WHEN r.area IS NULL OR r.area < 0.1 OR r.area > 10000 THEN 'bad_area' END AS reason
  FROM reqs r
)
SELECT request_id, reason IS NULL AS valid, reason FROM checked"""

#: DuckDB SQL of the recommendation index, shared by the request queries.
_INDEX_CTE = f"""{HISTORY_CTE},
scopes AS (
  SELECT 1 AS tier, State, Month, Crop, avg(Yield) AS avg_yield, avg(Production) AS avg_production
    FROM history WHERE Month IS NOT NULL GROUP BY State, Month, Crop
  UNION ALL
  SELECT 2, State, NULL, Crop, avg(Yield), avg(Production) FROM history GROUP BY State, Crop
  UNION ALL
  SELECT 3, NULL, Month, Crop, avg(Yield), avg(Production) FROM history WHERE Month IS NOT NULL GROUP BY Month, Crop
  UNION ALL
  SELECT 4, NULL, NULL, Crop, avg(Yield), avg(Production) FROM history GROUP BY Crop
),
idx AS (
  SELECT * FROM (
    SELECT tier, State, Month::INTEGER AS Month,
           row_number() OVER (PARTITION BY tier, State, Month ORDER BY avg_yield DESC, Crop ASC)::INTEGER AS rank,
           Crop, avg_yield, avg_production
    FROM scopes
  ) WHERE rank <= 5
)"""

_SCOPE_CTE = f"""{_INDEX_CTE},
reqs AS (SELECT DISTINCT request_id, state, month, area FROM crop_requests),
scoped AS (
  SELECT r.*,
    CASE WHEN EXISTS (SELECT 1 FROM idx i WHERE i.tier = 1 AND i.State = r.state AND i.Month = r.month) THEN 1
         WHEN EXISTS (SELECT 1 FROM idx i WHERE i.tier = 2 AND i.State = r.state) THEN 2
         WHEN EXISTS (SELECT 1 FROM idx i WHERE i.tier = 3 AND i.Month = r.month) THEN 3
         ELSE 4 END AS tier
  FROM reqs r WHERE EXISTS (SELECT 1 FROM idx WHERE tier = 4)
),
answers AS (
  SELECT s.request_id, s.tier, i.rank, i.Crop, i.avg_yield, i.avg_production, i.avg_yield * s.area AS expected_production
  FROM scoped s JOIN idx i ON i.tier = s.tier
   AND i.State IS NOT DISTINCT FROM (CASE WHEN s.tier IN (1, 2) THEN s.state END)
   AND i.Month IS NOT DISTINCT FROM (CASE WHEN s.tier IN (1, 3) THEN s.month END)
)"""


def recommendation_index(spark: SparkSession, folder: str) -> DataFrame:
    """The five best crops of every state-and-month, state, month and global scope."""
    return recommend.recommendation_index(tables.history(spark, folder))


RECOMMENDATION_INDEX_SQL = f"WITH {_INDEX_CTE} SELECT * FROM idx"


def recommendation_scope(spark: SparkSession, folder: str) -> DataFrame:
    """The history tier each request is answered from."""
    index = reliable_checkpoint(recommend.recommendation_index(tables.history(spark, folder)))
    return recommend.recommendation_scope(tables.requests(spark, folder), index).select("request_id", "tier")


RECOMMENDATION_SCOPE_SQL = f"WITH {_SCOPE_CTE} SELECT request_id, tier FROM scoped"


def recommend_top_crops(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's five best crops within its tier."""
    answers = recommend_crops(spark, folder)
    return answers.select("request_id", "tier", "rank", "Crop", "avg_yield", "avg_production")


RECOMMEND_TOP_CROPS_SQL = (
    f"WITH {_SCOPE_CTE} SELECT request_id, tier, rank, Crop, avg_yield, avg_production FROM answers"
)


def recommend_best_crop(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's best crop, its mean yield and the production expected on the plot."""
    return recommend.recommend_best_crop(recommend_crops(spark, folder))


RECOMMEND_BEST_CROP_SQL = (
    f"WITH {_SCOPE_CTE} SELECT request_id, tier, Crop, avg_yield, expected_production FROM answers WHERE rank = 1"
)


def recommend_crops(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered with its tier, ranked crops and expected production."""
    return recommend.recommend_crops(tables.requests(spark, folder), tables.history(spark, folder))


RECOMMEND_CROPS_SQL = f"WITH {_SCOPE_CTE} SELECT * FROM answers"


def recommend_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each request's five crops with the highest revenue per hectare, and returns them."""
    out = scratch_path(spark, "revenue")
    answers = rank_by_revenue(tables.requests(spark, folder), tables.history(spark, folder), tables.prices(spark, folder))
    sinks.write_parquet(answers, out)
    return spark.read.parquet(out)


RECOMMEND_BY_REVENUE_SQL = f"""WITH {_SCOPE_CTE},
quotes AS (SELECT * FROM crop_prices WHERE price_per_tonne > 0 AND isfinite(price_per_tonne)),
local AS (
  SELECT state, crop, year, avg(price_per_tonne) AS price FROM quotes GROUP BY state, crop, year
  QUALIFY year = max(year) OVER (PARTITION BY state, crop)
),
anywhere AS (
  SELECT crop, year, avg(price_per_tonne) AS price FROM quotes GROUP BY crop, year QUALIFY year = max(year) OVER (PARTITION BY crop)
),
priced AS (
  SELECT r.request_id, r.tier, r.area, s.Crop, s.avg_yield, coalesce(l.year, a.year) AS price_year, coalesce(l.price, a.price) AS price
  FROM scoped r JOIN scopes s ON s.tier = r.tier
   AND s.State IS NOT DISTINCT FROM (CASE WHEN r.tier IN (1, 2) THEN r.state END)
   AND s.Month IS NOT DISTINCT FROM (CASE WHEN r.tier IN (1, 3) THEN r.month END)
  JOIN anywhere a ON a.crop = s.Crop LEFT JOIN local l ON l.crop = s.Crop AND l.state = r.state
),
ranked AS (
  SELECT *, avg_yield * price AS revenue_per_ha,
    row_number() OVER (PARTITION BY request_id ORDER BY avg_yield * price DESC, Crop)::INTEGER AS rank
  FROM priced
)
SELECT request_id, tier, rank, Crop, avg_yield, price_year, price, revenue_per_ha, revenue_per_ha * area AS expected_revenue
FROM ranked WHERE rank <= 5"""
