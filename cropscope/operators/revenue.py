"""Advice by expected revenue: mean yields of the request's history tier at market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.operators.recommend import TOP_K, recommendation_index, recommendation_scope
from cropscope.session import reliable_checkpoint

#: Revenues closer than this, relative to their size, are the same.
TIE = 1e-9


def _latest_prices(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """The mean price of each group's latest year with quotes."""
    yearly = quotes.groupBy(*keys, "year").agg(F.avg("price_per_tonne").alias("price"))
    return yearly.groupBy(*keys).agg(F.max_by(F.struct(F.col("year").alias("price_year"), "price"), "year").alias("quote"))


def recommend_by_revenue(requests: DataFrame, history: DataFrame, prices: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` crops of each request's tier with the highest revenue per hectare.

    A crop's price is the mean of the latest year with quotes in the request's state, or in
    all states where that has none; crops without any are left out.  Only finite prices
    above 0 count.  Requests that agree in state and tier share one ranking.
    """
    index = reliable_checkpoint(recommendation_index(history, k=2**31 - 1))
    scope = lambda state, month: F.struct("tier", F.col(state).alias("state"), F.col(month).alias("month")).alias("scope")
    scoped = recommendation_scope(requests, index).select("request_id", "area", "state", scope("scope_state", "scope_month"))
    crops = index.select(scope("State", "Month"), "Crop", "avg_yield")
    quotes = prices.where((F.col("price_per_tonne") > 0) & (F.col("price_per_tonne") < float("inf")) & F.col("year").isNotNull())
    local = _latest_prices(quotes, ["state", "crop"]).withColumnsRenamed({"crop": "Crop", "quote": "local"})
    anywhere = _latest_prices(quotes, ["crop"]).withColumnsRenamed({"crop": "Crop", "quote": "anywhere"})
    priced = scoped.select("scope", "state").distinct().join(crops, "scope").join(local, ["state", "Crop"], "left").join(anywhere, "Crop")
    priced = priced.withColumn("quote", F.coalesce("local", "anywhere"))
    priced = priced.withColumn("revenue_per_ha", F.col("avg_yield") * F.col("quote.price"))

    group = Window.partitionBy("scope", "state")
    falling = group.orderBy(F.desc("revenue_per_ha"))
    apart = F.lag("revenue_per_ha").over(falling) * (1 - TIE) > F.col("revenue_per_ha")
    stepped = priced.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
    stepped = stepped.withColumn("place", F.sum("apart").over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = stepped.withColumn("rank", F.row_number().over(group.orderBy("place", "Crop"))).where(F.col("rank") <= k)
    ranked = ranked.select(F.struct("scope", "state").alias("asked"), "rank", "Crop", "avg_yield", "quote.*", "revenue_per_ha")
    return scoped.withColumn("asked", F.struct("scope", "state")).join(ranked, "asked").select(
        "request_id", "scope.tier", "rank", "Crop", "avg_yield", "price_year", "price", "revenue_per_ha",
        (F.col("revenue_per_ha") * F.col("area")).alias("expected_revenue"),
    )
