"""Top-k rankings of groups.

Every ranking is ``groupBy -> aggregate -> order -> limit``: Spark aggregates
partially on each partition, shuffles one row per group and partition, and
plans the order-and-limit as a per-partition top-k (``TakeOrderedAndProject``)
so no task ever sorts all groups.  Ties are broken by the group keys
ascending, so ranks are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    order_by: str,
    k: int,
    ascending: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Rank groups of ``keys`` by the aggregate named ``order_by``, keeping the first ``k``.

    ``measures`` are aliased aggregate expressions.  ``where`` filters the
    aggregated groups before ranking.  Returns ``rank`` (from 1), the keys and
    the measures.
    """
    grouped = df.groupBy(*keys).agg(*measures)
    if where is not None:
        grouped = grouped.where(where)
    primary = F.col(order_by).asc() if ascending else F.col(order_by).desc()
    order = [primary] + [F.col(c).asc() for c in keys]
    top = grouped.orderBy(*order).limit(k)
    measure_names = [c for c in grouped.columns if c not in keys]
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), *keys, *measure_names
    )


def top_crops_by_records(clean: DataFrame, k: int = 20) -> DataFrame:
    """Crops with the most clean rows."""
    return top_groups(clean, ["Crop"], [F.count(F.lit(1)).alias("n_rows")], "n_rows", k)


def top_states_by_records(clean: DataFrame, k: int = 15) -> DataFrame:
    """States with the most clean rows."""
    return top_groups(clean, ["State"], [F.count(F.lit(1)).alias("n_rows")], "n_rows", k)


def top_crops_by_production(clean: DataFrame, k: int = 10) -> DataFrame:
    """Crops by total production."""
    return top_groups(clean, ["Crop"], [F.sum("Production").alias("total_production")], "total_production", k)


def top_crops_by_yield(clean: DataFrame, k: int = 10) -> DataFrame:
    """Crops by unweighted mean yield."""
    return top_groups(clean, ["Crop"], [F.avg("Yield").alias("avg_yield")], "avg_yield", k)


def top_crops_by_area(clean: DataFrame, k: int = 10) -> DataFrame:
    """Crops by total area."""
    return top_groups(clean, ["Crop"], [F.sum("Area").alias("total_area")], "total_area", k)


def top_states_by_area(clean: DataFrame, k: int = 10) -> DataFrame:
    """States by total area."""
    return top_groups(clean, ["State"], [F.sum("Area").alias("total_area")], "total_area", k)


def top_states_by_production(clean: DataFrame, k: int = 10) -> DataFrame:
    """States by total production."""
    return top_groups(clean, ["State"], [F.sum("Production").alias("total_production")], "total_production", k)


def top_states_by_yield(clean: DataFrame, k: int = 10) -> DataFrame:
    """States by unweighted mean yield."""
    return top_groups(clean, ["State"], [F.avg("Yield").alias("avg_yield")], "avg_yield", k)


def top_state_crop_pairs(clean: DataFrame, k: int = 15) -> DataFrame:
    """State and crop pairs by mean yield, one global list, no minimum row count."""
    return top_groups(
        clean,
        ["State", "Crop"],
        [F.avg("Yield").alias("avg_yield"), F.count(F.lit(1)).alias("n_rows")],
        "avg_yield",
        k,
    )


def underused_crops(clean: DataFrame, k: int = 5) -> DataFrame:
    """High-yield crops on the least land.

    Crops whose mean yield is strictly above the global mean of rows, smallest
    total area first.  The global mean is a scalar subquery, so the whole
    ranking stays one lazy plan.
    """
    named = clean.where(F.col("Crop").isNotNull())
    per_crop = named.groupBy("Crop").agg(F.avg("Yield").alias("avg_yield"), F.sum("Area").alias("total_area"))
    global_avg = clean.agg(F.avg("Yield")).scalar()
    above = per_crop.where(F.col("avg_yield") > global_avg)
    order = [F.col("total_area").asc(), F.col("Crop").asc()]
    top = above.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "Crop", "avg_yield", "total_area"
    )


def top_crops_per_state(clean: DataFrame, k: int = 5) -> DataFrame:
    """For every state, its ``k`` crops with the highest mean yield.

    The window is partitioned by state over the per-(state, crop) aggregate, not
    over observation rows; Spark limits each window group early
    (``WindowGroupLimit``) before the final ranking.
    """
    per_pair = clean.groupBy("State", "Crop").agg(
        F.avg("Yield").alias("avg_yield"),
        F.avg("Production").alias("avg_production"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    w = Window.partitionBy("State").orderBy(F.col("avg_yield").desc(), F.col("Crop").asc())
    return (
        per_pair.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("State", "rank", "Crop", "avg_yield", "avg_production", "n_rows")
    )
