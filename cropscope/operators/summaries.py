"""Grouped and global summaries of clean or prepared rows.

Means are unweighted means of rows (never total production over total area)
and deviations are sample deviations.  All summaries aggregate partially
before the shuffle, so skewed groups (one crop or state holding a large share
of rows) cost no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope.functions.bands import BANDS, yield_band_left_closed, yield_band_right_closed


def _trend_measures() -> list[Column]:
    return [
        F.avg("Yield").alias("avg_yield"),
        F.sum("Production").alias("total_production"),
        F.sum("Area").alias("total_area"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


def dataset_overview(prepared: DataFrame, n_columns: int | None = None) -> DataFrame:
    """One row: row count, column count, exact distinct labels, first and last year."""
    width = len(prepared.columns) if n_columns is None else n_columns
    return prepared.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(width).cast("int").alias("n_columns"),
        F.count_distinct("Crop").alias("n_crops"),
        F.count_distinct("State").alias("n_states"),
        F.count_distinct("District").alias("n_districts"),
        F.count_distinct("Season").alias("n_seasons"),
        F.min("Crop_Year").cast("int").alias("first_year"),
        F.max("Crop_Year").cast("int").alias("last_year"),
    )


def approx_dataset_overview(prepared: DataFrame, n_columns: int | None = None, rsd: float = 0.01) -> DataFrame:
    """:func:`dataset_overview` with HyperLogLog++ distinct counts.

    ``rsd`` is the relative standard deviation of each estimate; 0.01 keeps
    the error far inside 5%.  The sketch is a fixed-size state per partition,
    so memory does not grow with the data.
    """
    width = len(prepared.columns) if n_columns is None else n_columns

    def est(c: str) -> Column:
        return F.greatest(F.approx_count_distinct(c, rsd), F.least(F.count(c), F.lit(1)))

    return prepared.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(width).cast("int").alias("n_columns"),
        est("Crop").cast("bigint").alias("n_crops"),
        est("State").cast("bigint").alias("n_states"),
        est("District").cast("bigint").alias("n_districts"),
        est("Season").cast("bigint").alias("n_seasons"),
        F.min("Crop_Year").cast("int").alias("first_year"),
        F.max("Crop_Year").cast("int").alias("last_year"),
    )


def records_by_season(clean: DataFrame) -> DataFrame:
    """Row count per season, ranked by count descending then season."""
    counts = clean.groupBy("Season").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.col("n_rows").desc(), F.col("Season").asc())
    return counts.select(F.row_number().over(w).alias("rank"), "Season", "n_rows")


def season_yield_stats(clean: DataFrame) -> DataFrame:
    """Mean, sample deviation, min and max yield per season."""
    return clean.groupBy("Season").agg(
        F.avg("Yield").alias("avg_yield"),
        F.stddev_samp("Yield").alias("std_yield"),
        F.min("Yield").alias("min_yield"),
        F.max("Yield").alias("max_yield"),
    )


def season_performance(clean: DataFrame) -> DataFrame:
    """Mean yield, total production, total area and rows per season, best mean first."""
    per_season = clean.groupBy("Season").agg(*_trend_measures())
    w = Window.orderBy(F.col("avg_yield").desc(), F.col("Season").asc())
    return per_season.select(
        F.row_number().over(w).alias("rank"),
        "Season",
        "avg_yield",
        "total_production",
        "total_area",
        "n_rows",
    )


def state_season_performance(clean: DataFrame) -> DataFrame:
    """Season performance within each state, ranked by mean yield per state."""
    per_pair = clean.groupBy("State", "Season").agg(*_trend_measures())
    w = Window.partitionBy("State").orderBy(F.col("avg_yield").desc(), F.col("Season").asc())
    return per_pair.select(
        "State",
        "Season",
        F.row_number().over(w).alias("rank"),
        "avg_yield",
        "total_production",
        "total_area",
        "n_rows",
    )


def yearly_trend(clean: DataFrame) -> DataFrame:
    """Mean yield, total production, total area and rows per crop year; null years left out."""
    return clean.where(F.col("Crop_Year").isNotNull()).groupBy("Crop_Year").agg(*_trend_measures())


def crop_yearly_trend(clean: DataFrame) -> DataFrame:
    """:func:`yearly_trend` split by crop."""
    return (
        clean.where(F.col("Crop_Year").isNotNull())
        .groupBy("Crop", "Crop_Year")
        .agg(*_trend_measures())
        .select("Crop", "Crop_Year", "avg_yield", "total_production", "total_area", "n_rows")
    )


def decade_trend(clean: DataFrame) -> DataFrame:
    """Mean yield, total production, total area and rows per decade and crop."""
    from cropscope.operators.features import decade_of

    return (
        clean.where(F.col("Crop_Year").isNotNull())
        .groupBy(decade_of("Crop_Year").alias("Decade"), "Crop")
        .agg(*_trend_measures())
    )


def _endpoints(trend: DataFrame, keys: Sequence[str], extra: Sequence[str]) -> DataFrame:
    """First and last year of each key group with the measures of those years.

    ``min_by``/``max_by`` pick the rows of the smallest and largest year in
    one aggregation, without sorting or joining the trend.
    """
    year = F.col("Crop_Year")
    aggs = [F.min(year).alias("first_year"), F.max(year).alias("last_year")]
    for m in ["avg_yield", *extra]:
        aggs += [F.min_by(m, year).alias(f"first_{m}"), F.max_by(m, year).alias(f"last_{m}")]
    grouped = trend.groupBy(*keys).agg(*aggs) if keys else trend.agg(*aggs)
    change = F.try_divide(
        F.col("last_avg_yield") - F.col("first_avg_yield"), F.col("first_avg_yield")
    ) * F.lit(100.0)
    return grouped.withColumn(
        "change_pct", F.when(F.col("first_year") == F.col("last_year"), F.lit(0.0)).otherwise(change)
    )


def endpoint_yield_change(trend: DataFrame) -> DataFrame:
    """Mean yield and production of the first and last years of a yearly trend, and the change."""
    ends = _endpoints(trend, [], ["total_production"])
    return ends.where(F.col("first_year").isNotNull()).select(
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        "first_avg_yield",
        "last_avg_yield",
        F.col("first_total_production").alias("first_production"),
        F.col("last_total_production").alias("last_production"),
        "change_pct",
    )


def endpoint_change_by_crop(crop_trend: DataFrame) -> DataFrame:
    """Per crop, the change in mean yield between its first and last years."""
    ends = _endpoints(crop_trend, ["Crop"], [])
    return ends.select(
        "Crop",
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        "first_avg_yield",
        "last_avg_yield",
        "change_pct",
    )


def overall_productivity(clean: DataFrame) -> DataFrame:
    """Global yield statistics with mean area, mean production and the row count."""
    return clean.agg(
        F.avg("Yield").alias("avg_yield"),
        F.stddev_samp("Yield").alias("std_yield"),
        F.min("Yield").alias("min_yield"),
        F.max("Yield").alias("max_yield"),
        F.avg("Area").alias("avg_area"),
        F.avg("Production").alias("avg_production"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_yield_quantiles(
    clean: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Yield quantiles per crop from a Greenwald-Khanna sketch.

    ``percentile_approx`` returns a value that occurs in the group and whose
    rank error is at most ``1 / accuracy`` of the group size; the sketch is
    bounded in size, so a crop with a third of all rows is as cheap as any.
    """
    q = F.percentile_approx("Yield", list(probabilities), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    per_crop = clean.groupBy("Crop").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return per_crop.select("Crop", "n_rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def yield_band_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per band under the left-closed and right-closed conventions.

    One aggregation computes all eight counts; bands without rows report 0.
    """
    left = yield_band_left_closed("Yield")
    right = yield_band_right_closed("Yield")
    aggs = []
    rows: list[Column] = []
    for conv, expr in (("left_closed", left), ("right_closed", right)):
        for i, band in enumerate(BANDS):
            name = f"{conv}_{i}"
            aggs.append(F.count_if(expr == F.lit(band)).alias(name))
            rows += [F.lit(conv), F.lit(band), F.col(name)]
    counts = clean.agg(*aggs)
    return counts.select(F.stack(F.lit(len(rows) // 3), *rows).alias("convention", "band", "n_rows")).select(
        "convention", "band", F.col("n_rows").cast("bigint")
    )


def yield_slope(clean: DataFrame, keys: Sequence[str] = ("Crop",)) -> DataFrame:
    """Per group of ``keys``, the least-squares trend of its yearly mean yield.

    Every year counts, unlike the endpoint change.  Yearly means are computed
    first (one row per group and year, combined map-side), then ``regr_slope``
    fits the line per group; a group reported in a single year has no slope.
    The slope is in tonnes per hectare per year.  (No goodness of fit is
    reported: for a nearly constant series it is dominated by rounding noise.)
    """
    keys = list(keys)
    yearly = (
        clean.where(F.col("Crop_Year").isNotNull())
        .groupBy(*keys, "Crop_Year")
        .agg(F.avg("Yield").alias("avg_yield"))
    )
    fitted = yearly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("Crop_Year").alias("first_year"),
        F.max("Crop_Year").alias("last_year"),
        F.regr_slope("avg_yield", "Crop_Year").alias("slope"),
    )
    return fitted.withColumn("slope", F.when(F.col("n_years") > 1, F.col("slope")))


def crop_yield_slope(clean: DataFrame) -> DataFrame:
    """Per crop, the least-squares trend of its yearly mean yield."""
    return yield_slope(clean, ["Crop"])


def district_yield_trend(clean: DataFrame) -> DataFrame:
    """Per state, district and crop, the least-squares trend of yearly mean yield.

    District names are qualified by their state, since a few names occur in
    two states.
    """
    return yield_slope(clean, ["State", "District", "Crop"])


def state_crop_diversity(clean: DataFrame) -> DataFrame:
    """Per state, how many crops share its sown area and how evenly.

    ``entropy`` is the Shannon entropy (natural log) of the crops' area
    shares and ``effective_crops`` its exponential: the number of equally
    sized crops that would give the same spread.  Area is summed per state
    and crop first, so the second step works on one row per pair.
    """
    per_pair = clean.groupBy("State", "Crop").agg(F.sum("Area").alias("area"))
    w = Window.partitionBy("State")
    shares = per_pair.withColumn("share", F.col("area") / F.sum("area").over(w))
    per_state = shares.groupBy("State").agg(
        F.count(F.lit(1)).alias("n_crops"),
        F.sum("area").alias("total_area"),
        (-F.sum(F.col("share") * F.log(F.col("share")))).alias("entropy"),
    )
    return per_state.withColumn("effective_crops", F.exp("entropy"))


def crop_diversity_by_year(clean: DataFrame) -> DataFrame:
    """Per state and year, the number of crops grown and the Shannon entropy of their area shares."""
    per_crop = clean.where(F.col("Crop_Year").isNotNull()).groupBy("State", "Crop_Year", "Crop").agg(F.sum("Area").alias("area"))
    share = F.col("area") / F.sum("area").over(Window.partitionBy("State", "Crop_Year"))
    return per_crop.withColumn("share", share).groupBy("State", "Crop_Year").agg(
        F.count(F.lit(1)).alias("n_crops"), F.abs(F.sum(F.col("share") * F.log("share"))).alias("area_entropy")
    )
