"""Years in which the yield level of a crop shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Splits that explain this much less than the best one are as good.
TIE = 1e-9


def yield_breaks(clean: DataFrame) -> DataFrame:
    """Per crop, the year that best parts its rows into two levels of yield.

    ``explained`` is the share of the squared deviation from the crop's mean that two
    separate means take away.  It follows from each year's row count and mean, so one small
    row per crop and year is left to compare.  Of equally good years the earliest counts;
    crops with one year or one yield only have no row.
    """
    dated = clean.where(F.col("Crop_Year").isNotNull())
    whole = dated.groupBy("Crop").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("Yield").alias("mean"), F.var_pop("Yield").alias("variance"),
        (F.min("Yield") < F.max("Yield")).alias("varies"),
    )
    yearly = dated.groupBy("Crop", "Crop_Year").agg(F.count(F.lit(1)).alias("n"), F.avg("Yield").alias("level"))
    before = Window.partitionBy("Crop").orderBy("Crop_Year").rowsBetween(Window.unboundedPreceding, -1)
    since = Window.partitionBy("Crop").orderBy("Crop_Year").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Distances from the crop's mean keep the sums small and so exact.
    moved = F.col("n") * (F.col("level") - F.col("mean"))
    splits = yearly.join(whole.where("varies"), "Crop").select(
        "Crop", "Crop_Year", "mean", "rows", "variance",
        F.sum("n").over(before).alias("n_before"), (F.sum(moved).over(before) / F.sum("n").over(before)).alias("shift_before"),
        F.sum("n").over(since).alias("n_since"), (F.sum(moved).over(since) / F.sum("n").over(since)).alias("shift_since"),
    ).where(F.col("n_before").isNotNull())
    between = F.col("n_before") * F.pow("shift_before", 2) + F.col("n_since") * F.pow("shift_since", 2)
    splits = splits.withColumn("explained", between / (F.col("rows") * F.col("variance")))
    best = splits.withColumn("best", F.max("explained").over(Window.partitionBy("Crop"))).where(F.col("explained") > F.col("best") - TIE)
    first = best.groupBy("Crop").agg(F.min_by(F.struct("*"), "Crop_Year").alias("split"))
    return first.select(
        "Crop",
        F.col("split.Crop_Year").alias("break_year"),
        (F.col("split.mean") + F.col("split.shift_before")).alias("yield_before"),
        (F.col("split.mean") + F.col("split.shift_since")).alias("yield_after"),
        "split.explained",
    )
