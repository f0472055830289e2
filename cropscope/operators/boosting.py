"""A boosted yield model on top of what similar reports yielded before.

For each report the mean yields of its crop, of the crop in its state, in its district and
in its season there are worked out, each leaning on the one before while it rests on few
rows.  Boosted trees then learn what these means miss.  A row's own yield must not be part
of the means it learns from, so past rows are dealt into folds and each gets the means of
the other folds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropscope.operators.model import SEED, SPLIT_MEMORY_MB, dealt
from cropscope.operators.planning import PAST_PERCENT, cutoff_year, historical_means
from cropscope.session import reliable_checkpoint, scratch_path

FOLDS = 5
#: A mean counts the one before as so many rows of its own.
PARENT_ROWS = {"crop_mean": 1.0, "state_mean": 0.5, "district_mean": 10.0, "season_mean": 10.0}
#: Label columns by which yields are averaged, each group within the one before.
LEVELS = {
    "crop_mean": ["Crop_Index"],
    "state_mean": ["Crop_Index", "State_Index"],
    "district_mean": ["Crop_Index", "State_Index", "District_Index"],
    "season_mean": ["Crop_Index", "State_Index", "District_Index", "Season_Index"],
}
#: The mean from which the trees start.
BASE = "district_mean"
INPUTS = [*LEVELS, "log_area", "Month", "Crop_Year"]
#: Trees at most; fewer are kept once rows held back no longer gain.
MAX_TREES = 60
MAX_DEPTH = 5
STEP = 0.1
#: One past row in so many is held back from the trees to tell when to stop.
HELD_BACK = 5
#: The share of the error by which a further tree must lower it.
MIN_GAIN = 0.001
LEAF_ROWS = 20


@dataclass
class BoostedModel:
    """Fitted trees with the sums of past yields that their inputs are made from."""

    trees: GBTRegressionModel | None
    sums: dict[str, DataFrame]
    overall: float

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``; labels that the past lacks fall back on wider means."""
        inputs = _with_means(rows, self.sums, self.overall)
        if self.trees is None:
            return inputs.select(*rows.columns, F.col(BASE).alias("prediction"))
        scored = self.trees.transform(_packed(inputs))
        return scored.select(*rows.columns, (F.col(BASE) + F.col("correction")).alias("prediction"))

    def save(self, path: str) -> None:
        """Stores the whole model under ``path``, replacing an earlier one."""
        for name, sums in self.sums.items():
            sums.write.mode("overwrite").parquet(f"{path}/{name}")
        spark = next(iter(self.sums.values())).sparkSession
        spark.createDataFrame([(self.overall, self.trees is not None)], "overall double, has_trees boolean").write.mode("overwrite").parquet(f"{path}/overall")
        if self.trees is not None:
            self.trees.write().overwrite().save(f"{path}/trees")


def load_boosted(spark: SparkSession, path: str) -> BoostedModel:
    """The model stored under ``path``."""
    stored = spark.read.parquet(f"{path}/overall").first()
    trees = GBTRegressionModel.load(f"{path}/trees") if stored["has_trees"] else None
    return BoostedModel(trees, {name: spark.read.parquet(f"{path}/{name}") for name in LEVELS}, stored["overall"])


def _packed(inputs: DataFrame) -> DataFrame:
    logged = inputs.withColumn("log_area", F.log1p("Area"))
    return VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(logged)


def _with_means(rows: DataFrame, sums: dict[str, DataFrame], overall: float, by_fold: bool = False) -> DataFrame:
    """Adds the mean yield of every level; with ``by_fold``, of the folds other than the row's own."""
    parent = F.lit(overall)
    for name, labels in LEVELS.items():
        level = sums[name].withColumnsRenamed({"total": "_total", "n": "_n"})
        if by_fold:
            group = Window.partitionBy(*labels)
            others = {column: F.sum(column).over(group) - F.col(column) for column in ("_total", "_n")}
            joined = rows.join(level.withColumns(others), [*labels, "fold"], "left")
        else:
            whole = level.groupBy(*labels).agg(F.sum("_total").alias("_total"), F.sum("_n").alias("_n"))
            joined = rows.join(whole, labels, "left")
        total, n = (F.coalesce(column, F.lit(0)) for column in ("_total", "_n"))
        rows = joined.withColumn(name, (total + PARENT_ROWS[name] * parent) / (n + PARENT_ROWS[name])).drop("_total", "_n")
        parent = F.col(name)
    return rows


def fit_boosted(past: DataFrame, path: str, max_trees: int = MAX_TREES, max_depth: int = MAX_DEPTH) -> BoostedModel:
    """Fits the model on past training rows, stores it under ``path`` and returns the stored copy.

    Trees are added until rows held back from them no longer gain.  Which rows are held
    back, and the folds, follow from the rows' values, so equal rows share a fold.
    """
    draw = F.xxhash64(*past.columns)
    folded = past.withColumns({"fold": F.pmod(draw, F.lit(FOLDS)), "held_back": F.pmod(F.shiftright(draw, 20), F.lit(HELD_BACK)) == 0})
    overall = past.agg(F.avg("Yield")).first()[0] or 0.0
    sums = {
        name: reliable_checkpoint(folded.groupBy(*labels, "fold").agg(F.sum("Yield").alias("total"), F.count(F.lit(1)).alias("n")))
        for name, labels in LEVELS.items()
    }
    inputs = _packed(_with_means(folded, sums, overall, by_fold=True))
    lesson = dealt(inputs.select("inputs", "held_back", (F.col("Yield") - F.col(BASE)).alias("missed")))
    lesson = lesson.persist(StorageLevel.MEMORY_AND_DISK)
    booster = GBTRegressor(
        featuresCol="inputs",
        labelCol="missed",
        predictionCol="correction",
        validationIndicatorCol="held_back",
        validationTol=MIN_GAIN,
        maxIter=max_trees,
        maxDepth=max_depth,
        stepSize=STEP,
        minInstancesPerNode=LEAF_ROWS,
        maxMemoryInMB=SPLIT_MEMORY_MB,
        seed=SEED,
    )
    try:
        sides = lesson.select("held_back").distinct().count()
        BoostedModel(booster.fit(lesson) if sides == 2 else None, sums, overall).save(path)
    finally:
        lesson.unpersist()
    return load_boosted(past.sparkSession, path)


def backtest_boosted(rows: DataFrame, path: str | None = None, past_percent: int = PAST_PERCENT) -> DataFrame:
    """Errors of the boosted model and of historical means in the years after those they learned from.

    The model is stored under ``path``, by default in the session's scratch folder, and
    scores as read back from there.  ``rows`` are training rows, read several times.
    """
    cutoff = cutoff_year(rows, past_percent)
    past, later = rows.where(F.col("Crop_Year") <= cutoff), rows.where(F.col("Crop_Year") > cutoff)
    fitted = fit_boosted(past, path or scratch_path(rows.sparkSession, "boosted"))
    scored = fitted.predict(historical_means(past, later))

    def errors(prediction: str, name: str) -> list[Column]:
        error = F.col(prediction) - F.col("Yield")
        return [F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"), F.avg(F.abs(error)).alias(f"{name}_mae")]

    return scored.groupBy(F.col("Crop_Year").cast("int").alias("Crop_Year")).agg(
        F.count(F.lit(1)).alias("n"), *errors("prediction", "boosted"), *errors("history", "history")
    )
