"""Yield model: training rows, splits, forest fitting, scoring and importances.

The forest is MLlib's ``RandomForestRegressor``: executors compute split
statistics on their partitions and the driver only grows trees from the
aggregated histograms, so training scales with the cluster.  Training rows
are persisted while trees are grown because every tree level rescans them.
Beside each row MLlib keeps its draws and its place in every tree that is being
grown, so on large tables a forest is grown a few trees at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropscope.schema import FEATURES, LABEL, LABELS

#: Forest settings of the yield model.
NUM_TREES = 100
MAX_DEPTH = 10
SEED = 42
TRAIN_WEIGHT = 0.8
TEST_FRACTION = 0.2

FEATURE_COLUMN = "features"
#: Codes treated as categories by the forest.  District codes run into the
#: thousands; they stay numeric so the split search stays small, and every
#: district code remains usable.
CATEGORICAL = ("State_Index", "Crop_Index", "Season_Index")
#: Split statistics one task keeps per pass.  The value shapes the forest, so it is the
#: same everywhere; it fits a task slot of a 1 GB heap.
SPLIT_MEMORY_MB = 64
#: Training rows per partition, about.  Every partition ships split statistics for every node of
#: the forest, so many small ones would cost more disk than the rows.
PARTITION_ROWS = 500_000
#: Trees grow together while rows times trees stay below this, and ``FEWEST_TREES`` in any case.
ROW_TREES = 200_000_000
FEWEST_TREES = 10


def training_rows(prepared: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """The seven features and the label, rows with any null or NaN dropped."""
    cols = [*features, label]
    selected = prepared.select(*cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if isinstance(selected.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return selected.where(cond)


def impute_training_rows(prepared: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Every prepared row: a null feature becomes 0, a null label the mean label.

    The mean is a scalar subquery; the whole imputation is one lazy plan.
    """
    selected = prepared.select(*features, label)
    mean_label = selected.agg(F.avg(label)).scalar()
    out = []
    for c in features:
        dtype = selected.schema[c].dataType
        out.append(F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c))
    out.append(F.coalesce(F.col(label), mean_label).alias(label))
    return selected.select(*out)


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Packs the features, in order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURE_COLUMN, handleInvalid="error")


def assemble_features(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """``features`` as an array of doubles, in feature order, and ``label``."""
    packed = assembler(features).transform(rows)
    return packed.select(vector_to_array(FEATURE_COLUMN).alias("features"), F.col(label).cast("double").alias("label"))


def random_split(rows: DataFrame, train_weight: float = TRAIN_WEIGHT, seed: int = SEED) -> DataFrame:
    """Adds ``split``: 'train' for about ``train_weight`` of rows, else 'test'.

    Like ``DataFrame.randomSplit``, rows are first sorted within their
    partitions so the seeded draw does not depend on the order in which a
    shuffle delivered them; each row is drawn independently of its values.
    """
    ordered = rows.sortWithinPartitions(*rows.columns)
    draw = F.rand(seed)
    return ordered.withColumn("split", F.when(draw < F.lit(train_weight), "train").otherwise("test"))


def exact_split(rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Adds ``split`` with exactly ``ceil(test_fraction * n)`` 'test' rows.

    Every row draws a seeded random key (rows are sorted within their
    partitions first, so the draw is reproducible); rows are numbered 0..n-1
    in key order by range partitioning plus per-partition offsets, and the
    first ``ceil(test_fraction * n)`` numbers are the test rows.  The
    numbering checkpoints the sorted rows once, so counting and splitting read
    the same draw.
    """
    from cropscope.operators.features import dense_id

    cols = rows.columns
    keyed = rows.sortWithinPartitions(*cols).withColumn("_key", F.rand(seed))
    numbered = dense_id(keyed, ["_key"])
    n = numbered.count()
    n_test = math.ceil(test_fraction * n - 1e-9)
    return numbered.select(*cols, F.when(F.col("ID") < n_test, "test").otherwise("train").alias("split"))


def dealt(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to partitions by value and sorted within them.

    Which rows a tree is grown on depends on their partition and order.  Here both
    follow from the rows alone, so the same rows give the same forest however many cores
    or input files there are.
    """
    partitions = max(8, math.ceil(rows.count() / PARTITION_ROWS))
    return rows.repartition(partitions, F.xxhash64(*rows.columns)).sortWithinPartitions(*rows.columns)


def forest(
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_bins: int = 32,
    feature_subset: str = "auto",
    label: str = LABEL,
) -> RandomForestRegressor:
    """The forest estimator of the yield model."""
    return RandomForestRegressor(
        featuresCol=FEATURE_COLUMN,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        maxBins=max_bins,
        featureSubsetStrategy=feature_subset,
        maxMemoryInMB=SPLIT_MEMORY_MB,
        cacheNodeIds=True,
        # A tree has few levels: places are sooner worked out again than written out.
        checkpointInterval=-1,
    )


def forest_stages(
    n_rows: int, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED, max_bins: int = 32, label: str = LABEL
) -> list[RandomForestRegressor | SQLTransformer]:
    """Pipeline stages that grow the whole forest on ``n_rows`` rows and add its ``prediction``.

    Small tables get one stage with all trees.  On larger ones several stages grow some of
    the trees each, and a last one averages over all trees.
    """
    together = min(num_trees, max(FEWEST_TREES, ROW_TREES // max(n_rows, 1)))
    if together == num_trees:
        return [forest(num_trees, max_depth, seed, max_bins, label=label)]
    parts = {f"prediction_{start}": min(together, num_trees - start) for start in range(0, num_trees, together)}
    # The draws of partition p follow from seed + p, so the parts' seeds lie far apart.
    grown = [
        forest(trees, max_depth, seed + k * 1_000_003, max_bins, label=label).setPredictionCol(name)
        for k, (name, trees) in enumerate(parts.items())
    ]
    total = " + ".join(f"{trees} * {name}" for name, trees in parts.items())
    mean = f"SELECT * EXCEPT ({', '.join(parts)}), ({total}) / {num_trees} AS prediction FROM __THIS__"
    return [*grown, SQLTransformer(statement=mean)]


def category_sizes(rows: DataFrame, columns: Sequence[str] = CATEGORICAL) -> dict[str, int]:
    """Number of codes of each categorical column (largest code plus one).

    One aggregation; only one number per column reaches the driver.
    """
    if not columns:
        return {}
    top = rows.agg(*[F.max(c).alias(c) for c in columns]).first()
    return {c: int(top[c]) + 1 if top[c] is not None else 1 for c in columns}


def with_category_metadata(df: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Marks code columns as nominal with the given number of values, for tree splits."""
    return df.withColumns(
        {
            c: F.col(c).alias(c, metadata={"ml_attr": {"type": "nominal", "num_vals": n, "name": c}})
            for c, n in sizes.items()
        }
    )


def bins_for(sizes: dict[str, int]) -> int:
    """``maxBins`` large enough for every categorical column."""
    return max([32, *[n + 1 for n in sizes.values()]])


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    label: str = LABEL,
    categorical: Sequence[str] = CATEGORICAL,
    sizes: dict[str, int] | None = None,
) -> PipelineModel:
    """Fits feature packing and the forest on ``train``.

    ``categorical`` code columns become nominal features; ``sizes`` gives
    their number of codes (taken from ``train`` when omitted; pass the sizes
    of the whole table so codes seen only at scoring time stay in range).
    """
    cats = [c for c in categorical if c in features]
    if sizes is None:
        sizes = category_sizes(train, cats)
    sizes = {c: sizes[c] for c in cats}
    train = with_category_metadata(dealt(train), sizes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stages = forest_stages(train.count(), num_trees, max_depth, seed, bins_for(sizes), label)
        return Pipeline(stages=[assembler(features), *stages]).fit(train)
    finally:
        train.unpersist()


def importances(model: PipelineModel) -> list[float]:
    """Impurity importance of each packed feature over all trees of a fitted yield pipeline."""
    forests = [stage for stage in model.stages if isinstance(stage, RandomForestRegressionModel)]
    summed = sum(part.getNumTrees * part.featureImportances.toArray() for part in forests)
    return (summed / (summed.sum() or 1.0)).tolist()


def predict_yield(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction`` added; the packed feature vector is dropped."""
    return model.transform(rows).drop(FEATURE_COLUMN)


def feature_importance(spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """Impurity importance of each feature, ranked from 1 (ties by name)."""
    rows = list(zip(features, importances(model)))
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(w).alias("rank"), "feature", "importance")


def label_pipeline(
    max_bins: int,
    n_rows: int,
    labels: Sequence[str] = LABELS,
    numeric: Sequence[str] = ("Area", "Crop_Year", "Month"),
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> Pipeline:
    """Label coding, feature packing and forest as one pipeline over raw labels.

    The label codes are fitted on the training rows (commonest label first)
    and an unseen label gets its own extra code, so a stored model can score
    new reports directly.  State, crop and season codes are categories;
    district codes are used as numbers (the SQL step drops their category
    metadata).  ``max_bins`` must exceed the largest categorical dictionary, and
    ``n_rows`` is the number of training rows.
    """
    index_cols = [f"{c}_Index" for c in labels]
    indexer = StringIndexer(
        inputCols=list(labels), outputCols=index_cols, handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    as_number = SQLTransformer(
        statement="SELECT *, District_Index + 0.0 AS District_Code FROM __THIS__"
    )
    packed = [c if c != "District_Index" else "District_Code" for c in index_cols]
    return Pipeline(
        stages=[
            indexer,
            as_number,
            assembler([*packed, *numeric]),
            *forest_stages(n_rows, num_trees, max_depth, seed, max_bins),
        ]
    )


def label_bins(train: DataFrame, labels: Sequence[str] = ("State", "Crop", "Season")) -> int:
    """``maxBins`` for :func:`label_pipeline`: distinct labels plus the unseen code, plus one."""
    counts = train.agg(*[F.count_distinct(c).alias(c) for c in labels]).first()
    return max([32, *[int(counts[c]) + 2 for c in labels]])
