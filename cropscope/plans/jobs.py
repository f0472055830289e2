"""Whole batch jobs: prepare, train, report and recommend.

Each job reads its inputs by path, writes its outputs under an output folder
(replacing an earlier run) and returns the DataFrame that summarises it.
Jobs cut lineage with reliable checkpoints in the session's shared
checkpoint folder where an intermediate result is used more than once.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.functions.calendar import DEFAULT_CALENDAR
from cropscope.operators import cleaning, evaluation, features, model, profiling, recommend
from cropscope.operators.figures import report_figures
from cropscope.operators.report import insights_report
from cropscope.schema import LABELS
from cropscope.session import reliable_checkpoint
from cropscope.sources import sinks
from cropscope.sources.readers import read_reports, read_requests


def is_missing_path(err: AnalysisException) -> bool:
    condition = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def load_or_prepare(
    spark: SparkSession,
    prepared_path: str,
    raw_path: str,
    calendar: Mapping[str, int] | DataFrame = DEFAULT_CALENDAR,
    encode: bool = False,
) -> DataFrame:
    """The prepared table, or lightly cleaned raw reports when it does not exist.

    Only a missing path triggers the fallback; any other read error (a
    corrupt file, a permission problem) is raised.  With ``encode``, label
    codes missing from the result are added alphabetically (a stored prepared
    table keeps its own codes).
    """
    try:
        loaded = spark.read.parquet(prepared_path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        loaded = cleaning.light_clean(read_reports(spark, raw_path), calendar)
    return features.ensure_encoded(loaded) if encode else loaded


def stored_or_history(
    spark: SparkSession,
    prepared_path: str,
    raw_path: str,
    calendar: Mapping[str, int] | DataFrame = DEFAULT_CALENDAR,
) -> DataFrame:
    """Advice history: the stored prepared table, or clean rows with their month.

    Both give the same rows; the stored table saves the cleaning pass.  Only a
    missing path selects the recomputation.
    """
    try:
        return spark.read.parquet(prepared_path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
    clean = cleaning.clean_observations(read_reports(spark, raw_path))
    return features.season_month(clean, calendar)


def prepare_job(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    calendar: Mapping[str, int] | DataFrame = DEFAULT_CALENDAR,
    csv_single_file: bool = False,
) -> DataFrame:
    """Raw reports to the prepared table and its companions.

    The raw rows are grouped once by their eight texts; the audit counts and
    the clean rows are both read from those groups.

    Writes ``prepared`` (Parquet), ``prepared_csv`` (CSV with header; one file
    only when asked), ``dictionary`` (JSON label codes) and ``audit`` (JSON
    row counts per cleaning stage) under ``out_dir``.  Returns the prepared
    rows as written.
    """
    out = out_dir.rstrip("/")
    # One shuffle of the raw rows serves both the audit and the cleaning.  The
    # groups are only cached: if executors are lost they are recomputed (the
    # grouping is deterministic); the clean rows are the reliable checkpoint.
    groups = profiling.raw_row_groups(raw).persist(StorageLevel.MEMORY_AND_DISK)
    sinks.write_json(profiling.audit_from_groups(groups), f"{out}/audit", single_file=True)
    clean = reliable_checkpoint(cleaning.clean_from_groups(groups))
    groups.unpersist()
    dictionary = reliable_checkpoint(
        features.category_dictionary(clean, LABELS)
    )
    sinks.write_json(dictionary, f"{out}/dictionary", single_file=True)
    frequency = dictionary.where(F.col("ordering") == features.FREQUENCY)
    prepared = features.prepare(clean, calendar, frequency)
    sinks.write_parquet(prepared, f"{out}/prepared")
    stored = spark.read.parquet(f"{out}/prepared")
    sinks.write_csv(stored, f"{out}/prepared_csv", single_file=csv_single_file)
    return stored


#: Label columns and numeric features of the stored yield model.
MODEL_LABELS = LABELS
MODEL_NUMERIC = ("Area", "Crop_Year", "Month")


def train_job(
    spark: SparkSession,
    prepared: DataFrame,
    out_dir: str,
    num_trees: int = model.NUM_TREES,
    max_depth: int = model.MAX_DEPTH,
    seed: int = model.SEED,
) -> DataFrame:
    """Fits the stored yield model and reports its metrics per split.

    Label codes are fitted on the training rows inside the pipeline (unseen
    labels keep a code of their own), so the saved model -- label coding,
    feature packing and forest together -- scores raw labels.  Writes
    ``model`` and a one-record ``metrics`` JSON under ``out_dir``.
    """
    out = out_dir.rstrip("/")
    cols = [*MODEL_LABELS, *MODEL_NUMERIC, "Yield"]
    rows = prepared.select(*cols).where(cleaning.all_present(cols))
    split = reliable_checkpoint(model.random_split(rows, seed=seed))
    train = split.where(F.col("split") == "train")
    bins = model.label_bins(train)
    dealt = model.dealt(train).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = model.label_pipeline(
        bins, dealt.count(), MODEL_LABELS, MODEL_NUMERIC, num_trees, max_depth, seed
    )
    fitted = pipeline.fit(dealt)
    dealt.unpersist()
    fitted.write().overwrite().save(f"{out}/model")
    scored = fitted.transform(split)
    metrics = evaluation.regression_metrics(scored).persist()
    features_used = [f"{c}_Index" for c in MODEL_LABELS] + list(MODEL_NUMERIC)
    importances = model.importances(fitted)
    by_split = {r["split"]: r.asDict() for r in metrics.collect()}
    record = {
        "model_type": "RandomForestRegressor",
        "num_trees": num_trees,
        "max_depth": max_depth,
        "features": features_used,
        "train_size": by_split.get("train", {}).get("n", 0),
        "test_size": by_split.get("test", {}).get("n", 0),
        **{f"{s}_{m}": by_split.get(s, {}).get(m) for s in ("train", "test") for m in ("rmse", "mae", "r2")},
        "feature_importance": [
            {"feature": f, "importance": v}
            for f, v in sorted(zip(features_used, importances), key=lambda p: (-p[1], p[0]))
        ],
    }
    record_df = spark.createDataFrame([(json.dumps(record),)], "value string")
    record_df.coalesce(1).write.mode("overwrite").text(f"{out}/metrics")
    return metrics.select("split", "n", "rmse", "mae", "r2")


def train_from_storage(
    spark: SparkSession,
    prepared_path: str,
    raw_path: str,
    out_dir: str,
    calendar: Mapping[str, int] | DataFrame = DEFAULT_CALENDAR,
    **settings: int,
) -> DataFrame:
    """:func:`train_job`, with its ``settings``, on the stored prepared table, or on lightly cleaned raw
    reports when that table is missing."""
    return train_job(spark, load_or_prepare(spark, prepared_path, raw_path, calendar), out_dir, **settings)


def report_job(prepared: DataFrame, out_dir: str) -> DataFrame:
    """Renders the insights report and writes it as one text file under ``out_dir/report``."""
    lines = insights_report(prepared)
    lines = reliable_checkpoint(lines)
    sinks.write_text(lines.orderBy("line_no"), f"{out_dir.rstrip('/')}/report")
    return lines


def figures_job(rows: DataFrame, out_dir: str) -> DataFrame:
    """Every figure of the insights report as a table ``figures``, and as text lines under ``report``."""
    out = out_dir.rstrip("/")
    sinks.write_parquet(report_figures(reliable_checkpoint(rows)), f"{out}/figures")
    figures = rows.sparkSession.read.parquet(f"{out}/figures")
    name = F.concat_ws(" ", F.concat("rank", F.lit(".")), "label", F.concat("measure", F.lit(":")))
    line = F.concat_ws(" ", F.concat("list", F.lit(",")), name, F.coalesce(F.format_number("value", 2), F.lit("-")))
    sinks.write_text(figures.orderBy("list", "rank", "measure").select(line.alias("line")), f"{out}/report")
    return figures


def recommend_job(
    spark: SparkSession,
    requests_path: str,
    history: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Answers every request and stores the answers; refused requests go to quarantine.

    Requests are read with the declared schema.  Writes ``answers`` (Parquet)
    and ``quarantine`` (requests the form would refuse, with the reason);
    requests outside the form's rules are still answered.
    """
    out = out_dir.rstrip("/")
    requests = read_requests(spark, requests_path)
    index = reliable_checkpoint(recommend.recommendation_index(history))
    answers = recommend.recommend_top_crops(recommend.recommendation_scope(requests, index), index)
    sinks.write_parquet(answers, f"{out}/answers")
    # Every history state has a state-tier scope, so the index lists the offered states.
    offered = index.where((F.col("tier") == 2) & (F.col("rank") == 1)).select("State")
    checked = recommend.validate_requests(requests, offered)
    sinks.write_parquet(checked.where(~F.col("valid")), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/answers")
