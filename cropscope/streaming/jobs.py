"""Streaming jobs over landing folders.

De-duplication must span every batch ever seen, so it keeps one state entry
per distinct raw row (reports) or request id (requests).  That state is kept
in RocksDB, which spills to local disk and checkpoints incrementally, so it
may grow beyond executor memory.  Rows are filtered before they reach the
state, so only plausible rows are remembered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cropscope.functions.labels import trim_spaces
from cropscope.operators import recommend
from cropscope.operators.cleaning import YIELD_LIMIT, plausible_raw_condition, typed_columns
from cropscope.schema import LABELS, OBSERVATION_FIELDS, RAW_REPORT_SCHEMA, REQUEST_SCHEMA
from cropscope.streaming.spells import changed_spells

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Changelog checkpointing uploads only each batch's changes instead of
    RocksDB snapshot files, which keeps checkpoints cheap as the state grows.
    """
    current = spark.conf.get(_STATE_STORE, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE, _ROCKSDB)
        if spark.conf.get(_CHANGELOG, None) is None:
            spark.conf.set(_CHANGELOG, "true")


def _landing(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def clean_stream(reports: DataFrame, limit: float = YIELD_LIMIT) -> DataFrame:
    """Clean rows of a stream of raw reports, de-duplicated across all batches.

    Every distinct row is remembered, so a repeat is caught however late it lands.
    """
    raw = reports.where(plausible_raw_condition(limit))
    distinct = raw.select(*OBSERVATION_FIELDS).dropDuplicates(list(OBSERVATION_FIELDS))
    typed = typed_columns()
    return distinct.select(
        *[
            trim_spaces(c).alias(c) if c in LABELS else typed[c].alias(c) if c in typed else F.col(c)
            for c in OBSERVATION_FIELDS
        ]
    )


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def clean_reports_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Appends clean rows of newly landed report files to a Parquet table at ``output``."""
    _use_rocksdb(spark)
    cleaned = clean_stream(_landing(spark, landing, RAW_REPORT_SCHEMA, files_per_batch))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return _start(writer, available_now, processing_time)


def yearly_trend_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps a table of yearly totals up to date as report files land.

    Late rows for old years update those years: the aggregation keeps one
    state row per year (sums and counts) and each batch rewrites the small
    result table with the latest totals of every year.
    """
    _use_rocksdb(spark)
    cleaned = clean_stream(_landing(spark, landing, RAW_REPORT_SCHEMA, files_per_batch))
    totals = (
        cleaned.where(F.col("Crop_Year").isNotNull())
        .groupBy("Crop_Year")
        .agg(
            F.avg("Yield").alias("avg_yield"),
            F.sum("Production").alias("total_production"),
            F.sum("Area").alias("total_area"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)


def recommend_requests_stream(
    spark: SparkSession,
    landing: str,
    history: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Answers requests as their files land, against a fixed history.

    The recommendation index is computed once from the history; each batch
    of requests is de-duplicated by request id across all batches, resolved
    to its tier and joined to the index (stream-static joins, no state).
    """
    _use_rocksdb(spark)
    index = recommend.recommendation_index(history).persist()
    requests = _landing(spark, landing, REQUEST_SCHEMA, files_per_batch)
    unique = requests.dropDuplicates(["request_id"])
    answers = recommend.recommend_top_crops(recommend.recommendation_scope(unique, index), index)
    writer = (
        answers.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return _start(writer, available_now, processing_time)


def request_spells_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps track of spells of demand as requests land; ``read_spells`` reads them from ``output``."""
    _use_rocksdb(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    writer = (
        changed_spells(_landing(spark, landing, REQUEST_SCHEMA, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)
