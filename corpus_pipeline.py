"""From raw documents to training tokens: five stages, each over all that the one before kept.

A stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it as Parquet in
the session's shared scratch folder and hands the stored table on.  All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.llm.mixing import mix_sources
from cropscope.llm.neardup import near_duplicates
from cropscope.llm.pieces import encode_pieces
from cropscope.llm.quality import judge_quality
from cropscope.llm.queries import piece_model, table
from cropscope.llm.toxicity import fit_toxicity, toxicity_score
from cropscope.session import scratch_path


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number each, and the name of its column, which is longer than all others.

    Ids may be null or repeated, so stages that judge rows tell them apart by number.  The
    rows are stored, so that the numbers stay.
    """
    path, number = scratch_path(spark, "numbered"), "row_number".ljust(1 + max(map(len, docs.columns)), "_")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), number


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, does not call toxic."""
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    numbered, number = _numbered(spark, docs)
    trusted = numbered.join(table(spark, folder, "labels").where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    rejected = judge_quality(numbered, trusted, id_column=number).where(~F.col("kept"))
    return numbered.join(rejected.select(number), number, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates, the first stored one.

    Rows with equal ids are judged by their own texts.  Texts without words are in no group.
    """
    numbered, number = _numbered(spark, docs)
    repeats = near_duplicates(numbered, id_column=number).where(~F.col("kept"))
    return numbered.join(repeats.select(number), number, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents in the numbers that bring the sources to their target weights."""
    numbered, number = _numbered(spark, docs)
    mixed = mix_sources(numbered, carried=[number]).where("copies > 0")
    copies = mixed.select(number, F.explode(F.sequence(F.lit(1), "copies"))).select(number)
    return numbered.join(copies, number).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document of the mix as piece ids."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the token table of the last one."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
