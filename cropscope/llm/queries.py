"""The operators applied to the text tables of a folder.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.llm.alignment import link_statistics
from cropscope.llm.byte_bpe import decode_bytes, encode_bytes
from cropscope.llm.collocations import collocations
from cropscope.llm.markov import score_texts
from cropscope.llm.mixing import mix_sources
from cropscope.llm.neardup import near_duplicates
from cropscope.llm.pieces import encode_pieces
from cropscope.llm.toxicity import fit_toxicity, toxicity_score
from cropscope.llm.warc import archive_pages
from cropscope.sources.readers import table_path

#: Piece model within the folder that the environment variable TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: Ranks of the byte-level vocabulary within the same folder.
BYTE_RANKS = "byte_bpe_50k.tiktoken"
#: The same vocabulary as a tokenizer file.
BYTE_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A text table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def piece_model() -> str:
    """Path of the piece model."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from the archives it was written to."""
    records = archive_pages(spark, table(spark, folder, "pages"))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "target_uri",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them never teaches, to measure held-out accuracy."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_pieces(table(spark, folder, "documents"), piece_model())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it stays for the group."""
    return near_duplicates(table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likelihood; a tenth of them never teaches."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, "not held_out").withColumn("held_out", held_out)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mix_sources(table(spark, folder, "documents"))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    decoded = decode_bytes(encode_bytes(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document cover each other."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    return link_statistics(table(spark, folder, "documents"), tokenizer, piece_model())


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of two or three words that keep together most."""
    return collocations(table(spark, folder, "documents"))
