"""Readers for crop reports, requests and the sowing calendar."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.schema import CALENDAR_SCHEMA, OBSERVATION_FIELDS, REQUEST_SCHEMA

def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def strip_headers(df: DataFrame) -> DataFrame:
    """Remove surrounding whitespace from every column name."""
    return df.toDF(*[name.strip() for name in df.columns])


def bind_by_name(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Check that every required column is present after stripping header names.

    Column order in the source is irrelevant; a missing column fails early and
    is named in the error.
    """
    df = strip_headers(df)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
    return df


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Raw crop reports, columns bound by trimmed name.

    A path that ends in ``.csv`` (a file or a folder of files) is read as CSV, any other
    as Parquet.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        return bind_by_name(scan_csv(spark, path), OBSERVATION_FIELDS)
    return bind_by_name(spark.read.parquet(path), OBSERVATION_FIELDS)


def scan_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    null_tokens: Iterable[str] = (),
) -> DataFrame:
    """A CSV file or folder with a header row.

    By default every field is read as text, which is what the cleaning rules
    expect; ``infer_types`` asks Spark to infer column types instead (one
    extra pass over the input).  Fields may hold line breaks, and quotes are
    doubled inside quotes.  Empty fields are null, quoted or not; ``null_tokens`` adds
    more spellings of null (``NA``, ``None`` ...), matched on the whole field.
    """
    df = spark.read.csv(
        path,
        header=True,
        inferSchema=infer_types,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=True,
        escape='"',
    )
    df = strip_headers(df)
    tokens = ["", *null_tokens]
    if tokens:
        df = df.select(
            *[
                F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c)
                if dict(df.dtypes)[c] == "string"
                else F.col(c)
                for c in df.columns
            ]
        )
    return df


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Crop advice requests with the declared request schema."""
    df = strip_headers(spark.read.parquet(path))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST_SCHEMA.fields])


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The sowing calendar table (season, month)."""
    df = strip_headers(spark.read.parquet(path))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CALENDAR_SCHEMA.fields])
