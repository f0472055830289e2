"""Loading the tables of a folder and the row sets most queries start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropscope.operators.cleaning import clean_observations
from cropscope.operators.features import prepare, season_month
from cropscope.session import reliable_checkpoint
from cropscope.sources.readers import read_calendar, read_reports, read_requests, table_path

REPORTS = "crop_reports"
REQUESTS = "crop_requests"
CALENDAR = "season_months"
PRICES = "crop_prices"


def reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw crop reports of the folder."""
    return read_reports(spark, table_path(folder, REPORTS))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Crop advice requests of the folder."""
    return read_requests(spark, table_path(folder, REQUESTS))


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's sowing calendar (season, month)."""
    return read_calendar(spark, table_path(folder, CALENDAR))


def prices(spark: SparkSession, folder: str) -> DataFrame:
    """Market price quotes of the folder."""
    return spark.read.parquet(table_path(folder, PRICES))


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean observation rows of the folder's reports."""
    return clean_observations(reports(spark, folder))


def settled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows, written once for queries that read them more than once."""
    return reliable_checkpoint(clean_rows(spark, folder))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with the calendar month of their season: the advice history."""
    return season_month(clean_rows(spark, folder), calendar(spark, folder))


def prepared_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-column prepared table, built from the folder's reports and calendar."""
    return prepare(settled_rows(spark, folder), calendar(spark, folder))
