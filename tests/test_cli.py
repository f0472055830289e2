import os

from pyspark.sql import functions as F

from cropscope import cli
from cropscope.plans import recommend_queries, tables


def test_prepare_recommend_and_report_from_the_command_line(spark, sample_folder, scratch):
    raw = os.path.join(sample_folder, "crop_reports.parquet")
    cal = os.path.join(sample_folder, "season_months.parquet")
    reqs = os.path.join(sample_folder, "crop_requests.parquet")
    prep = os.path.join(scratch, "prep")
    cli.main(["prepare", "--raw", raw, "--calendar", cal, "--out", prep, "--single-csv"])
    prepared = spark.read.parquet(os.path.join(prep, "prepared"))
    assert prepared.count() == tables.clean_rows(spark, sample_folder).count()
    csv_files = [f for f in os.listdir(os.path.join(prep, "prepared_csv")) if f.endswith(".csv")]
    assert len(csv_files) == 1
    audit = {r["stage"]: r["rows_left"] for r in spark.read.json(os.path.join(prep, "audit")).collect()}
    assert audit["clean"] == prepared.count()

    advice = os.path.join(scratch, "advice")
    cli.main(["recommend", "--requests", reqs, "--prepared", os.path.join(prep, "prepared"), "--raw", raw, "--out", advice])
    stored = spark.read.parquet(os.path.join(advice, "answers"))
    expected = recommend_queries.recommend_crops(spark, sample_folder)
    key = ["request_id", "rank", "Crop"]
    assert stored.select(*key).exceptAll(expected.select(*key)).count() == 0
    assert expected.select(*key).exceptAll(stored.select(*key)).count() == 0
    quarantine = spark.read.parquet(os.path.join(advice, "quarantine"))
    assert quarantine.where(F.col("valid")).count() == 0

    report = os.path.join(scratch, "report")
    cli.main(["report", "--prepared", os.path.join(prep, "prepared"), "--out", report])
    text = spark.read.text(os.path.join(report, "report")).collect()
    assert any(" reports from " in r.value for r in text)


def test_prepare_job_rows_equal_clean_rows(spark, sample_folder, scratch):
    from cropscope.plans import jobs
    from cropscope.schema import OBSERVATION_FIELDS

    prepared = jobs.prepare_job(spark, tables.reports(spark, sample_folder), scratch, tables.calendar(spark, sample_folder))
    got = prepared.select(*OBSERVATION_FIELDS)
    want = tables.clean_rows(spark, sample_folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert prepared.select("ID").distinct().count() == prepared.count()
