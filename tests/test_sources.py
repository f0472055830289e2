import os

import pytest

from cropscope.functions.labels import trim_whitespace
from cropscope.operators import features
from cropscope.sources import readers


def test_whitespace_trim_variant(spark):
    df = spark.createDataFrame([(" a\t",), (" b ",), ("c",)], "s string")
    assert [r[0] for r in df.select(trim_whitespace("s")).collect()] == ["a", "b", "c"]


def test_csv_reports_keep_every_field_as_written(spark, scratch):
    odd = ['a,b', 'say "x"', "two\nlines", "cr\r\nlf", "back\\slash\\", " padded ", "NA", "é"]
    rows = [(text, "", None, "1999", "Rabi", "1", "2", "3") for text in odd]
    fields = ["State", "District", "Crop", "Crop_Year", "Season", "Area", "Production", "Yield"]
    reports = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
    path = scratch + "/reports.csv"
    reports.toDF(*[f" {f} " for f in fields]).write.csv(
        path, header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    back = readers.read_reports(spark, path)
    assert back.columns == fields
    assert sorted(r["State"] for r in back.collect()) == sorted(odd)
    assert back.where("District is not null or Crop is not null").count() == 0
