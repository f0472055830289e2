from pyspark.sql import functions as F

from tests.conftest import ordered
from cropscope.functions.calendar import DEFAULT_CALENDAR
from cropscope.operators import cleaning, features, rankings, summaries
from cropscope.schema import OBSERVATION_FIELDS


def test_clean_keeps_padded_duplicate(unit_reports):
    clean = cleaning.clean_observations(unit_reports)
    assert clean.count() == 8
    rice_1999 = clean.where((F.col("Crop") == "Rice") & (F.col("Crop_Year") == 1999)).collect()
    assert len(rice_1999) == 2
    assert {r["Season"] for r in rice_1999} == {"Kharif"}
    assert clean.where(F.col("Yield") >= 1000).count() == 0


def test_clean_equals_rules_in_order(unit_reports):
    staged = cleaning.drop_extreme_yield(
        cleaning.keep_positive(
            cleaning.coerce_numeric(cleaning.trim_labels(cleaning.drop_duplicate_rows(cleaning.drop_incomplete(unit_reports))))
        )
    )
    fast = cleaning.clean_observations(unit_reports)
    assert ordered(staged.collect()) == ordered(fast.collect())


def test_trim_is_idempotent(unit_reports):
    once = cleaning.trim_labels(unit_reports)
    twice = cleaning.trim_labels(once)
    assert ordered(once.collect()) == ordered(twice.collect())


def test_bands_and_month(unit_reports):
    clean = cleaning.clean_observations(unit_reports)
    left = {r["band"]: r["n_rows"] for r in summaries.yield_band_counts(clean).where("convention = 'left_closed'").collect()}
    right = {r["band"]: r["n_rows"] for r in summaries.yield_band_counts(clean).where("convention = 'right_closed'").collect()}
    assert left == {"Low": 1, "Medium": 3, "High": 2, "Very High": 2}
    assert right == {"Low": 3, "Medium": 2, "High": 2, "Very High": 1}
    months = features.season_month(clean, DEFAULT_CALENDAR)
    assert months.where(F.col("Month").isNull()).count() == 1


def test_codes(unit_reports):
    clean = cleaning.clean_observations(unit_reports)
    freq = {r["label"]: r["code"] for r in features.label_dictionary(clean, ["Crop"], "frequency").collect()}
    alpha = {r["label"]: r["code"] for r in features.label_dictionary(clean, ["Crop"], "alphabetical").collect()}
    assert freq == {"Rice": 0, "Maize": 1, "Cane": 2, "Melon": 3, "Wheat": 4}
    assert alpha == {"Cane": 0, "Maize": 1, "Melon": 2, "Rice": 3, "Wheat": 4}


def test_summaries(unit_reports):
    clean = cleaning.clean_observations(unit_reports)
    change = summaries.endpoint_yield_change(summaries.yearly_trend(clean)).first()
    assert (change["first_year"], change["last_year"]) == (1999, 2010)
    assert change["first_avg_yield"] == 1.0 and change["last_avg_yield"] == 12.0
    assert change["change_pct"] == 1100.0
    assert summaries.overall_productivity(clean).first()["avg_yield"] == 4.3125
    top = [(r["Crop"], r["total_production"]) for r in rankings.top_crops_by_production(clean).collect()]
    assert top == [("Rice", 30.0), ("Maize", 22.0), ("Cane", 20.0), ("Melon", 12.0), ("Wheat", 10.0)]
    assert [r["Crop"] for r in rankings.underused_crops(clean).collect()] == ["Melon", "Cane"]


def test_empty_input(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in OBSERVATION_FIELDS))
    clean = cleaning.clean_observations(empty)
    assert clean.count() == 0
    assert rankings.top_crops_by_production(clean).count() == 0
    assert summaries.endpoint_yield_change(summaries.yearly_trend(clean)).count() == 0


def test_ties_break_by_label(spark):
    # Made-up rows: two crops with equal totals.
    rows = [("S", "D", "B", 2000, "Rabi", 1.0, 5.0, 5.0), ("S", "D", "A", 2000, "Rabi", 1.0, 5.0, 5.0)]
    clean = spark.createDataFrame(rows, "State string, District string, Crop string, Crop_Year int, Season string, Area double, Production double, Yield double")
    assert [r["Crop"] for r in rankings.top_crops_by_production(clean).collect()] == ["A", "B"]
