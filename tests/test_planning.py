import math

import pytest

from cropscope.operators import repairs
from cropscope.operators.features import label_dictionary
from tests.conftest import RAW_DDL


def test_one_missing_measure_is_worked_out(spark):
    # Made-up reports: one measure missing each, then rows that must stay lost.
    reports = spark.createDataFrame(
        [
            ("A", "d", " Rice", "2000", "Rabi", "2", None, "3"),
            ("A", "d", " Rice", "2000", "Rabi", "2", None, "3"),
            ("A", "d", "Rice", None, "Rabi", "n/a", "6", "3"),
            ("A", "d", "Rice", "2000", "Rabi", "2", "6", ""),
            ("A", "d", "Rice", "2000", "Rabi", "2", None, None),
            ("A", "d", "Rice", "2000", "Rabi", "0", "6", None),
            ("A", "d", "Rice", "2000", "Rabi", "1", "1000", None),
            (None, "d", "Rice", "2000", "Rabi", "2", None, "3"),
            ("A", "d", "Rice", "2000", "Rabi", "2", "6", "3"),
        ],
        RAW_DDL,
    )
    found = {r["recovered"]: (r["Crop"], r["Crop_Year"], r["Area"], r["Production"], r["Yield"]) for r in repairs.recover_missing_measures(reports).collect()}
    assert repairs.recover_missing_measures(reports).count() == 3
    assert found == {
        "Production": ("Rice", 2000, 2.0, 6.0, 3.0),
        "Area": ("Rice", None, 2.0, 6.0, 3.0),
        "Yield": ("Rice", 2000, 2.0, 6.0, 3.0),
    }


def test_spellings_of_one_label_share_the_commonest(spark):
    labels = ["Sea & Sand", "Sea & Sand", "SEA AND  SAND", "Sea&Sand ", "Seaand Sand", "Séa & Sand"]
    clean = spark.createDataFrame([(s, "d", "c", "x") for s in labels], "State string, District string, Crop string, Season string")
    found = repairs.label_spelling_variants(clean).collect()
    assert {r["label"] for r in found} == {"Sea & Sand", "SEA AND  SAND", "Sea&Sand "}
    assert {(r["column_name"], r["common_label"]) for r in found} == {("State", "Sea & Sand")}


def test_boosted_model_beats_historical_means_where_something_else_matters(spark, scratch):
    from cropscope.operators import boosting

    # Made-up yields: a mean per crop, and half as much again on large plots.
    rows = [
        (float(k % 3), 0.0, float(k % 7), 0.0, float(k % 50 + 1), 2000 + k % 10, 7, (1 + k % 3) * (1.5 if k % 50 > 25 else 1.0))
        for k in range(4_000)
    ]
    names = ["State_Index", "District_Index", "Crop_Index", "Season_Index", "Area", "Crop_Year", "Month", "Yield"]
    table = spark.createDataFrame(rows, names)
    path = f"{scratch}/model"
    errors = boosting.backtest_boosted(table, path).collect()
    assert [r.Crop_Year for r in sorted(errors)] == [2008, 2009]
    assert all(r.boosted_mae <= r.boosted_rmse < 0.5 * r.history_rmse for r in errors)
    unseen = spark.createDataFrame([(99.0, 1.0, 99.0, 5.0, 3.0, 2011, 1, None)], table.schema)
    assert boosting.load_boosted(spark, path).predict(unseen).first().prediction > 0
    few = boosting.fit_boosted(table.limit(1), f"{scratch}/few").predict(unseen).first()
    assert few.prediction == table.limit(1).first().Yield
