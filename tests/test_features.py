from pyspark.sql import functions as F

from cropscope.operators import features
from cropscope.plans import tables
from cropscope.schema import OBSERVATION_FIELDS


def test_unique_ids(spark, sample_folder):
    ided = features.unique_id(tables.clean_rows(spark, sample_folder))
    stats = ided.agg(F.count("*").alias("n"), F.count_distinct("ID").alias("d"), F.count("ID").alias("nn")).first()
    assert stats["n"] == stats["d"] == stats["nn"]


def test_dense_ids_follow_order(spark, sample_folder):
    clean = tables.clean_rows(spark, sample_folder)
    ided = features.dense_id(clean, list(OBSERVATION_FIELDS))
    rows = ided.collect()
    ids = sorted(r["ID"] for r in rows)
    assert ids == list(range(len(rows)))
    in_id_order = [tuple(r[c] for c in OBSERVATION_FIELDS) for r in sorted(rows, key=lambda r: r["ID"])]
    key = lambda t: tuple((v is not None, v) for v in t)
    assert in_id_order == sorted(in_id_order, key=key)


def test_prepared_codes_decode(spark, sample_folder):
    clean = tables.clean_rows(spark, sample_folder)
    prepared = tables.prepared_rows(spark, sample_folder)
    assert prepared.count() == clean.count()
    assert len(prepared.columns) == 16
    dictionary = features.category_dictionary(clean).where(F.col("ordering") == "frequency")
    for c in ("State", "District", "Crop", "Season"):
        part = dictionary.where(F.col("column_name") == c).select(
            F.col("label").alias("_label"), F.col("code").cast("double").alias(f"{c}_Index")
        )
        decoded = prepared.join(part, f"{c}_Index", "left")
        assert decoded.where(~F.col("_label").eqNullSafe(F.col(c))).count() == 0


def test_ensure_encoded_keeps_existing(spark, sample_folder):
    encoded = features.encode_by_frequency(tables.clean_rows(spark, sample_folder))
    partial = encoded.drop("State_Index", "Season_Index")
    done = features.ensure_encoded(partial)
    assert done.columns == encoded.columns
    joined = done.select("District", "District_Index").distinct().join(
        encoded.select("District", F.col("District_Index").alias("before")).distinct(), "District"
    )
    assert joined.where(F.col("District_Index") != F.col("before")).count() == 0
