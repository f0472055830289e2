"""Stored summaries against exact counts, and misspelled labels against a comparison of all pairs."""

import os

import duckdb
from cropscope.operators.repairs import misspelled_labels


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_misspelling_is_missed(spark):
    # Made-up labels: short ones, accents, signs beyond 16 bits, swapped letters, long ones.
    labels = ["", "a", "b", "ab", "ba", "abc", "é", "éa", "🌾", "🌾a", "Rice", "rice", "Ricee", "Rcie", "Maize", "Mais", "x" * 60, "x" * 58, "x" * 57 + "yz"]
    rows = [(label, label, label, "S") for k, label in enumerate(labels) for _ in range(k % 4 + 1)]
    clean = spark.createDataFrame(rows, "State string, District string, Crop string, Season string")
    found = {tuple(r) for r in misspelled_labels(clean).collect()}
    wanted = set()
    for i, a in enumerate(labels):
        for j, b in enumerate(labels):
            rare, common = (i % 4 + 1, a), (j % 4 + 1, b)
            if a != b and distance(a, b) <= 2 and (rare[0] < common[0] or rare[0] == common[0] and a > b):
                wanted |= {(column, a, rare[0], b, common[0], distance(a, b)) for column in ("State", "District", "Crop")}
    assert found == wanted
    assert misspelled_labels(clean.where("false")).collect() == []
