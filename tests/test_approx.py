from cropscope.operators import summaries
from cropscope.plans import tables


def test_approx_overview_within_five_percent(spark, sample_folder):
    clean = tables.clean_rows(spark, sample_folder)
    exact = summaries.dataset_overview(clean).first()
    approx = summaries.approx_dataset_overview(clean).first()
    for c in ("n_crops", "n_states", "n_districts", "n_seasons"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
        assert approx[c] >= 1
    for c in ("n_rows", "n_columns", "first_year", "last_year"):
        assert approx[c] == exact[c]


def test_approx_quantiles_rank_error(spark, sample_folder):
    clean = tables.clean_rows(spark, sample_folder)
    quantiles = {r["Crop"]: r for r in summaries.approx_yield_quantiles(clean).collect()}
    by_crop = {}
    for r in clean.select("Crop", "Yield").collect():
        by_crop.setdefault(r["Crop"], []).append(r["Yield"])
    for crop, values in by_crop.items():
        row = quantiles[crop]
        n = len(values)
        assert row["n_rows"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = row[name]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= p * n + 0.01 * n
            assert at_or_below >= p * n - 0.01 * n
