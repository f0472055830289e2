"""Every figure of the insights report as a table of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.operators import rankings, summaries
from cropscope.operators.cleaning import all_present

#: The lists of the report: what computes each, and the labels it groups by.
LISTS = {
    "dataset_overview": (summaries.dataset_overview, []),
    "top_crops_by_production": (rankings.top_crops_by_production, ["Crop"]),
    "top_crops_by_yield": (rankings.top_crops_by_yield, ["Crop"]),
    "top_states_by_area": (rankings.top_states_by_area, ["State"]),
    "top_states_by_production": (rankings.top_states_by_production, ["State"]),
    "top_states_by_yield": (rankings.top_states_by_yield, ["State"]),
    "season_performance": (summaries.season_performance, ["Season"]),
    "endpoint_yield_change": (lambda rows: summaries.endpoint_yield_change(summaries.yearly_trend(rows)), []),
    "top_crops_by_area": (rankings.top_crops_by_area, ["Crop"]),
    "top_state_crop_pairs": (rankings.top_state_crop_pairs, ["State", "Crop"]),
    "overall_productivity": (summaries.overall_productivity, []),
    "underused_crops": (rankings.underused_crops, ["Crop"]),
}


def report_figures(rows: DataFrame) -> DataFrame:
    """One row per list, rank and measure, from clean, prepared or lightly cleaned rows.

    Rows without a label are left out only where a list groups by it.  ``rows`` is read once
    per list and should be stored.
    """
    figures = []
    for name, (compute, labels) in LISTS.items():
        # The crops on little land are compared with the mean of all rows, so that list drops unnamed crops itself.
        found = compute(rows if name == "underused_crops" else rows.where(all_present(labels)))
        measures = [c for c in found.columns if c not in ("rank", *labels)]
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]
        rank = F.col("rank") if "rank" in found.columns else F.lit(1)
        label = F.concat_ws(" - ", *labels) if labels else F.lit(None).cast("string")
        figures.append(found.select(F.lit(name).alias("list"), rank.alias("rank"), label.alias("label"), F.inline(F.array(*values))))
    return reduce(DataFrame.union, figures)
