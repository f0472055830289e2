"""The insights report: rankings, comparisons and totals of the reports as lines of text.

The rows are aggregated once, to one row per combination of labels and year.  A second,
small aggregation rolls those up to facts about every crop, state, season, year and pair,
and all lines are written from the facts in one pass.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope.session import reliable_checkpoint

#: What each section answers.
SECTIONS = {
    1: "What the reports cover",
    2: "Leading crops",
    3: "Leading states",
    4: "Seasons compared",
    5: "Then and now",
    6: "Where the land goes",
    7: "Crops at their best place",
    8: "A typical report",
    9: "High yield on little land",
}
#: Label columns of each kind of fact.
SCOPES = {
    "crop": ["Crop"], "state": ["State"], "season": ["Season"], "year": ["Crop_Year"], "pair": ["State", "Crop"],
    "district": ["District"], "all": [],
}


def amount(value: Column) -> Column:
    """``1,234,567.89``: thousands separators, two decimals (ties to even)."""
    return F.format_number(value, 2)


def count_text(value: Column) -> Column:
    """``1,234``: a whole number with thousands separators."""
    return F.format_number(value.cast("bigint"), 0)


def signed_percent(value: Column) -> Column:
    """``+12.34 %`` or ``-5.00 %``."""
    return F.concat(F.when(value >= 0, "+").otherwise(""), amount(value), F.lit(" %"))


def report_facts(rows: DataFrame) -> DataFrame:
    """One row per fact: its scope, labels, number of reports, yield, production and area."""
    measures = {
        "n": F.count(F.lit(1)), "yields": F.sum("Yield"), "squares": F.sum(F.col("Yield") * F.col("Yield")),
        "low": F.min("Yield"), "high": F.max("Yield"), "production": F.sum("Production"), "area": F.sum("Area"),
    }
    labels = ["State", "District", "Crop", "Season", "Crop_Year"]
    cells = rows.groupBy(*labels).agg(*[value.alias(name) for name, value in measures.items()])
    rolled = cells.groupingSets([[F.col(c) for c in keys] for keys in SCOPES.values()], *labels).agg(
        *[{"low": F.min, "high": F.max}.get(name, F.sum)(name).alias(name) for name in measures],
        F.grouping_id().alias("_set"),
    )
    scope = F.coalesce(
        *[
            F.when(F.col("_set") == sum(1 << (len(labels) - 1 - k) for k, c in enumerate(labels) if c not in keys), name)
            for name, keys in SCOPES.items()
        ]
    )
    return rolled.withColumns({"scope": scope, "yield": F.col("yields") / F.col("n")}).drop("_set")


class Ranking(NamedTuple):
    """The first ``size`` facts of a scope by a measure, largest first unless ``upwards``."""

    section: int
    heading: str
    scope: str
    measure: str
    size: int
    upwards: bool = False


RANKINGS = [
    Ranking(2, "By harvest, tonnes", "crop", "production", 10),
    Ranking(2, "By mean yield, tonnes per hectare", "crop", "yield", 10),
    Ranking(3, "By sown area, hectares", "state", "area", 10),
    Ranking(3, "By harvest, tonnes", "state", "production", 10),
    Ranking(3, "By mean yield, tonnes per hectare", "state", "yield", 10),
    Ranking(4, "Mean yield in tonnes per hectare, harvest in tonnes, area in hectares, reports", "season", "yield", 1000),
    Ranking(6, "Crops by sown area, hectares", "crop", "area", 10),
    Ranking(7, "Mean yield of a crop in a state, tonnes per hectare", "pair", "yield", 15),
    Ranking(9, "Crops above the mean yield by sown area, hectares, least first", "crop", "area", 5, upwards=True),
]


def _ranked_lines(facts: DataFrame) -> DataFrame:
    """(section, block, item, line) of all rankings: one sort for all of them."""
    name = F.concat_ws(", ", "Crop", "State", "Season")
    everything = F.concat_ws(" | ", *[amount(F.col(c)) for c in ("yield", "production", "area")], count_text(F.col("n")))
    entries = []
    for block, ranking in enumerate(RANKINGS, 1):
        value = F.col(ranking.measure)
        fits = F.col("scope") == ranking.scope
        if ranking.section == 9:
            fits &= F.col("yield") > F.col("mean_yield")
        text = everything if ranking.section == 4 else amount(value)
        entries.append(
            F.struct(
                F.lit(ranking.section).alias("section"), F.lit(block).alias("block"), F.lit(ranking.size).alias("size"),
                F.when(fits, value if ranking.upwards else -value).alias("order"), name.alias("name"), text.alias("text"),
            )
        )
    mean = F.max(F.when(F.col("scope") == "all", F.col("yield"))).over(Window.partitionBy())
    found = facts.withColumn("mean_yield", mean).select(F.inline(F.array(*entries))).where(F.col("order").isNotNull())
    place = F.row_number().over(Window.partitionBy("block").orderBy("order", "name"))
    line = F.format_string("%3d  %s: %s", "item", "name", "text")
    return found.withColumn("item", place).where("item <= size").select("section", "block", "item", line.alias("line"))


def _total_lines(facts: DataFrame) -> DataFrame:
    """(section, block, item, line) of the sections that state single numbers."""
    whole = lambda column: F.max(F.when(F.col("scope") == "all", F.col(column)))
    in_year = (F.col("scope") == "year") & F.col("Crop_Year").isNotNull()
    year = F.when(in_year, F.col("Crop_Year"))
    totals = facts.agg(
        *[whole(c).alias(c) for c in ("n", "yield", "squares", "low", "high", "production", "area")],
        *[F.count_if(F.col("scope") == scope).alias(f"{scope}s") for scope in ("crop", "state", "season", "district")],
        F.min(year).alias("first"), F.max(year).alias("last"),
        *[pick(c, year).alias(f"{end}_{c}") for end, pick in (("first", F.min_by), ("last", F.max_by)) for c in ("yield", "production")],
    ).where("n > 0")
    # Equal yields may leave a rounding error below 0; a single one has no deviation.
    spread = F.greatest(F.col("squares") - F.col("n") * F.pow("yield", 2), F.lit(0.0))
    deviation = F.sqrt(F.try_divide(spread, F.col("n") - 1))
    change = (F.try_divide("last_yield", "first_yield") - 1) * 100
    texts = {
        1: [
            F.when(F.col("first").isNull(), F.format_string("%s reports without a year", count_text(F.col("n")))).otherwise(
                F.format_string("%s reports from %s to %s", count_text(F.col("n")), "first", "last")
            ),
            F.format_string("%d crops, %d seasons, %d states, %d districts", "crops", "seasons", "states", "districts"),
        ],
        5: [
            *[
                F.format_string("%s: %s tonnes per hectare, %s tonnes in all", end, amount(F.col(f"{end}_yield")), amount(F.col(f"{end}_production")))
                for end in ("first", "last")
            ],
            F.concat(F.lit("Change of the mean yield: "), signed_percent(change)),
        ],
        8: [
            F.format_string("Yield: %s tonnes per hectare on average, deviation %s", amount(F.col("yield")), F.coalesce(amount(deviation), F.lit("-"))),
            F.format_string("Yields range from %s to %s", amount(F.col("low")), amount(F.col("high"))),
            F.format_string("%s tonnes from %s hectares", amount(F.col("production") / F.col("n")), amount(F.col("area") / F.col("n"))),
        ],
    }
    lines = [
        F.struct(F.lit(section).alias("section"), F.lit(0).alias("block"), F.lit(k).alias("item"), line.alias("line"))
        for section, own in texts.items()
        for k, line in enumerate(own, 1)
    ]
    dated = (F.col("section") != 5) | F.col("first").isNotNull()
    return totals.select("first", F.inline(F.array(*lines))).where(dated).drop("first")


def insights_report(rows: DataFrame) -> DataFrame:
    """Report lines ``(line_no, section, line)`` in reading order, from clean or prepared rows.

    Without rows the report has headings only.
    """
    facts = reliable_checkpoint(report_facts(rows))
    headings = [(section, -1, 0, f"{section}. {title}") for section, title in SECTIONS.items()]
    headings += [(ranking.section, block, 0, f"  {ranking.heading}") for block, ranking in enumerate(RANKINGS, 1)]
    lines = (
        rows.sparkSession.createDataFrame(headings, "section int, block int, item int, line string")
        .union(_total_lines(facts))
        .union(_ranked_lines(facts))
    )
    number = F.row_number().over(Window.orderBy("section", "block", "item"))
    return lines.select(number.alias("line_no"), "section", "line")
