"""Findings that help to repair reports: rows worth recovering and labels with several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope.functions.labels import trim_spaces
from cropscope.functions.parsing import parse_decimal, parse_year
from cropscope.operators.cleaning import YIELD_LIMIT, all_present
from cropscope.operators.features import label_dictionary
from cropscope.schema import LABELS, MEASURES, OBSERVATION_FIELDS
from cropscope.session import reliable_checkpoint


def recover_missing_measures(reports: DataFrame, limit: float = YIELD_LIMIT) -> DataFrame:
    """Reports that cleaning loses for one missing measure, with that measure worked out.

    Area, production and yield determine each other, so a null or unreadable one follows
    from the other two; ``recovered`` names it.  The result must pass the plausibility
    rules of cleaning.  Copies count once, and are dropped after the filter, so only the
    few recoverable rows are shuffled.
    """
    area, production, yld = (parse_decimal(m) for m in MEASURES)
    filled = {
        "Area": F.coalesce(area, F.try_divide(production, yld)),
        "Production": F.coalesce(production, area * yld),
        "Yield": F.coalesce(yld, F.try_divide(production, area)),
    }
    recovered = F.when(area.isNull(), "Area").when(production.isNull(), "Production").when(yld.isNull(), "Yield")
    # With two measures missing, at least one of the filled ones is null and fails its comparison.
    plausible = (filled["Area"] > 0) & (filled["Production"] > 0) & (filled["Yield"] > 0) & (filled["Yield"] < limit)
    kept = reports.select(*OBSERVATION_FIELDS).where(all_present(LABELS) & recovered.isNotNull() & plausible)
    typed = {**{c: trim_spaces(c) for c in LABELS}, **filled, "Crop_Year": parse_year("Crop_Year")}
    return kept.dropDuplicates().select(*[typed[c].alias(c) for c in OBSERVATION_FIELDS], recovered.alias("recovered"))


def folded_label(label: Column | str) -> Column:
    """A label without the differences that spelling makes: case, '&' for 'and', white space of any kind."""
    worded = F.regexp_replace(F.lower(label), "&", " and ")
    return F.trim(F.regexp_replace(worded, r"(?U)\s+", " "))


def label_spelling_variants(clean: DataFrame) -> DataFrame:
    """Labels that share their folded form with another label of the column, and the commonest among them.

    Rows are counted per label first, so the comparison sees distinct labels only.
    """
    counts = label_dictionary(clean).select("column_name", "label", "n_rows", folded_label("label").alias("folded"))
    alike = Window.partitionBy("column_name", "folded")
    common = F.first("label").over(alike.orderBy(F.col("n_rows").desc(), F.col("label").asc()))
    found = counts.withColumns({"common_label": common, "spellings": F.count(F.lit(1)).over(alike)})
    return found.where(F.col("spellings") > 1).select("column_name", "label", "n_rows", "common_label")


def _without_one(text: Column) -> Column:
    """The text and all texts that lack one of its characters."""
    cut = F.transform(F.sequence(F.lit(0), F.char_length(text)), lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.char_length(text))))
    return F.when(F.char_length(text) > 0, F.array_append(F.slice(cut, F.lit(2), F.char_length(text)), text)).otherwise(F.array(text))


def misspelled_labels(clean: DataFrame) -> DataFrame:
    """Pairs of labels of a column that one or two inserted, deleted or replaced characters tell apart.

    Two such labels have a common rest once up to two characters are left out of each.  So
    every label is listed under all its rests, and only labels that meet there are compared.
    ``likely_label`` is the one with more clean rows, of equal ones the smaller.
    """
    counts = reliable_checkpoint(label_dictionary(clean).select("column_name", "label", "n_rows"))
    once = counts.select("column_name", "label", F.explode(_without_one(F.col("label"))).alias("rest")).distinct()
    rests = once.select("column_name", "label", F.explode(_without_one(F.col("rest"))).alias("rest")).distinct()
    left, right = rests.withColumnRenamed("label", "one"), rests.withColumnRenamed("label", "other")
    met = left.join(right, ["column_name", "rest"]).where("one < other").select("column_name", "one", "other").distinct()
    near = met.withColumn("distance", F.levenshtein("one", "other")).where(F.col("distance") <= 2)
    for side in ("one", "other"):
        rows = counts.withColumnsRenamed({"label": side, "n_rows": f"{side}_rows"})
        near = near.join(rows, ["column_name", side])
    first, second = (F.struct(F.col(side).alias("label"), F.col(f"{side}_rows").alias("n_rows")) for side in ("one", "other"))
    rarer = F.col("other_rows") > F.col("one_rows")
    pairs = near.select("column_name", "distance", F.when(rarer, first).otherwise(second).alias("rare"), F.when(rarer, second).otherwise(first).alias("likely"))
    return pairs.select(
        "column_name", "rare.label", "rare.n_rows", F.col("likely.label").alias("likely_label"), F.col("likely.n_rows").alias("likely_rows"), "distance"
    )
