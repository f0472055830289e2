"""Derived columns, row identifiers and label encodings.

Label encodings are built as a dictionary table ``(column_name, label,
count, code)`` from one aggregation over all four label columns at once, then
joined back.  Codes follow Spark's binary string order, which
is code-point order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope.functions import bands
from cropscope.functions.bands import DEFAULT_EDGES, yield_band_left_closed
from cropscope.functions.calendar import DEFAULT_CALENDAR, with_month
from cropscope.schema import LABELS, OBSERVATION_FIELDS
from cropscope.session import reliable_checkpoint

#: Dictionary orderings: by frequency (commonest first) or alphabetical.
FREQUENCY = "frequency"
ALPHABETICAL = "alphabetical"
#: Dictionaries of up to so many labels are sent to every task.
BROADCAST_LABELS = 500_000


def season_month(df: DataFrame, calendar: Mapping[str, int] | DataFrame = DEFAULT_CALENDAR) -> DataFrame:
    """Adds ``Month``: the calendar month of ``Season`` matched exactly, else null."""
    return with_month(df, calendar)


def yield_band(df: DataFrame, edges: Sequence[float] = DEFAULT_EDGES) -> DataFrame:
    """Adds ``Productivity_Category`` with left-closed bands (an edge goes up)."""
    return df.withColumn("Productivity_Category", yield_band_left_closed("Yield", edges))


def yield_band_right_closed(df: DataFrame, edges: Sequence[float] = DEFAULT_EDGES) -> DataFrame:
    """Adds ``Productivity_Category`` with right-closed bands (an edge goes down)."""
    return df.withColumn("Productivity_Category", bands.yield_band_right_closed("Yield", edges))


def decade_of(year: Column | str) -> Column:
    """The year rounded down to a multiple of ten."""
    y = F.col(year) if isinstance(year, str) else year
    return (F.floor(y / 10) * 10).cast("int")


def decade(df: DataFrame) -> DataFrame:
    """Adds ``Decade`` from ``Crop_Year``; a null year gives null."""
    return df.withColumn("Decade", decade_of("Crop_Year"))


def unique_id(df: DataFrame) -> DataFrame:
    """Adds a unique 64-bit ``ID`` without any shuffle or extra pass.

    IDs encode the partition and the position within it, so they are unique
    but neither consecutive nor stable across runs.
    """
    return df.select(F.monotonically_increasing_id().alias("ID"), *df.columns)


def dense_id(df: DataFrame, order_by: Sequence[str] | None = None) -> DataFrame:
    """Adds ``ID`` = 0-based position in ``order_by`` (ascending, nulls first).

    A global ``row_number`` would pull every row into one task.  Instead rows
    are range-partitioned and sorted, each row takes its position within its
    partition, and a per-partition offset (one small row per partition) is
    added.  The sorted rows are checkpointed first because range bounds are
    sampled and must not change between counting and numbering.
    """
    cols = list(order_by) if order_by is not None else list(df.columns)
    order = [F.col(c).asc_nulls_first() for c in cols]
    sorted_rows = df.orderBy(*order).select(
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"), *df.columns
    )
    sorted_rows = reliable_checkpoint(sorted_rows)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    local = F.col("_mono") - (F.col("_part").cast("bigint") * F.lit(1 << 33))
    return numbered.select((F.col("_offset") + local).cast("bigint").alias("ID"), *df.columns)


def label_dictionary(df: DataFrame, columns: Sequence[str] = LABELS, ordering: str = FREQUENCY) -> DataFrame:
    """The dictionary ``(column_name, label, n_rows, code)`` of each label column.

    All columns are counted in one aggregation (labels are stacked, then
    counted with map-side combining).  ``frequency`` codes rank labels by
    their row count descending, ties by label; ``alphabetical`` codes follow
    code-point order.  The window runs per column over distinct labels only.
    """
    stacked_args: list[Column] = [F.lit(len(columns))]
    for c in columns:
        stacked_args += [F.lit(c), F.col(c).cast("string")]
    counts = (
        df.select(F.stack(*stacked_args).alias("column_name", "label"))
        .where(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    if ordering == FREQUENCY:
        order = [F.col("n_rows").desc(), F.col("label").asc()]
    elif ordering == ALPHABETICAL:
        order = [F.col("label").asc()]
    else:
        raise ValueError(f"unknown ordering {ordering!r}")
    w = Window.partitionBy("column_name").orderBy(*order)
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str] = LABELS,
    suffix: str = "_Index",
) -> DataFrame:
    """Adds ``<col><suffix>`` (double) for each column by joining the dictionary.

    A label missing from the dictionary gets null.  The dictionary is stored first, so it
    is counted once for all columns.  Up to ``BROADCAST_LABELS`` labels it goes to every
    task and the rows stay where they are; a larger one is joined by shuffling both sides.
    """
    lookup = reliable_checkpoint(dictionary.select("column_name", "label", "code"))
    small = lookup.count() <= BROADCAST_LABELS
    out = df
    for c in columns:
        code_col = f"{c}{suffix}"
        part = lookup.where(F.col("column_name") == F.lit(c)).select(
            F.col("label").alias(f"__label_{c}"), F.col("code").cast("double").alias(code_col)
        )
        part = F.broadcast(part) if small else part
        out = out.join(part, out[c].eqNullSafe(part[f"__label_{c}"]), "left").drop(f"__label_{c}")
    return out.select(*df.columns, *[f"{c}{suffix}" for c in columns])


def encode_by_frequency(df: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Adds ``<col>_Index``: 0 for the commonest label, ties alphabetical."""
    return apply_dictionary(df, label_dictionary(df, columns, FREQUENCY), columns)


def encode_alphabetically(df: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Adds ``<col>_Index``: the label's position in code-point order."""
    return apply_dictionary(df, label_dictionary(df, columns, ALPHABETICAL), columns)


def ensure_encoded(df: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Adds alphabetical codes only for label columns whose ``_Index`` column is absent."""
    missing = [c for c in columns if f"{c}_Index" not in df.columns]
    if not missing:
        return df
    encoded = apply_dictionary(df, label_dictionary(df, missing, ALPHABETICAL), missing)
    ordered = [c for c in df.columns] + [f"{c}_Index" for c in missing]
    canonical = [c for c in OBSERVATION_FIELDS if c in ordered]
    rest = [c for c in ordered if c not in canonical]
    index_cols = [f"{c}_Index" for c in LABELS if f"{c}_Index" in rest]
    others = [c for c in rest if c not in index_cols]
    return encoded.select(*canonical, *others, *index_cols)


def category_dictionary(df: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Both dictionaries of each label column as ``(ordering, column_name, label, code)``."""
    freq = label_dictionary(df, columns, FREQUENCY).select(
        F.lit(FREQUENCY).alias("ordering"), "column_name", "label", "code"
    )
    alpha = label_dictionary(df, columns, ALPHABETICAL).select(
        F.lit(ALPHABETICAL).alias("ordering"), "column_name", "label", "code"
    )
    return freq.unionByName(alpha)


def prepare(
    clean: DataFrame,
    calendar: Mapping[str, int] | DataFrame = DEFAULT_CALENDAR,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Clean rows to the 16-column prepared table.

    Adds Month, Productivity_Category (left-closed bands), Decade, a unique
    ID and the four frequency codes.  ``dictionary`` may be passed when the
    caller already built it from the same rows.
    """
    derived = with_month(clean.select(*OBSERVATION_FIELDS), calendar).select(
        *OBSERVATION_FIELDS,
        "Month",
        yield_band_left_closed("Yield").alias("Productivity_Category"),
        decade_of("Crop_Year").alias("Decade"),
        F.monotonically_increasing_id().alias("ID"),
    )
    if dictionary is None:
        dictionary = label_dictionary(clean, LABELS, FREQUENCY)
    return apply_dictionary(derived, dictionary, LABELS)
