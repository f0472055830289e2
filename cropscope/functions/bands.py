"""Yield bands: Low, Medium, High and Very High at edges 1, 3 and 10."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Band names, lowest first.
BANDS = ("Low", "Medium", "High", "Very High")
#: Default band edges in tonnes per hectare.
DEFAULT_EDGES = (1.0, 3.0, 10.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yield_band_left_closed(y: Column | str, edges: Sequence[float] = DEFAULT_EDGES) -> Column:
    """Bands ``[-inf, e1)``, ``[e1, e2)``, ``[e2, e3)``, ``[e3, inf)``; an edge goes up.

    Null yields fall through to the top band, as in the preparation job; clean
    rows never have a null yield.
    """
    y = _col(y)
    e1, e2, e3 = edges
    return (
        F.when(y < e1, BANDS[0])
        .when(y < e2, BANDS[1])
        .when(y < e3, BANDS[2])
        .otherwise(BANDS[3])
    )


def yield_band_right_closed(y: Column | str, edges: Sequence[float] = DEFAULT_EDGES) -> Column:
    """Bands ``(0, e1]``, ``(e1, e2]``, ``(e2, e3]``, above ``e3``; null otherwise."""
    y = _col(y)
    e1, e2, e3 = edges
    return (
        F.when((y > 0) & (y <= e1), BANDS[0])
        .when((y > e1) & (y <= e2), BANDS[1])
        .when((y > e2) & (y <= e3), BANDS[2])
        .when(y > e3, BANDS[3])
    )
