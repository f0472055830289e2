"""Label tidying.

Labels are compared exactly everywhere: case, inner spacing and non-ASCII
letters are kept.  Cleaning only strips the ASCII space (U+0020) from both
ends, which is what ``trim`` does in Spark SQL; tabs and no-break spaces stay.
:func:`trim_whitespace` is the broader variant for callers who want every
kind of surrounding whitespace removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def trim_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing whitespace, including tabs and U+00A0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^[\s\u00A0]+|[\s\u00A0]+$", "")
