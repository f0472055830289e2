"""Strict parsing of numeric text.

Report measures arrive as free text.  A value counts as a number only when the
whole text, apart from surrounding whitespace, is an optional sign, digits with
an optional decimal point, and an optional exponent (:data:`NUMBER_PATTERN`).
Everything else -- NaN, Infinity, thousands separators, units, dashes, the
empty string -- becomes null.  Under ANSI mode nothing here can raise.

Spark's own cast is more lenient only through letters (``NaN``, ``Infinity``,
a ``d`` or ``f`` suffix, hexadecimal ``0x1p3``).  So instead of running the
pattern on every value, :func:`parse_decimal` rejects any text holding a
character outside digits, ``+ - . e E`` and whitespace -- a per-character map,
several times cheaper than a regular expression -- and lets ``try_cast``
reject the remaining malformed texts (``1e``, ``+-1``, ``1.2.3``, ``1 2``).
The two rules agree on every text; the tests check this against the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole-text pattern of a readable number; group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

#: Characters a readable number may contain, surrounding whitespace included.
NUMBER_CHARACTERS = "0123456789+-.eE \t\n\r\f\x0b"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_unchecked(text: Column | str) -> Column:
    """Like :func:`parse_decimal` but an overflowing exponent gives an infinity.

    For predicates that bound the value anyway (``0 < v < limit``), this
    avoids repeating the parse inside the finiteness check.
    """
    c = _as_column(text)
    return F.when(F.translate(c, NUMBER_CHARACTERS, "") == F.lit(""), c.try_cast("double"))


def parse_decimal(text: Column | str) -> Column:
    """The double a text states, or null when the text is not a plain number.

    Exponents that overflow a double (``1e400``) are not a finite number and
    also give null.
    """
    value = parse_decimal_unchecked(text)
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_year(text: Column | str) -> Column:
    """A year read like :func:`parse_decimal`, then truncated to its integer part.

    ``'2007.0'`` gives 2007; junk such as ``'20O1'`` or ``'1999-00'`` gives null.
    """
    value = parse_decimal(text)
    return F.when((value >= _INT_MIN) & (value < _INT_MAX + 1), value.cast("int"))


def is_unreadable_number(text: Column | str) -> Column:
    """True for non-null text that :func:`parse_decimal` cannot read."""
    c = _as_column(text)
    return c.isNotNull() & parse_decimal(c).isNull()
