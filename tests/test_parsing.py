import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cropscope.functions.parsing import NUMBER_PATTERN, parse_decimal, parse_year

PATTERN = re.compile(NUMBER_PATTERN)


def expected_number(text):
    """The number a text states under the documented pattern, or None."""
    if text is None:
        return None
    m = PATTERN.match(text)
    if not m:
        return None
    value = float(m.group(1))
    return value if abs(value) != float("inf") else None


ODD_TEXTS = [
    "", " ", "abc", "NaN", "nan", "Infinity", "-Infinity", "inf", "-", "n/a", "1,250.5", "12 ha",
    " 37.5 ", "4.2e3", "4.2E-3", "+1", "-1", "1.", ".5", ".", "1e", "e5", "+-1", "1.2.3", "1 2",
    "1d", "1f", "0x10", "0x1p3", "1e400", "-1e400", "007", "\t7\n", "2007.0", "20O1", "1999-00",
]


def test_odd_texts(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS] + [(None,)], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_decimal("t").alias("v")).collect()}
    for t in ODD_TEXTS + [None]:
        assert got[t] == expected_number(t), t


def test_years_truncate(spark):
    df = spark.createDataFrame([("2007.0",), ("2007.9",), ("20O1",), ("1999-00",), ("-3.5",), ("1e12",)], "t string")
    got = [r[0] for r in df.select(parse_year("t")).collect()]
    assert got == [2007, 2007, None, None, -3, None]


NUMBERISH = st.text(alphabet="0123456789+-.eE \tdfxNaI", max_size=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(NUMBERISH, st.text(max_size=6)), min_size=1, max_size=300))
def test_parse_matches_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [expected_number(t) for t in texts]
