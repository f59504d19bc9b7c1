"""Column rules checked against plain-Python definitions on generated values."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from subscope.functions import columns as C

SETTINGS = settings(max_examples=4, deadline=None)


def rounded(a: int, b: int, places: int, factor: int):
    if b == 0:
        return None
    q = Decimal(a * factor) / Decimal(b)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=300))
def test_rounded_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", C.pct("a", "b").alias("p"),
                    C.rounded_ratio("a", "b", places=3).alias("m")).collect()
    for r in got:
        assert r.p == rounded(r.a, r.b, 2, 100), (r.a, r.b, r.p)
        assert r.m == rounded(r.a, r.b, 3, 1), (r.a, r.b, r.m)


def completed(a: dt.date, b: dt.date) -> int:
    if b >= a:
        return b.year - a.year - ((b.month, b.day) < (a.month, a.day))
    return -(a.year - b.year - ((a.month, a.day) < (b.month, b.day)))


dates = st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2031, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=300))
def test_completed_years_and_add_years(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    for r in df.select("a", "b", C.completed_years("a", "b").alias("y"),
                       C.add_years("a", F.lit(3)).alias("plus")).collect():
        assert r.y == completed(r.a, r.b)
        try:
            want = r.a.replace(year=r.a.year + 3)
        except ValueError:  # 29 February in a non-leap year
            want = dt.date(r.a.year + 3, 2, 28)
        assert r.plus == want


MDY = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")


def parse_mdy(text):
    if text is None or not MDY.match(text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(), st.just(""),
    st.builds(lambda m, d, y, pad: (f"{m:02d}/{d:02d}/{y}" if pad else f"{m}/{d}/{y}"),
              st.integers(0, 13), st.integers(0, 32), st.integers(1000, 9999), st.booleans()),
    st.text(alphabet="0123456789/.- ", max_size=12))


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=300))
def test_month_day_year_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", C.mdy_date("s").alias("d"), C.mdy_date_failed("s").alias("bad")).collect():
        want = parse_mdy(r.s)
        assert r.d == want, r.s
        assert r.bad == (r.s not in (None, "") and want is None), r.s


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab £,.0123456789", max_size=10)), min_size=1, max_size=200))
def test_text_after_marker(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", C.text_after("s", " ").alias("a"), C.text_after("s", "£").alias("b")).collect():
        if r.s is None:
            assert r.a is None and r.b is None
            continue
        assert r.a == (r.s.partition(" ")[2] if " " in r.s else r.s)
        assert r.b == (r.s.partition("£")[2] if "£" in r.s else r.s)
