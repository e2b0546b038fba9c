"""The value rules against a plain-Python reading of them, on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadgate.functions.values import parse_value


def brute(text, spark_type):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "":
        return None
    if spark_type in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v, bits = int(t), (32 if spark_type == "int" else 64)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None
    if spark_type == "decimal(6,2)":
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
            return None
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return v if abs(v) < Decimal(10) ** 4 else None
    if spark_type == "date":
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
        if not m:
            return None
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return None
    raise ValueError(spark_type)


numbers = st.one_of(
    st.integers(min_value=-(2 ** 65), max_value=2 ** 65).map(str),
    st.decimals(min_value=-20000, max_value=20000, places=3, allow_nan=False).map(str),
    st.text(alphabet="0123456789+-., ae", max_size=8),
).map(lambda s: s if len(s) < 3 else " " + s)
dates = st.one_of(
    st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]}-{t[1]}-{t[2]:02d}"),
    st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


def check(spark, values, spark_type):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.p for r in df.select("i", parse_value(F.col("v"), spark_type).alias("p")).collect()}
    for i, v in enumerate(values):
        assert got[i] == brute(v, spark_type), (v, spark_type, got[i])


@settings(max_examples=12, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=60))
def test_numbers(spark, values):
    for t in ("int", "bigint", "decimal(6,2)"):
        check(spark, values, t)


@settings(max_examples=12, deadline=None)
@given(st.lists(dates, min_size=1, max_size=60))
def test_dates(spark, values):
    check(spark, values, "date")
