"""Value rules on odd inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loadgate.functions.values import is_blank, is_unparseable, parse_date_text, parse_value


def typed(spark, values, t):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", parse_value(F.col("v"), t).alias("p"), is_blank(F.col("v")).alias("b"),
                     is_unparseable(F.col("v"), t).alias("u")).orderBy("i").collect()
    return [(r.p, r.b, r.u) for r in rows]


def test_int_and_bigint(spark):
    vals = [" 12 ", "+5", "-0", "2147483648", "12a", "1.5", "", "   ", None, "1,5"]
    got = typed(spark, vals, "int")
    assert [g[0] for g in got] == [12, 5, 0, None, None, None, None, None, None, None]
    assert [g[1] for g in got] == [False] * 6 + [True, True, True, False]
    assert [g[2] for g in got] == [False, False, False, True, True, True, False, False, False, True]
    assert typed(spark, ["2147483648", "9223372036854775808"], "bigint")[0][0] == 2147483648
    assert typed(spark, ["9223372036854775808"], "bigint")[0][2] is True


def test_decimal(spark):
    vals = ["1.005", "-12.3", "1,234.56", "1234,56", "12O.50", "12.345", "99999999999999999.99", " 7 ", ".5"]
    got = [g[0] for g in typed(spark, vals, "decimal(18,2)")]
    assert got == [Decimal("1.01"), Decimal("-12.30"), None, None, None, Decimal("12.35"), None, Decimal("7.00"), None]


def test_dates(spark):
    vals = ["2024-3-5", "2024-03-05", "2024-02-30", "05/03/2024", "20240305", "2024-02-29", "2023-02-29", " 2024-01-02 "]
    got = [g[0] for g in typed(spark, vals, "date")]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, dt.date(2024, 2, 29), None,
                   dt.date(2024, 1, 2)]
    df = spark.createDataFrame([(" 2024-01-02",)], "v string")
    assert df.select(parse_date_text(F.col("v"))).first()[0] is None


def test_strings_and_timestamps(spark):
    assert [g[0] for g in typed(spark, ["", " a ", None], "string")] == [None, " a ", None]
    got = [g[0] for g in typed(spark, ["2024-1-2 3:04:05", "2024-01-02", "2024-01-02 25:00:00"], "timestamp_ntz")]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2), None]
