"""Repair loads, options of loads, feeds of several patterns, balances, histories and profiles.

All files are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import write_file

from loadgate.operators.analytics import trial_balance
from loadgate.operators.contracts import load_contracts
from loadgate.operators.history import versions
from loadgate.plans.option_trial import try_options
from loadgate.plans.repair import repair_load
from loadgate.sources.landing import FeedSpec

MANIFEST = "batch_name string, job_name string, source_directory string, file_name string, file_type string, flag int, delimiter string"


@pytest.fixture(scope="module")
def contracts(spark):
    return spark.createDataFrame([("F", 0, "Acct", "Varchar(9)"), ("F", 1, "Amt", "Decimal(9,2)"), ("F", 2, "Day", "Date")],
                                 "contract_name string, position int, column_name string, data_type string")


def test_repair_publishes_what_can_be_read(spark, workdir, contracts):
    write_file(f"{workdir}/in/a/F_1.csv", ["﻿ AMT |acct|Extra", "1,234.56|x|e|2024-1-2", "1234,5|y|e|05/03/2024", "", "n/a|z|e|20240305", "1|2"], "\r\n")
    write_file(f"{workdir}/in/a/F_2.csv", ["Acct|Amt|Day|Amt", "x||2024-02-30|9", "x|1,23.4||", "x| 7 ||8"])
    write_file(f"{workdir}/in/a/F_2_R1.csv", ["Acct|Amt|Day|Amt", "x||2024-02-30|9", "x|1,23.4||", "x| 7 ||8"])
    write_file(f"{workdir}/in/a/F_3.csv", [])
    feed = FeedSpec("B", "JOB", "/a", "F", "csv", "|")
    for _ in range(2):
        done = repair_load(spark, feed, load_contracts(contracts)["F"], f"{workdir}/in", f"{workdir}/out", f"{workdir}/held")
        assert sorted(map(tuple, done.published.collect())) == [
            ("/a/F_1.csv", 2, "x", Decimal("1234.56"), dt.date(2024, 1, 2)), ("/a/F_1.csv", 3, "y", Decimal("1234.50"), dt.date(2024, 3, 5)),
            ("/a/F_2.csv", 4, "x", Decimal("7.00"), None)]
        assert sorted(map(tuple, done.quarantined.collect())) == [
            ("/a/F_1.csv", 5, "n/a|z|e|20240305", "Amt unparseable"), ("/a/F_1.csv", 6, "1|2", "field count 2, expected 4"),
            ("/a/F_2.csv", 2, "x||2024-02-30|9", "Day unparseable"), ("/a/F_2.csv", 3, "x|1,23.4||", "Amt unparseable")]


def test_balance_carries_on(spark):
    rows = [("a", "2024-01-05", "1.50"), ("a", "2024-03-01", "-2.00"), ("a", "2024-03-09", None), ("a", None, "4.00"), (None, "2024-01-01", "3.00")]
    ledger = spark.createDataFrame(rows, "COA string, d string, a string").selectExpr("COA", "cast(d as date) POSTING_DATE", "cast(a as decimal(18,2)) AMT_RPT")
    found = [tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in trial_balance(ledger).collect()]
    assert sorted(found, key=str) == sorted([
        ("a", "2024-01", 1, "0.00", "1.50", "1.50"), ("a", "2024-03", 2, "1.50", "-2.00", "-0.50"), ("a", None, 1, "-0.50", "4.00", "3.50"),
        (None, "2024-01", 1, "0.00", "3.00", "3.00")], key=str)


def test_history_is_the_same_in_any_order(spark):
    rows = [("k", 1, 1, "x", "p"), ("k", 1, 2, "y", None), ("k", 3, 1, "y", None), ("k", 5, 1, "y", "q"), ("k", 6, 1, "y", None), ("m", 2, 1, None, None), (None, 1, 1, "z", "z"), ("k", None, 1, "z", "z")]
    expected = {("k", 1, 4, "y", None), ("k", 5, 5, "y", "q"), ("k", 6, None, "y", None), ("m", 2, None, None, None)}
    for order in (rows, rows[::-1], rows[3:] + rows[:3] + rows[:2]):
        table = spark.createDataFrame(order, "id string, n int, line int, a string, b string").selectExpr("*", "date_add(date'2024-01-01', n - 1) day")
        found = versions(table, "id", "day", ["line"], ["a", "b"]).collect()
        assert {(row.id, row.valid_from.day, row.valid_to and row.valid_to.day, row.a, row.b) for row in found} == expected and len(found) == 4
