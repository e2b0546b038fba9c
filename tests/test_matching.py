"""Clearing, reconciliation, column matches and fund values against plain versions.

All rows are made up for the test.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from loadgate.operators import clearing
from loadgate.operators.column_matches import matching_columns
from loadgate.operators.reconcile import differences, latest_states
from loadgate.plans.fund_values import publish_fund_values
from loadgate.sources.excel import CELL_SCHEMA


def test_postings_clear_in_order(spark, monkeypatch):
    monkeypatch.setattr(clearing, "BLOCK_LINES", 4)
    pick, rows = random.Random(7), []
    for line in range(400):
        day = pick.choice([None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1)])
        rows.append((pick.choice(["/a", "/b", "/é"]), line, pick.choice([None, "x", "x", "x", "X"]), day, pick.choice([None, "0.00", "1.50", "-1.50", "-1.50", "2.00", "-2.00"])))
    ledger = spark.createDataFrame(rows, "file_path string, line_no bigint, COA string, POSTING_DATE date, a string").withColumn("AMT_RPT", F.col("a").cast("decimal(18,2)"))
    partners, sides = {}, defaultdict(lambda: ([], []))
    for path, line, account, day, amount in sorted(rows, key=lambda r: (r[3] or dt.date.max, r[0].encode(), r[1])):
        if amount and Decimal(amount):
            partners[path, line] = (None, None)
            if account:
                sides[account, amount.strip("-")][amount[0] == "-"].append((path, line))
    for plus, minus in sides.values():
        for one, other in zip(plus, minus):
            partners[one], partners[other] = other, one
    found = clearing.clear_postings(ledger).collect()
    assert {(r.file_path, r.line_no): (r.cleared_by_path, r.cleared_by_line) for r in found} == partners and len(found) == len(partners)
    assert all(r.open_days == (None if r.cleared_by_path or not r.POSTING_DATE else (dt.date(2024, 2, 1) - r.POSTING_DATE).days) for r in found)
    assert any(r.cleared_by_path for r in found) and any(r.open_days for r in found)
    assert clearing.clear_postings(ledger.limit(0)).count() == 0


def test_sides_differ_in_their_last_word(spark):
    schema, compared = "`Customer Id` string, day date, line int, Name string, Born date", ["Name", "Born"]
    d = [dt.date(2024, 1, n) for n in range(1, 5)]
    master = spark.createDataFrame([("a", d[0], 9, "Old", d[0]), ("a", d[1], 1, "Mid", d[0]), ("a", d[1], 2, " Ann ", d[0]), ("b", d[0], 1, "", None), ("c", d[2], 1, "C", None),
                                    (None, d[0], 1, "N", None), ("z", None, 1, "Z", None)], schema)
    web = spark.createDataFrame([("a", d[3], 1, "ANN", d[1]), ("b", d[0], 1, None, None), ("A", d[0], 1, "x", None)], schema)
    one, other = (latest_states(rows, "Customer Id", "day", ["line"], compared) for rows in (master, web))
    found = {tuple(row) for row in differences(one, other, "Customer Id", compared, ("master", "web")).collect()}
    assert found == {("a", "Born", "2024-01-01", "2024-01-02", d[1], d[3]), ("c", "Customer Id", "c", None, d[2], None), ("A", "Customer Id", None, "A", None, d[0])}
    swapped = {tuple(row) for row in differences(other, one, "Customer Id", compared, ("web", "master")).collect()}
    assert swapped == {(key, column, b, a, day_b, day_a) for key, column, a, b, day_a, day_b in found}


def test_columns_match_by_value(spark):
    one = spark.createDataFrame([(1, "1", "x"), (1, "x ", "x"), (2, None, "y")], "n int, t string, u string")
    other = spark.createDataFrame([(1.0, "x"), (1.0, "x"), (2.005, "X"), (None, None)], "n double, t string").withColumn("d", F.col("n").cast("decimal(9,2)"))
    found = {tuple(row) for row in matching_columns({"A": one, "B": other}).collect()}
    expected = {("A", 0, "n", "B", 0, "n", 2, 1, 2, 4), ("A", 0, "n", "B", 2, "d", 2, 1, 2, 4), ("A", 2, "u", "B", 1, "t", 2, 1, 2, 4)}
    assert found == expected | {("B", 0, "n", "A", 0, "n", 2, 1, 2, 4), ("B", 2, "d", "A", 0, "n", 2, 1, 2, 4), ("B", 1, "t", "A", 2, "u", 2, 1, 2, 4)}


def test_last_entry_of_a_fund_and_date_holds(spark, workdir):
    sheets = {("/1.xlsx", "S", 0): [("2024-01-01", "1,5", "f1"), ("2024-01-02", "2", " F1 "), ("2024-01-02", "2.0", "F1"), ("soon", "3", "F1"), ("2024-01-02", "1,2,3", "F1")],
              ("/1.xlsx", "R", 1): [("2024-01-02", "7", "F1"), ("2024-01-02", "7", " ")], ("/0.xlsx", "S", 5): [("2024-01-02", "9", "F1"), ("45293.5", "4", "F2")]}
    cells = []
    for (path, sheet, index), rows in sheets.items():
        for number, row in enumerate([("NAV_DATE", "AMT", "FUND_CODE"), *rows], start=1):
            cells += [(path, sheet, index, f"{column}{number}", "n" if value == "45293.5" else "s", value) for column, value in zip("ABC", row)]
    columns = "workbook_path string, sheet_name string, sheet_index int, cell_ref string, cell_type string, value string"
    assert columns == CELL_SCHEMA
    for order in (cells, cells[::-1]):
        done = publish_fund_values(spark, spark.createDataFrame(order, columns), f"{workdir}/out", f"{workdir}/held")
        assert sorted(map(tuple, done.series.collect())) == [
            ("F1", dt.date(2024, 1, 1), Decimal("1.5"), "/1.xlsx", 1, 0, None), ("F1", dt.date(2024, 1, 2), Decimal("7"), "/1.xlsx", 4, 3, Decimal("5.5")),
            ("F2", dt.date(2024, 1, 2), Decimal("4"), "/0.xlsx", 1, 0, None)]
        assert sorted((r.SHEET_NAME, r.row_no, r.stored_date, r.error_details) for r in done.quarantined.collect()) == [
            ("R", 3, "2024-01-02", "fund_code missing"), ("S", 5, "soon", "nav_date unparseable"), ("S", 6, "2024-01-02", "amount unparseable")]
