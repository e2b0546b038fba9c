"""Workbooks: made-up .xlsx files read as cells, cells as sheet rows."""

import datetime as dt
import os
import zipfile
from decimal import Decimal

from loadgate.sources.excel import amount_cells, read_workbook_cells, sheet_table

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def sheet_xml(cells):
    body = []
    for ref, kind, value in cells:
        if kind == "inlineStr":
            body.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
        elif kind == "s":
            body.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
        else:
            body.append(f'<c r="{ref}"><v>{value}</v></c>')
    return f'<worksheet {NS}><sheetData><row>{"".join(body)}</row></sheetData></worksheet>'


def write_workbook(path, sheets, shared):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, (_, cells) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", sheet_xml(cells))


def test_workbooks_to_rows(spark, workdir):
    shared = ["NAV_DATE", "AMT", "FUND_CODE", "12,5"]
    write_workbook(f"{workdir}/nav/NAV_1.xlsx", [
        ("Equity", [("A1", "s", 0), ("B1", "s", 1), ("C1", "s", 2),
                    ("A2", "n", "45352.75"), ("B2", "s", 3), ("C2", "inlineStr", " fx01 "),
                    ("A3", "inlineStr", "05.03.2024"), ("C3", "inlineStr", "FX0002")]),
        ("Bonds", [("A1", "s", 2), ("B1", "s", 0), ("C1", "s", 1), ("B2", "inlineStr", "2024-03-05"),
                   ("C2", "n", "7.25"), ("B3", "n", "1e300")]),
        ("Empty", [("A1", "s", 0), ("B1", "s", 1), ("C1", "s", 2)]),
    ], shared)
    cells = read_workbook_cells(spark, f"{workdir}/nav/*.xlsx")
    assert cells.count() == 17
    rows = {(r.SHEET_NAME, r.row_no): (r.NAV_DATE, r.AMT, r.FUND_CODE) for r in sheet_table(cells).collect()}
    assert rows == {
        ("Equity", 2): (dt.datetime(2024, 3, 1), "12,5", " fx01 "),
        ("Equity", 3): (dt.datetime(2024, 3, 5), None, "FX0002"),
        ("Bonds", 2): (dt.datetime(2024, 3, 5), "7.25", None),
        ("Bonds", 3): (None, None, None),
    }
    amounts = {r.cell_ref: r.amount for r in amount_cells(cells).collect()}
    assert amounts == {"B2": Decimal("12.5000"), "C2": Decimal("7.2500")}
    one = sheet_table(cells, sheet_name="Equity", last_row=2, last_column="B").collect()
    assert [(r.row_no, r.AMT, r.FUND_CODE) for r in one] == [(2, "12,5", None)]


def test_phonetic_hints_and_unreadable_workbooks(spark, workdir):
    hinted = "\u6771\u4eac</t><rPh sb='0' eb='2'><t>TOKYO</t></rPh><t>"
    write_workbook(f"{workdir}/NAV_1.xlsx", [("S", [("A1", "s", 0)])], [hinted])
    with open(f"{workdir}/NAV_2.xlsx", "wb") as f:
        f.write(b"made up for the test: not a workbook")
    cells = {r.workbook_path.rsplit("/", 1)[1]: (r.cell_type, r.value) for r in read_workbook_cells(spark, f"{workdir}/*.xlsx").collect()}
    assert cells["NAV_1.xlsx"] == ("s", "\u6771\u4eac")
    assert cells["NAV_2.xlsx"][0] == "unreadable"
