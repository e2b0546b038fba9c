"""Workbooks: ``.xlsx`` files as cells, and cells as sheet tables.

``read_workbook_cells`` reads many workbooks in parallel: the binary-file
source hands each task whole workbooks and ``mapInArrow`` unzips them
with the standard library, emitting one row per stored cell
(``workbook_path, sheet_name, sheet_index, cell_ref, cell_type, value``).
Shared strings, inline strings and numbers are resolved; sparse cells are
simply absent. A workbook is the unit of parallelism.

``sheet_table`` turns cells into rows of named columns with Spark alone:
row 1 of a sheet names the columns, each data cell is joined to the
header cell of its column letter, and cells are pivoted per row with a
conditional aggregation over at most a few cells per group.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.functions.text import money_amount
from loadgate.session import join_small, scratch_path
from loadgate.sources.landing import logical_path

CELL_SCHEMA = ("workbook_path string, sheet_name string, sheet_index int, cell_ref string, "
               "cell_type string, value string")
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Workbooks handed to the Python worker per Arrow batch.
WORKBOOKS_PER_BATCH = 8
# Excel's day zero for serial dates (the 1900 system, as stored by writers),
# and the serial days of the years 1 to 9999.
SERIAL_DAY_ZERO = "1899-12-30"
SERIAL_DAYS = (-693_593, 2_958_465)
# ``cell_type`` of the one row that stands for a workbook that can't be read.
UNREADABLE = "unreadable"


def _text_of(elem) -> str:
    """The text of a string item and its runs, without phonetic hints."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in elem.findall(path, _NS))


def workbook_cells(path: str, content: bytes):
    """Yield cell tuples of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            root = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            for rel in root.findall("rel:Relationship", _NS):
                target = rel.get("Target")
                target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                rels[rel.get("Id")] = target
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        for index, sheet in enumerate(book.findall("m:sheets/m:sheet", _NS)):
            target = rels.get(sheet.get(f"{{{_NS['r']}}}id"))
            if target is None or target not in names:
                continue
            for _, cell in ElementTree.iterparse(zf.open(target)):
                if cell.tag != f"{{{_NS['m']}}}c":
                    continue
                kind = cell.get("t", "n")
                if kind == "inlineStr":
                    inline = cell.find("m:is", _NS)
                    value = _text_of(inline) if inline is not None else None
                else:
                    v = cell.find("m:v", _NS)
                    value = v.text if v is not None else None
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                if value is not None:
                    yield (path, sheet.get("name"), index, cell.get("r"), kind, value)
                cell.clear()


def _cells_of_batches(batches):
    cols = ["workbook_path", "sheet_name", "sheet_index", "cell_ref", "cell_type", "value"]
    for batch in batches:
        rows = []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                rows.extend(list(workbook_cells(path, content)))
            except (zipfile.BadZipFile, ElementTree.ParseError, LookupError, ValueError, EOFError, zlib.error) as exc:
                rows.append((path, None, None, None, UNREADABLE, str(exc) or type(exc).__name__))
        data = list(zip(*rows)) if rows else [[] for _ in cols]
        yield pa.RecordBatch.from_arrays(
            [pa.array(data[0], pa.string()), pa.array(data[1], pa.string()), pa.array(data[2], pa.int32()),
             pa.array(data[3], pa.string()), pa.array(data[4], pa.string()), pa.array(data[5], pa.string())],
            names=cols)


def read_workbook_cells(spark: SparkSession, paths: str | list[str], landing_root: str | None = None) -> DataFrame:
    """Every stored cell of the workbooks at ``paths`` (globs allowed).

    A workbook that can't be read gives one row with ``cell_type``
    ``unreadable`` and the error as its value, and no cells.

    With ``landing_root``, workbook paths are reported relative to it. The
    cells are staged as Parquet in the shared scratch folder, so the
    workbooks are unzipped once however many passes follow.
    """
    # Each input row carries a whole workbook, so Arrow batches hold a few
    # workbooks rather than the default ten thousand rows; a child session
    # keeps the caller's settings untouched.
    reader = spark.newSession()
    reader.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(WORKBOOKS_PER_BATCH))
    files = reader.read.format("binaryFile").load(paths).select("path", "content")
    if landing_root is not None:
        files = files.select(logical_path(F.col("path"), landing_root).alias("path"), "content")
    staged = scratch_path(spark, "cells")
    files.mapInArrow(_cells_of_batches, CELL_SCHEMA).write.parquet(staged)
    return spark.read.parquet(staged)


def column_letters(cell_ref: Column) -> Column:
    return F.regexp_extract(cell_ref, r"^([A-Z]+)", 1)


def row_number_of(cell_ref: Column) -> Column:
    return F.regexp_extract(cell_ref, r"([0-9]+)$", 1).cast("int")


def column_index(letters: Column) -> Column:
    """1-based column number of letters such as ``A`` or ``AB``."""
    return F.aggregate(F.split(letters, ""), F.lit(0),
                       lambda acc, ch: acc * 26 + (F.ascii(ch) - 64))


def nav_date(cell_type: Column, value: Column) -> Column:
    """A date cell as midnight: a number is a serial day (fraction
    dropped; null outside the years 1 to 9999); text is ``yyyy-MM-dd`` or
    ``dd.MM.yyyy``; anything else null."""
    number = value.try_cast("double")
    serial = F.floor(F.when((number >= SERIAL_DAYS[0]) & (number < SERIAL_DAYS[1] + 1), number)).cast("int")
    from_serial = F.date_add(F.lit(SERIAL_DAY_ZERO).cast("date"), serial)
    from_text = (F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))
                 .when(value.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(value, "dd.MM.yyyy")))
    return F.when(cell_type == "n", from_serial).otherwise(from_text).cast("timestamp_ntz")


def located_cells(cells: DataFrame) -> DataFrame:
    return (cells.withColumn("col", column_letters(F.col("cell_ref")))
            .withColumn("row", row_number_of(F.col("cell_ref"))))


def headed_cells(cells: DataFrame) -> DataFrame:
    """Data cells (row > 1) with the header text of their column."""
    located = located_cells(cells)
    headers = (located.filter(F.col("row") == 1)
               .select("workbook_path", "sheet_index", "col", F.col("value").alias("header")))
    data = located.filter(F.col("row") > 1)
    return join_small(data, headers, ["workbook_path", "sheet_index", "col"], "left")


def sheet_table(cells: DataFrame, sheet_name: str | None = None, last_row: int | None = None,
                last_column: str | None = None, keep_stored: bool = False) -> DataFrame:
    """NAV rows of every sheet (or one named sheet, within a range):
    ``workbook_path, SHEET_NAME, row_no, NAV_DATE, AMT, FUND_CODE``.

    Columns are mapped by header name, so a sheet's columns may come in any
    order. Rows with at least one cell are data rows; sheets with only a
    header give no rows. With ``keep_stored``, the sheet's ``sheet_index`` and
    the date as it is stored, ``stored_date``, follow.
    """
    if sheet_name is not None:
        cells = cells.filter(F.col("sheet_name") == sheet_name)
    if last_row is not None or last_column is not None:
        located = located_cells(cells)
        keep = F.lit(True)
        if last_row is not None:
            keep = keep & (F.col("row") <= last_row)
        if last_column is not None:
            keep = keep & (column_index(F.col("col")) <= column_index(F.lit(last_column)))
        cells = located.filter(keep).drop("col", "row")
    headed = headed_cells(cells)

    def pick(name: str) -> Column:
        # A row has at most one cell per column; collecting it keeps the
        # aggregation hash-based (a max of strings would sort every cell).
        return F.get(F.collect_list(F.when(F.col("header") == name, F.struct("cell_type", "value"))), 0)

    rows = (headed.groupBy("workbook_path", "sheet_name", "sheet_index", "row")
            .agg(pick("NAV_DATE").alias("d"), pick("AMT").alias("a"), pick("FUND_CODE").alias("f")))
    return rows.select("workbook_path", F.col("sheet_name").alias("SHEET_NAME"), F.col("row").alias("row_no"),
                       nav_date(F.col("d.cell_type"), F.col("d.value")).alias("NAV_DATE"),
                       F.col("a.value").alias("AMT"), F.col("f.value").alias("FUND_CODE"),
                       *(["sheet_index", F.col("d.value").alias("stored_date")] if keep_stored else []))


def amount_cells(cells: DataFrame, header: str = "AMT") -> DataFrame:
    """Every data cell under a ``header`` column with its decimal-comma
    reading: ``workbook_path, sheet_index, cell_ref, dotted, amount``."""
    headed = headed_cells(cells).filter(F.col("header") == header)
    return headed.select("workbook_path", "sheet_index", "cell_ref",
                         F.translate("value", ",", ".").alias("dotted"),
                         money_amount(F.col("value")).alias("amount"))
