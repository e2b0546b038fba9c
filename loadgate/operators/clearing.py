"""Clearing of ledger postings against equal opposite ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines of a file that are numbered together.
BLOCK_LINES = 100_000
#: Sorts postings without a date last.
NO_DAY = 2**31 - 1


def _before(rows: Column, groups: list[str], order: list[str]) -> Column:
    """Rows of the same group in earlier places of ``order``."""
    return F.sum(rows).over(Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - rows


def _with_places(postings: DataFrame) -> DataFrame:
    """Number each account's postings of one amount and sign by date, file and line.

    A suspense account may hold a third of all postings, under one amount. So
    rows are only numbered within their day, file and block of lines, and what
    comes before a block is summed from counts: of days first, then of the
    blocks of one day.
    """
    group, day, block = ["COA", "size", "is_debit"], ["day"], ["file_path", "block"]
    blocks = postings.groupBy(*group, *day, *block).agg(F.count(F.lit(1)).alias("n"))
    days = blocks.groupBy(*group, *day).agg(F.sum("n").alias("n")).withColumn("earlier_days", _before(F.col("n"), group, day)).drop("n")
    starts = (blocks.withColumn("earlier_blocks", _before(F.col("n"), group + day, block)).join(days, group + day)
              .select(*group, *day, *block, (F.col("earlier_days") + F.col("earlier_blocks")).alias("start")))
    within = F.row_number().over(Window.partitionBy(*group, *day, *block).orderBy("line_no"))
    return postings.join(starts, group + day + block).withColumn("place", F.col("start") + within)


def clear_postings(ledger: DataFrame) -> DataFrame:
    """Pair each account's postings with opposite ones of the same amount.

    Takes ledger rows with ``file_path`` and ``line_no``. In the order of
    posting date (none last), file and line, the first positive posting of an
    account and amount clears the first negative one, the second the second,
    and so on. Returns one row per posting, with the file and line of its
    partner or, if it stays open, nulls there and ``open_days``: the days from
    its date to the ledger's latest. Postings of nothing (0 or null) are left
    out, and those without an account stay open.
    """
    latest: dt.date | None = ledger.agg(F.max("POSTING_DATE")).first()[0]
    postings = ledger.filter(F.col("AMT_RPT") != 0).select(
        "file_path", "line_no", "COA", "POSTING_DATE", "AMT_RPT", F.abs("AMT_RPT").alias("size"), (F.col("AMT_RPT") > 0).alias("is_debit"),
        F.coalesce(F.unix_date("POSTING_DATE"), F.lit(NO_DAY)).alias("day"), F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
    # A place holds one posting of each sign at most, so a posting's partner is the row beside it.
    pair, own = Window.partitionBy("COA", "size", "place").orderBy("is_debit"), F.struct("file_path", "line_no")
    placed = _with_places(postings.filter(F.col("COA").isNotNull())).withColumn("partner", F.coalesce(F.lead(own).over(pair), F.lag(own).over(pair)))
    alone = postings.filter(F.col("COA").isNull()).withColumn("partner", F.lit(None).cast("struct<file_path: string, line_no: bigint>"))
    columns = ["file_path", "line_no", "COA", "POSTING_DATE", "AMT_RPT", "partner"]
    return placed.select(*columns).union(alone.select(*columns)).select(
        *columns[:-1], F.col("partner.file_path").alias("cleared_by_path"), F.col("partner.line_no").alias("cleared_by_line"),
        F.when(F.col("partner").isNull(), F.datediff(F.lit(latest).cast("date"), "POSTING_DATE")).alias("open_days"))
