"""One value per fund and date from all fund workbooks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.functions.text import decimal_comma
from loadgate.functions.values import parse_value
from loadgate.plans.load import output_path, publish
from loadgate.session import remove_scratch, scratch_path
from loadgate.sources.excel import sheet_table

VALUE_TYPE = "decimal(18,4)"
TABLE = "FUND_VALUES"


@dataclass(frozen=True)
class FundValues:
    """The series, and the entries that can't be read, with their stored values and ``error_details``."""

    series: DataFrame
    quarantined: DataFrame


def read_entries(cells: DataFrame) -> DataFrame:
    """Every row of every sheet with its fund, date and amount, and in
    ``error_details`` which of them are missing or can't be read.

    Funds are compared in upper case without surrounding spaces. Amounts may
    have a decimal comma.
    """
    stored = sheet_table(cells, keep_stored=True).withColumnsRenamed({"FUND_CODE": "stored_fund", "AMT": "stored_amount", "NAV_DATE": "midnight"})
    entries = stored.withColumns({
        "fund_code": F.nullif(F.upper(F.trim("stored_fund")), F.lit("")),
        "nav_date": F.col("midnight").cast("date"),
        "amount": parse_value(decimal_comma(F.col("stored_amount")), VALUE_TYPE),
    }).drop("midnight")
    reasons = F.concat_ws("; ", *[
        F.when(F.col(value).isNull(), F.when(F.trim(raw) != "", f"{value} unparseable").otherwise(f"{value} missing"))
        for value, raw in (("fund_code", "stored_fund"), ("nav_date", "stored_date"), ("amount", "stored_amount"))])
    return entries.withColumn("error_details", F.nullif(reasons, F.lit("")))


def value_series(entries: DataFrame) -> DataFrame:
    """One row per fund and date.

    Of several entries the one of the last workbook, sheet and row holds.
    ``entries`` counts all, ``conflicting`` those with another amount, and
    ``change`` is the difference from the fund's previous date. The result
    doesn't depend on the order in which workbooks are read.
    """
    place = F.struct("workbook_path", "sheet_index", "row_no")
    amounts = entries.groupBy("fund_code", "nav_date", "amount").agg(F.count(F.lit(1)).alias("n"), F.max(place).alias("last"))
    dates = amounts.groupBy("fund_code", "nav_date").agg(F.max(F.struct("last", "amount", "n")).alias("holds"), F.sum("n").alias("entries"))
    before = F.lag("holds.amount").over(Window.partitionBy("fund_code").orderBy("nav_date"))
    return dates.select("fund_code", "nav_date", "holds.amount", "holds.last.workbook_path", "entries", (F.col("entries") - F.col("holds.n")).alias("conflicting"),
                        (F.col("holds.amount") - before).alias("change"))


def publish_fund_values(spark: SparkSession, cells: DataFrame, output_root: str, quarantine_root: str) -> FundValues:
    """Publish the series of all workbooks' ``cells`` as a table in
    ``output_root``, after writing unreadable entries to ``quarantine_root``."""
    staged = scratch_path(spark, "fund-entries")
    try:
        read_entries(cells).write.parquet(staged)
        entries = spark.read.parquet(staged)
        publish(entries.filter("error_details is not null").select(
            "workbook_path", "SHEET_NAME", "row_no", "stored_fund", "stored_date", "stored_amount", "error_details"), quarantine_root, TABLE)
        publish(value_series(entries.filter("error_details is null")), output_root, TABLE)
    finally:
        remove_scratch(spark, staged)
    return FundValues(*[spark.read.parquet(output_path(root, TABLE)) for root in (output_root, quarantine_root)])
