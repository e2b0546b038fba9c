"""Publishing, shared feeds, exact text and script statements."""

import os

import pytest
from pyspark.sql import functions as F

from loadgate.functions.values import parse_date_text, parse_value
from loadgate.operators.metrics import first_value_text
from loadgate.operators.rules import run_script
from loadgate.operators.sinks import read_csv, write_csv
from loadgate.sources.landing import logical_path_text

MANIFEST = "batch_name string, job_name string, source_directory string, file_name string, file_type string, flag int, delimiter string"


def test_exact_text(spark, workdir):
    rows = [("a\rb",), ("c",)]
    write_csv(spark.createDataFrame(rows, "t string"), f"{workdir}/csv")
    assert sorted(tuple(row) for row in read_csv(spark, f"{workdir}/csv", "t string").collect()) == rows
    typed = spark.createDataFrame([("12\r", "05/03/2024")], "n string, d string").select(parse_value(F.col("n"), "int"), parse_date_text(F.col("d"), "dd/MM/yyyy").cast("string")).first()
    assert tuple(typed) == (None, "2024-03-05")
    assert logical_path_text("file:///root/in/a/A_1%20x+y.csv", "/root/in") == "/a/A_1 x+y.csv"


def test_last_statement_is_the_result(spark):
    assert run_script(spark.newSession(), "SELECT ';' AS a; SELECT 1 AS cnt -- last").first().cnt == 1
    assert run_script(spark.newSession(), "SELECT 0 AS cnt; CREATE TEMPORARY VIEW v AS SELECT 1 AS x;").columns == []
    assert first_value_text(spark.sql("SELECT count(1), count(1)")) == "1"
