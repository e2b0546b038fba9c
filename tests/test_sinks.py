"""Delimited and Parquet sinks read back exactly."""

import os

from loadgate.operators.sinks import (
    data_file_count,
    read_csv,
    write_csv,
    write_csv_gzip,
    write_parquet,
    write_with_file_cap,
)

ROWS = [(1, "a|b", ' "q" '), (2, "", None), (3, None, "ü,ß 値"), (4, "  lead", "trail  "), (5, "x\\y", "'")]
SCHEMA = "id int, s string, t string"


def test_csv_round_trip_exact(spark, workdir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for writer, path in ((write_csv, f"{workdir}/plain"), (write_csv_gzip, f"{workdir}/gz")):
        writer(df, path)
        back = sorted(read_csv(spark, path, SCHEMA).collect())
        assert [tuple(r) for r in back] == ROWS
    assert all(f.endswith(".gz") for f in os.listdir(f"{workdir}/gz") if f.startswith("part-"))


def test_caller_options_win(spark, workdir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df, f"{workdir}/semi", sep=";")
    first = open(next(os.path.join(f"{workdir}/semi", f) for f in sorted(os.listdir(f"{workdir}/semi"))
                      if f.startswith("part-"))).readline()
    assert first.startswith("id;s;t")


def test_parquet_overwrite_and_file_cap(spark, workdir):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    write_parquet(df, f"{workdir}/p")
    write_parquet(df, f"{workdir}/p")
    assert spark.read.parquet(f"{workdir}/p").count() == 5
    write_with_file_cap(df, f"{workdir}/cap", 2)
    assert 1 <= data_file_count(spark, f"{workdir}/cap") <= 2
    assert spark.read.parquet(f"{workdir}/cap").count() == 5
