"""Validated loads and feed reports on small made-up feeds."""

from conftest import write_file
from loadgate.plans import feed_reports as FR

CONTRACT_ROWS = [("T", 0, "ID", "Int"), ("T", 1, "AMT", "Decimal(10,2)"), ("T", 2, "NAME", "Varchar(5)"),
                 ("T", 3, "D", "Date")]
HEADER = "ID|AMT|NAME|D"


def contracts(spark):
    return spark.createDataFrame(CONTRACT_ROWS, "contract_name string, position int, column_name string, data_type string")


def manifest(spark, rows):
    return spark.createDataFrame(rows, "batch_name string, job_name string, source_directory string, file_name string, "
                                       "file_type string, flag int, delimiter string")


def test_invalid_value_sample_ranks_with_repeats(spark, workdir):
    land = f"{workdir}/land"
    rows = [HEADER] + [f"{i}|{'x' if i % 3 else 'n/a'}|a|2024-01-01" for i in range(1, 400)]
    write_file(f"{land}/t/T_1.csv", rows)
    m = manifest(spark, [("B", "TJOB", "/t", "T", "csv", 1, "|")])
    feeds = FR.open_feeds(spark, m, contracts(spark), land)
    sample = FR.invalid_value_sample(spark, feeds, per_column=100).orderBy("rank").collect()
    assert [r.rank for r in sample] == list(range(1, 101))
    assert [r.value for r in sample] == ["n/a"] * 100
    assert {r.column_name for r in sample} == {"AMT"}


def test_landing_calendar(spark, workdir):
    import datetime as dt
    land = f"{workdir}/land"
    write_file(f"{land}/t/T_20240105_000001.csv", [HEADER, "1|1|a|2024-01-01", ""])
    write_file(f"{land}/t/T_20240105_000001_R1.csv", [HEADER, "1|1|a|2024-01-01"])
    write_file(f"{land}/t/T_20240107_000002.csv", [HEADER])
    write_file(f"{land}/t/T_nodate.csv", [HEADER, "1|1|a|2024-01-01", "2|1|a|2024-01-01"])
    m = manifest(spark, [("B", "TJOB", "/t", "T", "csv", 1, "|")])
    feeds = FR.open_feeds(spark, m, contracts(spark), land)
    got = {r.business_date: (r.files, r.resent_files, r.data_lines) for r in FR.landing_calendar(spark, feeds).collect()}
    assert got == {dt.date(2024, 1, 5): (2, 1, 2), dt.date(2024, 1, 7): (1, 0, 0), None: (1, 0, 2)}


def test_close_feeds_removes_staging(spark, workdir):
    import os
    land = f"{workdir}/land"
    write_file(f"{land}/t/T_1.csv", [HEADER, "1|1|a|2024-01-01"])
    feeds = FR.open_feeds(spark, manifest(spark, [("B", "TJOB", "/t", "T", "csv", 1, "|")]), contracts(spark), land)
    report = FR.reconciliation(spark, feeds).collect()
    staged = feeds[0].staged.replace("file:", "")
    assert report and os.path.isdir(staged)
    FR.close_feeds(spark, feeds)
    assert not os.path.exists(staged) and feeds[0].lines is None
