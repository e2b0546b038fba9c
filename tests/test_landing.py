"""Landed files read back as numbered lines, exactly, however they split."""

import os


from conftest import write_file
from loadgate.sources.landing import FeedSpec, list_files, read_lines


def test_lines_round_trip(spark, workdir):
    # Made-up files: CRLF endings, a byte-order mark, blank and "\r"-only lines.
    a = ["﻿H1|H2\r", "1|x\r", "\r", "", "2|\"q|q\"\r"]
    b = ["H1|H2", "3|y", "3|y"]
    write_file(f"{workdir}/landing/d/F_1.csv", a)
    write_file(f"{workdir}/landing/d/F_2.csv", b)
    got = read_lines(spark, workdir, f"{workdir}/landing/d/F*.csv").collect()
    got = {(r.file_path, r.line_no): r.line for r in got}
    # The reader drops a leading byte-order mark; everything else is kept.
    want = {("/landing/d/F_1.csv", i + 1): l.lstrip("\ufeff") for i, l in enumerate(a)}
    want.update({("/landing/d/F_2.csv", i + 1): l for i, l in enumerate(b)})
    assert got == want


def test_numbering_across_many_splits(spark, workdir):
    lines = [f"{i}|" + "v" * (i % 97) for i in range(20000)]
    write_file(f"{workdir}/landing/big/B_1.csv", lines)
    write_file(f"{workdir}/landing/big/B_2.csv", lines[:10])
    small = spark.newSession()
    small.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    small.conf.set("spark.sql.files.openCostInBytes", "1024")
    df = read_lines(small, workdir, f"{workdir}/landing/big/*.csv")
    splits = small.read.option("lineSep", "\n").text(f"{workdir}/landing/big/B_1.csv").rdd.getNumPartitions()
    assert splits > 5
    got = {(r.file_path, r.line_no): r.line for r in df.collect()}
    assert len(got) == 20010
    assert all(got[("/landing/big/B_1.csv", i + 1)] == l for i, l in enumerate(lines))
    assert all(got[("/landing/big/B_2.csv", i + 1)] == l for i, l in enumerate(lines[:10]))


def test_listing_and_no_match(spark, workdir):
    write_file(f"{workdir}/landing/x/ABC_1.txt", ["h", "1"])
    write_file(f"{workdir}/landing/x/ABC_2.csv", ["h", "1"])
    write_file(f"{workdir}/landing/x/ZZZ_1.txt", ["h", "1"])
    open(f"{workdir}/landing/x/ABC_3.txt", "w").close()
    feed = FeedSpec("B", "J", "/landing/x", "ABC", "txt", "|")
    files = sorted(r.file_path for r in list_files(spark, workdir, feed).collect())
    assert files == ["/landing/x/ABC_1.txt", "/landing/x/ABC_3.txt"]
    missing = FeedSpec("B", "J", "/landing/nowhere", "ABC", "txt", "|")
    assert list_files(spark, workdir, missing).count() == 0
    assert os.path.exists(f"{workdir}/landing/x/ABC_1.txt")
