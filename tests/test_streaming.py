"""The landing stream: files in two waves with a restart in between."""

from pyspark.sql import functions as F

from conftest import write_file
from loadgate.operators.contracts import load_contracts
from loadgate.sources.landing import FeedSpec
from loadgate.streaming import landing
from loadgate.streaming.landing import published_rows, start_landing_stream, stream_status


def test_stream_restart_no_repeats_no_gaps(spark, workdir):
    contract = load_contracts(spark.createDataFrame(
        [("T", 0, "ID", "Int"), ("T", 1, "D", "Date")],
        "contract_name string, position int, column_name string, data_type string"))["T"]
    feed = FeedSpec("B", "TJOB", "/in", "T", "csv", "|")
    land, out, ckpt = f"{workdir}/land", f"{workdir}/out", f"{workdir}/ckpt"
    write_file(f"{land}/in/T_1.csv", ["ID|D", "1|2024-01-01", "1|2024-01-01"])
    write_file(f"{land}/in/T_2.csv", ["ID|D", "x|2024-01-01"])
    start_landing_stream(spark, feed, contract, land, out, ckpt).awaitTermination()
    write_file(f"{land}/in/T_3.csv", ["ID|D", "3|2024-01-03"])
    write_file(f"{land}/in/T_4.csv", ["ID|X", "4|2024-01-04"])
    write_file(f"{land}/in/T_5 [new] 100%.csv", ["ID|D", "5|2024-01-05"])
    write_file(f"{land}/in/T_6.csv", [])
    start_landing_stream(spark, feed, contract, land, out, ckpt).awaitTermination()
    status = {r.file_path: (r.rows_read, r.status, r.rows_published) for r in stream_status(spark, out, feed, land).collect()}
    assert status == {"/in/T_1.csv": (2, "Published", 2), "/in/T_2.csv": (1, "Quarantined", 0),
                      "/in/T_3.csv": (1, "Published", 1), "/in/T_4.csv": (1, "Quarantined", 0),
                      "/in/T_5 [new] 100%.csv": (1, "Published", 1), "/in/T_6.csv": (0, "Quarantined", 0)}
    assert sorted(r.ID for r in published_rows(spark, out).collect()) == [1, 1, 3, 5]
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == 4
    assert quarantined.filter(F.col("error_details").isNotNull()).count() == 1
    reasons = {r.file_path: r.reason for r in spark.read.parquet(f"{out}/quarantine_reasons").collect()}
    assert reasons["/in/T_2.csv"] == "ID: 0 blank, 1 unparseable"
    assert reasons["/in/T_4.csv"].startswith("header differs from the contract: ID|X")
