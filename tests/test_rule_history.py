"""Failing streaks of a made-up history of rule runs."""

import datetime as dt

from loadgate.plans.rule_history import append_run, failing_streaks, store_runs


def test_streaks(spark, workdir):
    day = lambda n: dt.datetime(2024, 5, n, 12)
    runs = [("B", rule, day(n), day(n), "1", status) for rule, n, status in [
        ("ends_well", 1, "Failed"), ("ends_well", 2, "Successful"), ("fails", 1, "Failed"), ("fails", 2, "Successful"),
        ("fails", 3, "Failed"), ("fails", 6, "Failed"), ("fails", 6, "Failed"), ("always", 4, "Failed")]]
    store_runs(spark.createDataFrame(runs, "batch_name string, dqc_id string, start_time timestamp_ntz, end_time timestamp_ntz, result string, status string"),
               f"{workdir}/history")
    report = spark.createDataFrame([("B", "always", day(1), day(2), "Error : x", "Failed")],
                                   "BatchName string, DqcId string, StartTime timestamp, EndTime timestamp, Result string, Status string")
    append_run(report, f"{workdir}/history", day(9))
    got = {r.dqc_id: tuple(r)[2:] for r in failing_streaks(spark.read.parquet(f"{workdir}/history")).collect()}
    assert got == {"ends_well": (2, day(2), "Successful", None, 0, None), "fails": (4, day(6), "Failed", day(3), 2, 3),
                   "always": (2, day(9), "Failed", day(4), 2, 5)}
