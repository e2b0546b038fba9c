"""A dated history of rule reports, and how long each rule has been failing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.operators.rules import FAILED
from loadgate.session import join_small


def append_run(report: DataFrame, history_path: str, run_time: dt.datetime) -> None:
    """Add a rule suite's report to the stored history, under the run's
    date. Its rules count as started at ``run_time``; earlier reports stay."""
    # As text, the time doesn't pass through any time zone.
    start = F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")
    took = F.col("EndTime") - F.col("StartTime")
    store_runs(report.select(F.col("BatchName").alias("batch_name"), F.col("DqcId").alias("dqc_id"), start.alias("start_time"),
                             (start + took).alias("end_time"), F.col("Result").alias("result"), F.col("Status").alias("status")),
               history_path)


def store_runs(runs: DataFrame, history_path: str) -> None:
    """Append runs (``batch_name, dqc_id, start_time, end_time, result,
    status``) to the history, in one folder per date."""
    (runs.withColumn("run_date", F.to_date("start_time")).repartition("run_date")
     .write.mode("append").partitionBy("run_date").parquet(history_path))


def failing_streaks(runs: DataFrame) -> DataFrame:
    """One row per rule of a history of runs: ``batch_name, dqc_id, runs,
    last_run, last_status, failing_since, failed_runs, failing_days``.

    The last three describe the unbroken series of failed runs that ends
    with the latest one; without one they are null, 0 and null. A run that
    was stored twice counts once. Rules with very many runs only meet
    aggregations that combine before the shuffle.
    """
    runs = runs.select("batch_name", "dqc_id", "start_time", "end_time", "result", "status").distinct()
    failed = F.coalesce(F.col("status") == FAILED, F.lit(False))
    rules = runs.groupBy("batch_name", "dqc_id").agg(
        F.count("*").alias("runs"), F.max("start_time").alias("last_run"), F.max_by("status", "start_time").alias("last_status"),
        F.max(F.when(~failed, F.col("start_time"))).alias("last_other"))
    ends = rules.select(F.col("batch_name").alias("batch"), F.col("dqc_id").alias("rule"), "last_other")
    same = F.col("batch_name").eqNullSafe(F.col("batch")) & F.col("dqc_id").eqNullSafe(F.col("rule"))
    streaks = (join_small(runs.where(failed), ends, same)
               .where(F.col("last_other").isNull() | (F.col("start_time") > F.col("last_other")))
               .groupBy("batch", "rule").agg(F.min("start_time").alias("failing_since"), F.count("*").alias("failed_runs")))
    return rules.join(streaks, same, "left").select(
        "batch_name", "dqc_id", "runs", "last_run", "last_status", "failing_since",
        F.coalesce("failed_runs", F.lit(0)).alias("failed_runs"),
        F.date_diff("last_run", "failing_since").alias("failing_days"))
