"""Metric sets: named scalar SQL run against one table.

A metric set is rows of ``(set_name, check_no, check_name,
sql_template)``; ``__TABLE__`` in a template names the target table. The
target is registered under a fresh name in a new session, so no other
query sees it. Each metric gives the first column of its first row as
text (integers as digits, decimals with their scale, dates as
``yyyy-MM-dd``), or its error. There is no pass or fail.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.operators.rules import table_source

PLACEHOLDER = "__TABLE__"
METRIC_SCHEMA = "set_name string, check_no int, check_name string, result string, is_error boolean"


def first_value_text(df: DataFrame) -> str | None:
    """The first column of the first row as text; None when null or empty."""
    named = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    row = named.select(F.col("c0").cast("string").alias("v")).limit(1).first()
    return None if row is None else row.v


def run_metric_sets(spark: SparkSession, metrics: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Run every metric set of the table against its target. The metrics of a
    set without one are reported as errors."""
    untargeted = (metrics.filter(~F.col("set_name").isin(list(targets))).select("set_name", "check_no", "check_name").distinct()
                  .select("set_name", F.col("check_no").cast("int").alias("check_no"), "check_name",
                          F.concat(F.lit("no table is known for the metric set "), "set_name").alias("result"), F.lit(True).alias("is_error")))
    return reduce(DataFrame.unionByName, [run_metric_set(spark, metrics, name, target) for name, target in targets.items()], untargeted)


def run_metric_set(spark: SparkSession, metrics: DataFrame, set_name: str, target: str,
                   parallelism: int = 4) -> DataFrame:
    """Run every metric of one set against ``target``: a Parquet path or a
    ``global_temp.<view>``. Metrics run concurrently on a bounded pool of
    driver threads; one metric's error does not stop the others."""
    rows = sorted(set(metrics.filter(F.col("set_name") == set_name)
                      .select("set_name", "check_no", "check_name", "sql_template").collect()),
                  key=lambda r: (r.check_no, r.check_name))
    session = spark.newSession()
    view = f"metric_target_{uuid.uuid4().hex}"
    table_source(session, target).createOrReplaceTempView(view)

    def one(r) -> tuple:
        try:
            value = first_value_text(session.sql(r.sql_template.replace(PLACEHOLDER, f"`{view}`")))
            return (r.set_name, int(r.check_no), r.check_name, value, False)
        except Exception as exc:  # a metric's error is its result
            text = str(exc).strip() or type(exc).__name__
            return (r.set_name, int(r.check_no), r.check_name, text.replace(view, PLACEHOLDER), True)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        out = list(pool.map(one, rows))
    return spark.createDataFrame(out, METRIC_SCHEMA)
