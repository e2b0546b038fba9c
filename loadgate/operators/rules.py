"""Quality rules: dependencies, the required-tables gate and rule runs.

A rule is a row of the rule table ``(batch_name, dqc_id, scripts, run,
ref_table, sp)``. With ``sp = 0`` its ``scripts`` is one SQL query; with
``sp = 1`` it is the path of a script whose statements run in order and
whose last query is judged. A rule passes only when its query returns
rows, has a ``CNT`` column and every ``CNT`` is 0; ``Result`` is the sum
of ``CNT`` as text (null when any ``CNT`` is null).

Each rule runs in its own ``SparkSession.newSession()``: tables are
registered there by name, from Parquet paths or from global views shared
by all sessions, so views a script creates are seen by that script only. Judging a result is one aggregation on the
cluster; only a one-row summary reaches the driver. Spark parses every
query and script itself.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.functions.text import format_duration, list_items

SUCCESSFUL = "Successful"
FAILED = "Failed"
ERROR_PREFIX = "Error : "

RULE_SCHEMA = "BatchName string, DqcId string, Result string, Status string, is_error boolean"


# ---------------------------------------------------------------- dependencies

def ref_items(rules: DataFrame) -> DataFrame:
    """Every rule's referenced tables, one row per item:
    ``batch_name, dqc_id, item_no, item`` (1-based, in written order)."""
    return (rules.select("batch_name", "dqc_id", F.posexplode(list_items(F.col("ref_table"))).alias("pos", "item"))
            .select("batch_name", "dqc_id", (F.col("pos") + 1).cast("int").alias("item_no"), "item"))


def rule_dependencies(rules: DataFrame, manifest: DataFrame) -> DataFrame:
    """Tables each batch's enabled rules need: the batch's manifest jobs
    (flag ignored) plus every referenced table of its ``run = 1`` rules.

    Names are trimmed; names equal ignoring case appear once, spelled as
    first met in manifest order, then rule order. ``rules`` is the number
    of enabled rules of the batch. Batches without an enabled rule give
    no rows. Both inputs are control tables.
    """
    enabled = rules.filter(F.col("run") == 1).withColumn("ord", F.monotonically_increasing_id())
    counts = enabled.groupBy("batch_name").agg(F.count(F.lit(1)).alias("rules"))
    jobs = (manifest.withColumn("ord", F.monotonically_increasing_id())
            .select("batch_name", F.trim("job_name").alias("table_name"), F.lit(0).alias("src"), "ord",
                    F.lit(0).alias("item_no")))
    refs = (enabled.select("batch_name", "ord", F.posexplode(list_items(F.col("ref_table"))).alias("item_no", "item"))
            .select("batch_name", F.col("item").alias("table_name"), F.lit(1).alias("src"), "ord", "item_no"))
    first = Window.partitionBy("batch_name", F.lower("table_name")).orderBy("src", "ord", "item_no")
    needed = (jobs.unionByName(refs).filter(F.col("table_name") != "")
              .withColumn("k", F.row_number().over(first)).filter(F.col("k") == 1))
    return (needed.join(F.broadcast(counts), "batch_name")
            .select("batch_name", "table_name", F.col("rules").cast("bigint")))


def dependency_lookup(dependencies: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each needed table's manifest rows from any batch (name ignoring
    case); a table without one keeps a row of nulls."""
    m = manifest.select(F.lower(F.trim("job_name")).alias("k"), "source_directory", "file_name",
                        "file_type", "delimiter")
    return (dependencies.withColumn("k", F.lower(F.trim("table_name")))
            .join(F.broadcast(m), "k", "left")
            .select("batch_name", "table_name", "source_directory", "file_name", "file_type", "delimiter")
            .distinct())


def missing_tables(dependencies: DataFrame, registered: DataFrame) -> DataFrame:
    """``batch_name, missing_table`` for every needed table that is not
    registered; names compare ignoring case and surrounding spaces.
    ``registered`` has one column ``table_name``."""
    reg = registered.select(F.lower(F.trim("table_name")).alias("k")).distinct()
    return (dependencies.withColumn("k", F.lower(F.trim("table_name")))
            .join(F.broadcast(reg), "k", "left_anti")
            .select("batch_name", F.col("table_name").alias("missing_table")))


# ---------------------------------------------------------------- running

@dataclass(frozen=True)
class Rule:
    batch_name: str
    dqc_id: str
    scripts: str
    run: int
    sp: int


@dataclass(frozen=True)
class Outcome:
    result: str | None
    status: str
    error: str | None
    start: dt.datetime
    end: dt.datetime


def collect_rules(rules: DataFrame, batch_names: list[str] | None = None, sp: int | None = None) -> list[Rule]:
    """Enabled rules on the driver (the rule table is a control table)."""
    enabled = rules.filter(F.col("run") == 1).select("batch_name", "dqc_id", "scripts", "run", "sp")
    if batch_names is not None:
        enabled = enabled.filter(F.col("batch_name").isin(list(batch_names)))
    if sp is not None:
        enabled = enabled.filter(F.col("sp") == sp)
    found = {Rule(r.batch_name, r.dqc_id, r.scripts, int(r.run), int(r.sp)) for r in enabled.collect()}
    return sorted(found, key=lambda r: (r.batch_name, r.dqc_id, r.scripts))


def scripts_by_path(scripts: DataFrame) -> dict[str, str]:
    """Script texts by path, from the (small) script table."""
    return {r.script_path: r.script_text for r in scripts.select("script_path", "script_text").collect()}


GLOBAL_PREFIX = "global_temp."


def table_source(session: SparkSession, source: str) -> DataFrame:
    """A table given as a Parquet path or as ``global_temp.<view>``."""
    if source.startswith(GLOBAL_PREFIX):
        return session.table(source)
    return session.read.parquet(source)


def rule_session(spark: SparkSession, tables: dict[str, str]) -> SparkSession:
    """A new session sharing the cluster, with each table registered as a
    temporary view by name over its source (a Parquet path, or a global
    temporary view shared by all sessions)."""
    session = spark.newSession()
    for name, source in tables.items():
        table_source(session, source).createOrReplaceTempView(name)
    return session


def script_statements(session: SparkSession, text: str) -> list[str]:
    """The statements of a script, as Spark's own parser divides it. A
    script whose last statement lacks its ``;`` gets one on a new line (so a
    trailing comment stays a comment)."""
    parser = session._jsparkSession.sessionState().sqlParser()
    try:
        body = parser.parsePlan(f"BEGIN\n{text}\nEND")
    except ParseException:
        body = parser.parsePlan(f"BEGIN\n{text}\n;\nEND")
    parts = body.collection()
    return [parts.apply(i).getText() for i in range(parts.size())]


def run_script(session: SparkSession, text: str) -> DataFrame:
    """Run a script's statements in order and return the last one's result,
    which stays on the cluster. Earlier queries run to their end, so their
    errors count."""
    *earlier, last = script_statements(session, text)
    for statement in earlier:
        result = session.sql(statement)
        if result.columns:
            result.write.format("noop").mode("overwrite").save()
    return session.sql(last)


def judge(result: DataFrame) -> tuple[str | None, str]:
    """(Result, Status) of a rule's result; raises when it has no CNT
    column or no rows."""
    cnt = [c for c in result.columns if c.lower() == "cnt"]
    if not cnt:
        raise ValueError(f"the result has no CNT column (columns: {', '.join(result.columns)})")
    c = F.col(f"`{cnt[0]}`")
    s = result.agg(F.count(F.lit(1)).alias("n"), F.sum(c).cast("string").alias("total"),
                   F.count_if(c.isNull()).alias("nulls"), F.count_if(c != 0).alias("nonzero")).first()
    if s.n == 0:
        raise ValueError("the result has no rows")
    if s.nulls:
        return None, FAILED
    return s.total, (SUCCESSFUL if s.nonzero == 0 else FAILED)


def run_rule(spark: SparkSession, rule: Rule, tables: dict[str, str], scripts: dict[str, str]) -> Outcome:
    """Run one rule in its own session; errors become the outcome."""
    start = dt.datetime.now()
    try:
        session = rule_session(spark, tables)
        if rule.sp == 1:
            if rule.scripts not in scripts:
                raise FileNotFoundError(f"script {rule.scripts} not found")
            result = run_script(session, scripts[rule.scripts])
        else:
            result = session.sql(rule.scripts)
        value, status = judge(result)
        return Outcome(value, status, None, start, dt.datetime.now())
    except Exception as exc:  # a rule's error is its report
        message = str(exc).strip() or type(exc).__name__
        return Outcome(None, FAILED, message, start, dt.datetime.now())


def run_rules(spark: SparkSession, rules: list[Rule], tables: dict[str, str], scripts: dict[str, str],
              parallelism: int = 4) -> list[tuple[Rule, Outcome]]:
    """Run rules on a bounded pool of driver threads, in rule order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(lambda r: run_rule(spark, r, tables, scripts), rules))
    return list(zip(rules, outcomes))


def rule_results(spark: SparkSession, ran: list[tuple[Rule, Outcome]]) -> DataFrame:
    """``BatchName, DqcId, Result, Status, is_error`` per rule."""
    rows = [(r.batch_name, r.dqc_id, o.result, o.status, o.error is not None) for r, o in ran]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def suite_report(spark: SparkSession, ran: list[tuple[Rule, Outcome]]) -> DataFrame:
    """The timed rule report: one row per rule, errors as ``Error : ...``."""
    rows = [(r.batch_name, r.dqc_id, o.start, o.end, r.scripts, r.run,
             ERROR_PREFIX + o.error if o.error is not None else o.result, o.status) for r, o in ran]
    df = spark.createDataFrame(
        rows, "BatchName string, DqcId string, StartTime timestamp, EndTime timestamp, Scripts string, "
              "Run bigint, Result string, Status string")
    seconds = (F.unix_micros("EndTime") - F.unix_micros("StartTime")) / 1_000_000
    return df.select("BatchName", "DqcId", "StartTime", "EndTime", format_duration(seconds).alias("Duration"),
                     "Scripts", "Run", "Result", "Status")
