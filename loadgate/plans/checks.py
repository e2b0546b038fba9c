"""Rule suites over typed feeds, and load-then-check across batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadgate.operators import rules as R
from loadgate.operators.sinks import write_parquet
from loadgate.plans.feed_reports import OpenFeed
from loadgate.plans.load import SUCCESSFUL, batch_load, output_path
from loadgate.sources.delimited import typed_feed

CHECK_SCHEMA = ("BatchName string, FeedsLoaded bigint, FeedsFailed bigint, RulesRun bigint, "
                "RulesFailed bigint, Checked boolean")
PUBLISHED_CHECK_SCHEMA = ("BatchName string, DqcId string, MissingTables array<string>, Result string, "
                          "Status string, is_error boolean")
NOT_RUN = "Not run"


def typed_feed_views(spark: SparkSession, feeds: list[OpenFeed]) -> dict[str, str]:
    """Expose each usable feed's typed rows to every session as a global
    temporary view with a unique name, and return the views by job name,
    for registering under the job name in rule sessions. The views read
    the staged, already parsed lines, so no second copy is written."""
    tables = {}
    for f in feeds:
        if f.usable:
            view = f"typed_{f.feed.job_name.lower()}_{uuid.uuid4().hex[:12]}"
            typed_feed(f.lines, f.contract, f.feed.delimiter).createOrReplaceGlobalTempView(view)
            tables[f.feed.job_name] = R.GLOBAL_PREFIX + view
    return tables


def drop_views(spark: SparkSession, tables: dict[str, str]) -> None:
    """Drop global views made by ``typed_feed_views``."""
    for source in tables.values():
        if source.startswith(R.GLOBAL_PREFIX):
            spark.catalog.dropGlobalTempView(source[len(R.GLOBAL_PREFIX):])


def rule_suite(spark: SparkSession, rules: DataFrame, scripts: DataFrame, tables: dict[str, str],
               batch_names: list[str] | None = None, parallelism: int = 4) -> DataFrame:
    """Run every enabled rule (of the chosen batches) into one timed report."""
    ran = R.run_rules(spark, R.collect_rules(rules, batch_names), tables, R.scripts_by_path(scripts), parallelism)
    return R.suite_report(spark, ran)


def sql_rules(spark: SparkSession, rules: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Every enabled plain-SQL rule, judged."""
    ran = R.run_rules(spark, R.collect_rules(rules, sp=0), tables, {})
    return R.rule_results(spark, ran)


def script_rules(spark: SparkSession, rules: DataFrame, scripts: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Every enabled script rule, judged on its last statement."""
    ran = R.run_rules(spark, R.collect_rules(rules, sp=1), tables, R.scripts_by_path(scripts))
    return R.rule_results(spark, ran)


def parse_batch_names(batches) -> list[str] | None:
    """A list, or a comma-separated string, of batch names, trimmed."""
    if batches is None:
        return None
    if isinstance(batches, str):
        batches = batches.split(",")
    return [b.strip() for b in batches if b.strip()]


def published_tables(spark: SparkSession, output_root: str) -> dict[str, str]:
    """Path by name of every table published under ``output_root``, by
    whichever load. Names starting with ``_`` or ``.`` aren't tables."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return {name: output_path(output_root, name) for name in names if name[0] not in "_."}


def missing_by_batch(spark: SparkSession, rules: DataFrame, manifest: DataFrame, tables: dict[str, str]) -> dict[str, list[str]]:
    """The needed tables that each batch lacks, in binary string order;
    batches that lack none are absent."""
    names = spark.createDataFrame([(name,) for name in tables], "table_name string")
    missing: dict[str, list[str]] = {}
    for r in R.missing_tables(R.rule_dependencies(rules, manifest), names).collect():
        missing.setdefault(r.batch_name, []).append(r.missing_table)
    return {batch: sorted(lacking, key=str.encode) for batch, lacking in missing.items()}


def check_published(spark: SparkSession, manifest: DataFrame, rules: DataFrame, scripts: DataFrame,
                    output_root: str, batches=None) -> DataFrame:
    """Run the enabled rules of the chosen batches (all by default) on tables
    published earlier, without loading any feed.

    A batch that lacks a needed table runs none of its rules. One row per
    rule: ``BatchName, DqcId, MissingTables, Result, Status, is_error``; a
    rule that didn't run has the status ``Not run``.
    """
    tables = published_tables(spark, output_root)
    missing = missing_by_batch(spark, rules, manifest, tables)
    enabled = R.collect_rules(rules, parse_batch_names(batches))
    ran = R.run_rules(spark, [r for r in enabled if r.batch_name not in missing], tables, R.scripts_by_path(scripts))
    rows = [(r.batch_name, r.dqc_id, [], o.result, o.status, o.error is not None) for r, o in ran]
    rows += [(r.batch_name, r.dqc_id, missing[r.batch_name], None, NOT_RUN, False) for r in enabled if r.batch_name in missing]
    return spark.createDataFrame(rows, PUBLISHED_CHECK_SCHEMA)


def load_then_check(spark: SparkSession, manifest: DataFrame, contracts: DataFrame, rules: DataFrame,
                    scripts: DataFrame, landing_root: str, output_root: str, reject_root: str | None = None,
                    batches=None, report_root: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the chosen batches (all manifest batches by default); run a
    batch's rules only when all its enabled feeds loaded and no table its
    rules need is missing. Tables that earlier loads published count too.

    Returns ``(summary, load_report, rule_report)``: one summary row per
    chosen batch, the batch load report, and the timed rule report. With
    ``report_root`` the load and rule reports are also written there as
    Parquet (``load_report`` and ``rule_report``).
    """
    chosen = parse_batch_names(batches)
    known = sorted({r.batch_name for r in manifest.select("batch_name").collect()})
    if chosen is None:
        chosen = known
    load_report = batch_load(spark, manifest, contracts, landing_root, output_root, reject_root,
                             [b for b in chosen if b in known])
    loads = load_report.collect()
    published = published_tables(spark, output_root)
    blocked = missing_by_batch(spark, rules, manifest, published)
    scripts_map = R.scripts_by_path(scripts)

    summary, all_ran = [], []
    for batch in chosen:
        if batch not in known:
            summary.append((batch, 0, 0, 0, 0, False))
            continue
        mine = [r for r in loads if r.BatchName == batch]
        ok = sum(1 for r in mine if r.Status == SUCCESSFUL)
        failed = len(mine) - ok
        if failed or batch in blocked:
            summary.append((batch, ok, failed, 0, 0, False))
            continue
        ran = R.run_rules(spark, R.collect_rules(rules, [batch]), published, scripts_map)
        all_ran.extend(ran)
        summary.append((batch, ok, failed, len(ran), sum(1 for _, o in ran if o.status == R.FAILED), True))
    rule_report = R.suite_report(spark, all_ran)
    if report_root is not None:
        write_parquet(load_report, f"{report_root.rstrip('/')}/load_report")
        write_parquet(rule_report, f"{report_root.rstrip('/')}/rule_report")
    return (spark.createDataFrame(summary, CHECK_SCHEMA), load_report, rule_report)

