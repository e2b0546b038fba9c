"""Rules run only where the tables they need are published."""

from conftest import write_file
from loadgate.operators.metrics import run_metric_sets
from loadgate.plans.checks import check_published, load_then_check


def test_rules_follow_successful_loads(spark, workdir):
    land = f"{workdir}/land"
    write_file(f"{land}/a/A_1.csv", ["ID|AMT", "1|2.50", "2|-1.00"])
    write_file(f"{land}/b/B_1.csv", ["ID|AMT", "x|1"])
    contracts = spark.createDataFrame(
        [("A", 0, "ID", "Int"), ("A", 1, "AMT", "Decimal(10,2)"), ("B", 0, "ID", "Int"), ("B", 1, "AMT", "Int")],
        "contract_name string, position int, column_name string, data_type string")
    manifest = spark.createDataFrame(
        [("GOOD", "AJOB", "/a", "A", "csv", 1, "|"), ("BAD", "BJOB", "/b", "B", "csv", 1, "|"),
         ("EMPTY", "OFF", "/a", "A", "csv", 0, "|")],
        "batch_name string, job_name string, source_directory string, file_name string, file_type string, "
        "flag int, delimiter string")
    rules = spark.createDataFrame(
        [("GOOD", "R1", "SELECT COUNT(1) CNT FROM ajob WHERE AMT < 0", 1, "AJOB", 0),
         ("GOOD", "R2", "SELECT COUNT(1) CNT FROM AJOB WHERE AMT > 100", 1, None, 0),
         ("BAD", "R3", "SELECT COUNT(1) CNT FROM BJOB", 1, None, 0)],
        "batch_name string, dqc_id string, scripts string, run int, ref_table string, sp int")
    scripts = spark.createDataFrame([], "script_path string, script_text string")
    summary, loads, report = load_then_check(spark, manifest, contracts, rules, scripts, land, f"{workdir}/out",
                                             batches="GOOD, BAD,EMPTY, NOPE", report_root=f"{workdir}/reports")
    got = {r.BatchName: tuple(r)[1:] for r in summary.collect()}
    assert got == {"GOOD": (1, 0, 2, 1, True), "BAD": (0, 1, 0, 0, False),
                   "EMPTY": (0, 0, 0, 0, True), "NOPE": (0, 0, 0, 0, False)}
    assert {(r.DqcId, r.Result, r.Status) for r in report.collect()} == {("R1", "1", "Failed"),
                                                                        ("R2", "0", "Successful")}
    assert spark.read.parquet(f"{workdir}/reports/load_report").count() == 2
    # A later check of one batch finds the tables that another batch published.
    later = spark.createDataFrame(
        [("OTHER", "R4", "SELECT COUNT(1) CNT FROM AJOB WHERE ID > 5", 1, "[ajob]", 0), ("LACKS", "R5", "SELECT 0 CNT", 1, "[AJOB, BJOB]", 0)],
        rules.schema)
    got = {(r.DqcId, tuple(r.MissingTables), r.Result, r.Status)
           for r in check_published(spark, manifest, later, scripts, f"{workdir}/out").collect()}
    assert got == {("R4", (), "0", "Successful"), ("R5", ("BJOB",), None, "Not run")}


def test_metric_set_without_a_table_is_an_error(spark, workdir):
    spark.range(3).write.parquet(f"{workdir}/t")
    metrics = spark.createDataFrame([("a", 1, "n", "SELECT count(1) FROM __TABLE__"), ("b", 1, "n", "SELECT 1"), ("b", 1, "n", "SELECT 1")],
                                    "set_name string, check_no int, check_name string, sql_template string")
    found = run_metric_sets(spark, metrics, {"a": f"{workdir}/t"}).collect()
    assert sorted(map(tuple, found)) == [("a", 1, "n", "3", False), ("b", 1, "n", "no table is known for the metric set b", True)]
