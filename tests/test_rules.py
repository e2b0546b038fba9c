"""Rule runs: judging, errors, scripts and their isolation."""

from loadgate.operators import rules as R
from loadgate.operators.sinks import write_parquet

# Made-up rule scripts for the tests.
SCRIPT_A = """-- counts rows; a ';' in a comment
CREATE OR REPLACE TEMPORARY VIEW v AS SELECT x FROM T WHERE x > 1;
SELECT 'note; not judged' AS MSG;
SELECT COUNT(1) CNT FROM v   -- trailing comment"""
SCRIPT_B = """CREATE OR REPLACE TEMPORARY VIEW v AS SELECT x FROM T WHERE x > 100;
SELECT COUNT(1) AS CNT FROM v;"""


def rule_table(spark, rows):
    return spark.createDataFrame(rows, "batch_name string, dqc_id string, scripts string, run int, "
                                       "ref_table string, sp int")


def test_rule_outcomes(spark, workdir):
    path = f"{workdir}/t"
    write_parquet(spark.createDataFrame([(i, None if i == 3 else i) for i in range(5)], "x int, y int"), path)
    rules = rule_table(spark, [
        ("B", "ok", "SELECT COUNT(1) CNT FROM T WHERE x > 100", 1, None, 0),
        ("B", "fail", "SELECT x, COUNT(1) CNT FROM T GROUP BY x", 1, None, 0),
        ("B", "nullcnt", "SELECT SUM(CASE WHEN x > 100 THEN 1 END) CNT FROM T", 1, None, 0),
        ("B", "norows", "SELECT 0 AS CNT FROM T WHERE x > 100", 1, None, 0),
        ("B", "nocnt", "SELECT 1 AS X FROM T LIMIT 1", 1, None, 0),
        ("B", "missing", "SELECT COUNT(1) CNT FROM NOPE", 1, None, 0),
        ("B", "with", "-- lead\nWITH d AS (SELECT x FROM T) SELECT COUNT(1) - 5 AS cnt FROM d", 1, None, 0),
        ("B", "quoted", "SELECT COUNT(1) CNT FROM T WHERE 'a;b' = 'c'", 1, None, 0),
        ("B", "off", "SELECT 1 CNT", 0, None, 0),
        ("B", "sa", "/s/a.sql", 1, None, 1),
        ("B", "sb", "/s/b.sql", 1, None, 1),
        ("B", "nos", "/s/absent.sql", 1, None, 1),
    ])
    scripts = {"/s/a.sql": SCRIPT_A, "/s/b.sql": SCRIPT_B}
    ran = R.run_rules(spark, R.collect_rules(rules), {"T": path}, scripts)
    got = {r.dqc_id: (o.result, o.status, o.error is not None) for r, o in ran}
    assert got["ok"] == ("0", "Successful", False)
    assert got["fail"] == ("5", "Failed", False)
    assert got["nullcnt"] == (None, "Failed", False)
    assert got["norows"][1:] == ("Failed", True)
    assert got["nocnt"][1:] == ("Failed", True)
    assert got["missing"][1:] == ("Failed", True)
    assert got["with"] == ("0", "Successful", False)
    assert got["quoted"] == ("0", "Successful", False)
    assert "off" not in got
    assert got["sa"] == ("3", "Failed", False)
    assert got["sb"] == ("0", "Successful", False)
    assert got["nos"][1:] == ("Failed", True)
    report = {r.DqcId: r for r in R.suite_report(spark, ran).collect()}
    assert report["missing"].Result.startswith("Error : ")
    assert report["ok"].Duration.endswith(" seconds")


def test_dependencies_and_gate(spark):
    rules = rule_table(spark, [
        ("B", "r1", "q", 1, "[A, b ]", 0), ("B", "r2", "q", 1, "a", 0), ("B", "r3", "q", 0, "Z", 0),
        ("C", "r4", "q", 0, "A", 0)])
    manifest = spark.createDataFrame([("B", "A"), ("B", "M")], "batch_name string, job_name string")
    deps = {(r.batch_name, r.table_name, r.rules) for r in R.rule_dependencies(rules, manifest).collect()}
    assert deps == {("B", "A", 2), ("B", "M", 2), ("B", "b", 2)}
    registered = spark.createDataFrame([(" a ",), ("M",)], "table_name string")
    missing = {(r.batch_name, r.missing_table) for r in
               R.missing_tables(R.rule_dependencies(rules, manifest), registered).collect()}
    assert missing == {("B", "b")}
    items = [(r.dqc_id, r.item_no, r.item) for r in R.ref_items(rules).orderBy("dqc_id", "item_no").collect()]
    assert items == [("r1", 1, "A"), ("r1", 2, "b"), ("r2", 1, "a"), ("r3", 1, "Z"), ("r4", 1, "A")]


def test_metric_set_formats_and_errors(spark, workdir):
    import datetime as dt
    from decimal import Decimal

    from loadgate.operators.metrics import run_metric_set
    path = f"{workdir}/m"
    write_parquet(spark.createDataFrame(
        [(1, Decimal("1.50"), dt.date(2024, 1, 2)), (2, Decimal("2.25"), None)],
        "id int, amt decimal(18,2), d date"), path)
    metrics = spark.createDataFrame([
        ("S", 1, "rows", "SELECT COUNT(1) FROM __TABLE__"),
        ("S", 2, "sum", "SELECT SUM(amt) FROM __TABLE__"),
        ("S", 3, "latest", "SELECT MAX(d) FROM __TABLE__"),
        ("S", 4, "none", "SELECT MAX(d) FROM __TABLE__ WHERE id > 9"),
        ("S", 5, "broken", "SELECT SUM(nope) FROM __TABLE__"),
        ("T", 1, "other set", "SELECT 1"),
    ], "set_name string, check_no int, check_name string, sql_template string")
    got = {r.check_no: (r.result, r.is_error) for r in run_metric_set(spark, metrics, "S", path).collect()}
    assert got[1] == ("2", False) and got[2] == ("3.75", False) and got[3] == ("2024-01-02", False)
    assert got[4] == (None, False)
    assert got[5][1] is True
    assert "metric_target" not in got[5][0]
    assert set(got) == {1, 2, 3, 4, 5}
