"""Plan shape: parsing stays in the JVM, scans prune columns and aggregate
partially before shuffling."""


from conftest import write_file
from loadgate.functions.values import DECIMAL_PATTERN
from loadgate.operators.binding import bound_rows
from loadgate.operators.contracts import load_contracts
from loadgate.sources.delimited import parser, typed_feed
from loadgate.sources.landing import read_lines


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_scan_reads_only_needed_columns(spark, workdir):
    write_file(f"{workdir}/l/t/T_1.csv", ["A|B", "1|x"])
    lines = read_lines(spark, f"{workdir}/l", f"{workdir}/l/t/*.csv")
    plan = lines.select("file_path", "line_no")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<uri:string,block:bigint,rid:bigint>" in plan


def test_paths_are_made_once_per_split_and_values_parsed_once(spark, workdir):
    write_file(f"{workdir}/l/t/T_1.csv", ["A|B", "1.5|x"])
    contract = load_contracts(spark.createDataFrame(
        [("T", 0, "A", "Decimal(9,2)"), ("T", 1, "B", "Varchar(9)")],
        "contract_name string, position int, column_name string, data_type string"))["T"]
    lines = read_lines(spark, f"{workdir}/l", f"{workdir}/l/t/*.csv")
    assert "regexp_replace" not in plan_text(lines)
    assert plan_text(bound_rows(lines, contract, "|")).count(DECIMAL_PATTERN) == 1
    assert plan_text(parser(contract, "|")(lines)).count(DECIMAL_PATTERN) == 1
