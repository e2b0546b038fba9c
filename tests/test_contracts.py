"""Declared type names to Spark types."""

from loadgate.operators.contracts import contract_types, load_contracts


def test_type_names(spark):
    declared = ["Varchar(50)", "nvarchar (10)", "Varchar(MAX)", "Int", "smallint", "Bigint", "Decimal(18,2)",
                "numeric(20, 6)", "Decimal(9)", "Decimal", "Date", "Datetime", "Money", "Float", "bit",
                "Decimal(40,2)", "Decimal(5,6)"]
    rows = [("C", i, f"c{i}", t) for i, t in enumerate(declared)]
    df = spark.createDataFrame(rows, "contract_name string, position int, column_name string, data_type string")
    got = {r.position: (r.spark_type, r.max_length) for r in contract_types(df).collect()}
    assert [got[i] for i in range(len(declared))] == [
        ("string", 50), ("string", 10), ("string", None), ("int", None), ("int", None), ("bigint", None),
        ("decimal(18,2)", None), ("decimal(20,6)", None), ("decimal(9,0)", None), ("decimal(10,0)", None),
        ("date", None), ("timestamp_ntz", None), ("string", None), ("double", None), (None, None),
        (None, None), (None, None)]
    contract = load_contracts(df)["C"]
    assert not contract.is_valid
    assert [c.name for c in contract.unknown_types] == ["c14", "c15", "c16"]
