"""Schema contracts: declared column types turned into Spark types.

A contract is an ordered list of ``(column_name, data_type)`` rows, one
list per feed, held in a control table with the columns
``contract_name, position, column_name, data_type``. Type names match
whole, ignoring case and spaces:

=====================================  ==========================
declared                               Spark type
=====================================  ==========================
Varchar(n), Nvarchar(n)                string, max length n
Varchar(MAX), Nvarchar(MAX)            string
Int, Smallint, Tinyint                 int
Bigint                                 bigint
Decimal(p,s), Numeric(p,s)             decimal(p,s)
Decimal(p), Numeric(p)                 decimal(p,0)
Decimal, Numeric                       decimal(10,0)
Date                                   date
Datetime                               timestamp_ntz
Money                                  string
Float                                  double
anything else                          null (a contract error)
=====================================  ==========================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spark_type_of(declared: Column) -> Column:
    """Spark type name (``string``, ``int``, ``decimal(p,s)`` ...) of a
    declared type name; null when the name is unknown."""
    n = F.lower(F.regexp_replace(declared, r"\s", ""))
    dec2 = r"^(decimal|numeric)\(([0-9]+),([0-9]+)\)$"
    dec1 = r"^(decimal|numeric)\(([0-9]+)\)$"
    p2 = F.regexp_extract(n, dec2, 2).try_cast("int")
    s2 = F.regexp_extract(n, dec2, 3).try_cast("int")
    p1 = F.regexp_extract(n, dec1, 2).try_cast("int")

    def decimal(p: Column, s: Column) -> Column:
        ok = (p >= 1) & (p <= 38) & (s >= 0) & (s <= p)
        return F.when(ok, F.format_string("decimal(%d,%d)", p, s))

    return (
        F.when(n.rlike(r"^n?varchar\(([0-9]+|max)\)$"), F.lit("string"))
        .when(n.isin("int", "smallint", "tinyint"), F.lit("int"))
        .when(n == "bigint", F.lit("bigint"))
        .when(n.rlike(dec2), decimal(p2, s2))
        .when(n.rlike(dec1), decimal(p1, F.lit(0)))
        .when(n.isin("decimal", "numeric"), F.lit("decimal(10,0)"))
        .when(n == "date", F.lit("date"))
        .when(n == "datetime", F.lit("timestamp_ntz"))
        .when(n == "money", F.lit("string"))
        .when(n == "float", F.lit("double"))
    )


def max_length_of(declared: Column) -> Column:
    """Declared length of ``Varchar(n)`` / ``Nvarchar(n)``; null otherwise."""
    n = F.lower(F.regexp_replace(declared, r"\s", ""))
    pattern = r"^n?varchar\(([0-9]+)\)$"
    return F.when(n.rlike(pattern), F.regexp_extract(n, pattern, 1).try_cast("int"))


def contract_types(contracts: DataFrame) -> DataFrame:
    """One row per contract column with its Spark type and length bound.

    Columns: contract_name, position, column_name, spark_type, max_length.
    Exactly repeated contract rows appear once.
    """
    return (
        contracts.select("contract_name", "position", "column_name", "data_type").distinct()
        .select(
            "contract_name",
            F.col("position").cast("int").alias("position"),
            "column_name",
            spark_type_of(F.col("data_type")).alias("spark_type"),
            max_length_of(F.col("data_type")).alias("max_length"),
        )
    )


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


def data_type(spark_type: str) -> T.DataType:
    """The Spark DataType for one of the type names this module produces."""
    if spark_type.startswith("decimal("):
        p, s = spark_type[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[spark_type]


@dataclass(frozen=True)
class ContractColumn:
    position: int
    name: str
    declared: str
    spark_type: str | None
    max_length: int | None


@dataclass(frozen=True)
class Contract:
    """One feed's contract, held on the driver (a few rows of a control table)."""

    name: str
    columns: tuple[ContractColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def is_valid(self) -> bool:
        return bool(self.columns) and all(c.spark_type is not None for c in self.columns)

    @property
    def unknown_types(self) -> list[ContractColumn]:
        return [c for c in self.columns if c.spark_type is None]

    def schema(self) -> T.StructType:
        """The typed feed's schema; declared type and length ride in field metadata."""
        if not self.is_valid:
            bad = ", ".join(f"{c.name} {c.declared}" for c in self.unknown_types)
            raise ValueError(f"contract {self.name} has unknown types: {bad}")
        fields = []
        for c in self.columns:
            meta = {"declared_type": c.declared}
            if c.max_length is not None:
                meta["max_length"] = c.max_length
            fields.append(T.StructField(c.name, data_type(c.spark_type), True, meta))
        return T.StructType(fields)


def load_contracts(contracts: DataFrame, names: list[str] | None = None) -> dict[str, Contract]:
    """Contracts by name, collected from the (small) contract control table;
    exactly repeated rows count once."""
    typed = contracts.select(
        "contract_name", F.col("position").cast("int").alias("position"), "column_name", "data_type",
        spark_type_of(F.col("data_type")).alias("spark_type"),
        max_length_of(F.col("data_type")).alias("max_length"),
    )
    if names is not None:
        typed = typed.filter(F.col("contract_name").isin(list(names)))
    by_name: dict[str, list[ContractColumn]] = {}
    for r in set(typed.collect()):
        by_name.setdefault(r.contract_name, []).append(
            ContractColumn(r.position, r.column_name, r.data_type, r.spark_type, r.max_length))
    return {
        name: Contract(name, tuple(sorted(cols, key=lambda c: c.position)))
        for name, cols in by_name.items()
    }
