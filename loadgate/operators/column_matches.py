"""Columns of different tables that hold the same values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(column: Column, kind: T.DataType, scale: int) -> Column:
    """A value as a kind and text that are equal for equal values of any type.

    Numbers are written with one ``scale``; those that it can't hold are
    fractions of their own kind, which only equal each other.
    """
    if isinstance(kind, T.StringType):
        return F.struct(F.lit("text").alias("kind"), column.alias("value"))
    if not isinstance(kind, T.NumericType):
        return F.struct(F.lit(kind.simpleString()).alias("kind"), column.cast("string").alias("value"))
    number = column.try_cast(T.DecimalType(38, scale))
    exact = number.cast("double") == column if isinstance(kind, (T.FloatType, T.DoubleType)) else number.isNotNull()
    return F.struct(F.when(exact, "number").otherwise("real").alias("kind"), F.when(exact, number.cast("string")).otherwise(column.cast("string")).alias("value"))


def _value_counts(name: str, rows: DataFrame, scale: int) -> DataFrame:
    """How many rows of a table hold each value of each column."""
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), _comparable(F.col(f"`{f.name}`"), f.dataType, scale).alias("v"))
                        for i, f in enumerate(rows.schema.fields)])
    values = rows.select(F.explode(entries).alias("e")).select(F.lit(name).alias("job_name"), "e.position", "e.column_name", "e.v.kind", "e.v.value")
    return values.filter(F.col("value").isNotNull()).groupBy(*values.columns).agg(F.count(F.lit(1)).alias("n"))


def matching_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of columns of two tables that share a value.

    Counts the first column's ``distinct_values``, how many of them are
    ``shared_values``, the first table's ``matched_rows`` with one, and the
    ``joined_rows`` of an inner join on both columns (null beyond a bigint).
    Text is compared exactly, numbers by value whatever their type. Nulls match
    nothing.

    Tables are never joined: each value brings along the columns that hold it
    and how often, so a value in a third of all rows is still one entry per
    column.
    """
    scale = max([f.dataType.scale for t in tables.values() for f in t.schema.fields if isinstance(f.dataType, T.DecimalType)], default=0)
    counts = reduce(DataFrame.union, [_value_counts(name, rows, scale) for name, rows in tables.items()])
    holders = counts.groupBy("kind", "value").agg(F.collect_list(F.struct("job_name", "position", "column_name", "n")).alias("columns"))
    # The pair of a column with itself counts its distinct values.
    pairs = (holders.select(F.explode("columns").alias("a"), "columns").select("a", F.explode("columns").alias("b"))
             .filter((F.col("a.job_name") != F.col("b.job_name")) | (F.col("a.position") == F.col("b.position"))))
    side = ["job_name", "position", "column_name"]
    found = pairs.groupBy(*[F.col(f"a.{c}").alias(c) for c in side], *[F.col(f"b.{c}").alias(f"other_{c}") for c in side]).agg(
        F.count(F.lit(1)).alias("shared_values"), F.sum("a.n").alias("matched_rows"),
        F.sum(F.col("a.n").cast("decimal(19,0)") * F.col("b.n").cast("decimal(19,0)")).try_cast("bigint").alias("joined_rows"))
    is_own = F.col("job_name") == F.col("other_job_name")
    own = found.filter(is_own).select("job_name", "position", F.col("shared_values").alias("distinct_values"))
    return found.filter(~is_own).join(own, ["job_name", "position"]).select(
        *side, *[f"other_{c}" for c in side], "distinct_values", "shared_values", "matched_rows", "joined_rows")
