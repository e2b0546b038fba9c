"""Differences between what two systems last said about the same records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_states(rows: DataFrame, key: str, date: str, order: list[str], compared: list[str]) -> DataFrame:
    """``key``, ``date`` and ``state`` (the ``compared`` columns) of each
    record's latest date; of its rows of that date, the last by ``order`` holds.
    Rows without a key or date are left out.
    """
    known = rows.filter(F.col(f"`{key}`").isNotNull() & F.col(date).isNotNull())
    state = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(compared)])
    last = F.max_by(F.struct(F.col(date).alias("date"), state.alias("state")), F.struct(date, *order))
    return known.groupBy(F.col(f"`{key}`").alias("key")).agg(last.alias("last")).select("key", "last.*")


def _differ(one: Column, other: Column, kind: str) -> Column:
    """Whether values differ, for text beyond case and surrounding spaces; blank text is null."""
    if kind == "string":
        one, other = (F.nullif(F.lower(F.trim(value)), F.lit("")) for value in (one, other))
    return ~one.eqNullSafe(other)


def differences(one: DataFrame, other: DataFrame, key: str, compared: list[str], sides: tuple[str, str]) -> DataFrame:
    """One row per record and column in which two tables of ``latest_states`` differ.

    Returns ``key``, ``column_name`` and, for both ``sides``, ``<side>_value``
    (as text) and ``<side>_date``. A record that one side lacks gives one row
    for its key, with nulls for that side. Exchanging the tables exchanges the
    sides' columns and nothing else.
    """
    kinds = {f.name: f.dataType.simpleString() for f in one.schema["state"].dataType}
    both = one.alias("a").join(other.alias("b"), F.col("a.key") == F.col("b.key"), "full")
    absent = F.col("a.key").isNull() | F.col("b.key").isNull()

    def entry(name: str, left: Column, right: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), left.cast("string").alias("one"), right.cast("string").alias("other"))

    found = F.array_compact(F.array(
        F.when(absent, entry(key, F.col("a.key"), F.col("b.key"))),
        *[F.when(~absent & _differ(F.col(f"a.state.c{i}"), F.col(f"b.state.c{i}"), kinds[f"c{i}"]), entry(c, F.col(f"a.state.c{i}"), F.col(f"b.state.c{i}")))
          for i, c in enumerate(compared)]))
    listed = both.select(F.coalesce("a.key", "b.key").alias("key"), F.col("a.date").alias("one_date"), F.col("b.date").alias("other_date"), F.explode(found).alias("d"))
    return listed.select("key", "d.column_name", F.col("d.one").alias(f"{sides[0]}_value"), F.col("d.other").alias(f"{sides[1]}_value"),
                         F.col("one_date").alias(f"{sides[0]}_date"), F.col("other_date").alias(f"{sides[1]}_date"))
