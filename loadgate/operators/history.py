"""History of records from successive extracts, each a full or partial copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(rows: DataFrame, key: str, date: str, order: list[str], tracked: list[str]) -> DataFrame:
    """One row per version of a record: ``key``, ``valid_from``, ``valid_to``
    and the ``tracked`` columns as they were in that time.

    ``rows`` are what extracts of each ``date`` say; of several rows of a
    record and date, the last by ``order`` holds. A version starts where a
    tracked column differs from the record's previous date (nulls are equal),
    and ends the day before the next one, or never (null). Rows without a key
    or date are left out. The result doesn't depend on the order of loading.

    A record that is in every extract many times first shrinks to one row per
    date within each task.
    """
    known = rows.filter(F.col(key).isNotNull() & F.col(date).isNotNull())
    last = F.max_by(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(tracked)]), F.struct(*order))
    states = known.groupBy(F.col(key).alias("key"), F.col(date).alias("valid_from")).agg(last.alias("state"))
    by_date = Window.partitionBy("key").orderBy("valid_from")
    starts = states.withColumn("before", F.lag("state").over(by_date)).filter(~F.col("before").eqNullSafe(F.col("state")))
    return starts.select(F.col("key").alias(key), "valid_from", F.date_sub(F.lead("valid_from").over(by_date), 1).alias("valid_to"),
                         *[F.col(f"state.c{i}").alias(c) for i, c in enumerate(tracked)])
