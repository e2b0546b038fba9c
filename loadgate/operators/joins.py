"""Joins that stay balanced when one key holds a large share of the rows.

The adaptive planner splits a skewed partition on the preserved side of a
left outer join, but it cannot split the other side: every left row must
meet all right rows of its key to know whether it matched. Hot keys of
the right side are therefore split here, exactly, by salting:

* keys with more than ``hot_rows`` right rows are found by an aggregation
  (at most ``right_rows / hot_rows`` keys, so the list is small and
  broadcast after counting it);
* right rows of hot keys get a salt from their content; left rows of hot
  keys are copied once per salt; an inner join on (key, salt) then meets
  every pair exactly once, and every such left row has a match;
* all other rows take a plain left outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.session import BROADCAST_MAX_ROWS

HOT_KEY = "__hot_key"
SALT = "__salt"


def left_join_skew_safe(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        hot_rows: int = 1_000_000, salts: int = 32) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``left_key = right_key``
    (null keys never match); both key columns are kept. Column names of
    the two sides must differ."""
    hot = (right.filter(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias(HOT_KEY))
           .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > hot_rows).select(HOT_KEY))
    n_hot = hot.count()
    if n_hot == 0:
        return left.join(right, F.col(left_key) == F.col(right_key), "left")
    if n_hot <= BROADCAST_MAX_ROWS:
        hot = F.broadcast(hot)
    is_hot_left = F.col(left_key) == F.col(HOT_KEY)
    is_hot_right = F.col(right_key) == F.col(HOT_KEY)
    right_hot = (right.join(hot, is_hot_right, "left_semi")
                 .withColumn(SALT + "_r", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in right.columns]),
                                                 F.lit(salts))))
    left_hot = (left.join(hot, is_hot_left, "left_semi")
                .withColumn(SALT + "_l", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    columns = [F.col(f"`{c}`") for c in left.columns + right.columns]
    hot_pairs = (left_hot.join(right_hot, (F.col(left_key) == F.col(right_key))
                               & (F.col(SALT + "_l") == F.col(SALT + "_r")), "inner")
                 .select(*columns))
    left_cold = left.join(hot, is_hot_left, "left_anti")
    right_cold = right.join(hot, is_hot_right, "left_anti")
    cold = left_cold.join(right_cold, F.col(left_key) == F.col(right_key), "left").select(*columns)
    return hot_pairs.unionByName(cold)
