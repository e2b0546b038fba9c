"""The skew-safe left join equals a plain left join, hot keys or not."""

from collections import Counter

from loadgate.operators.joins import left_join_skew_safe


def test_matches_plain_left_join(spark):
    left = spark.createDataFrame([(k, f"l{i}") for i, k in enumerate(["a"] * 5 + ["b", "c", None, "a"])],
                                 "lk string, lv string")
    right = spark.createDataFrame([(k, f"r{i}") for i, k in enumerate(["a"] * 40 + ["b", "b", None, "z"])]
                                  + [("a", "r0")], "rk string, rv string")
    want = Counter(map(tuple, left.join(right, left.lk == right.rk, "left").collect()))
    got = left_join_skew_safe(left, right, "lk", "rk", hot_rows=3, salts=4)
    assert Counter(map(tuple, got.collect())) == want
    cold = left_join_skew_safe(left, right, "lk", "rk", hot_rows=1000)
    assert Counter(map(tuple, cold.collect())) == want


def test_widen_columns(spark):
    from loadgate.operators.analytics import widen_columns
    df = spark.createDataFrame([(1, "a b")], "`A` int, `B c` string")
    wide = widen_columns(df, width=5)
    assert wide.columns == ["A", "B c", "Cloned_A", "Cloned_B c", "Cloned_3", "Cloned_4", "Cloned_5"]
    assert tuple(wide.first()) == (1, "a b", 1, "a b", "", "", "")
