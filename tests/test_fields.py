"""Field splitting and header handling, checked against a brute-force
splitter on generated lines."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadgate.functions.fields import drop_cr, header_text, split_fields


def encode(fields, d):
    out = []
    for f in fields:
        if d in f or '"' in f or f.startswith(" "):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return d.join(out)


def brute_split(line, d):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if j < n and (j + 1 == n or line[j + 1] == d):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = line.find(d, i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(d, i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return fields


def split_all(spark, lines, d):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    rows = df.select("i", split_fields(F.col("line"), d).alias("f")).collect()
    return {r.i: list(r.f) for r in rows}


def test_quoted_fields(spark):
    lines = ['a|"b|c"|d', 'x|"say ""hi"""|', '|', '', '"only"', 'a||b', '"a"x|b', 'ключ|値|é']
    got = split_all(spark, lines, "|")
    assert got[0] == ["a", "b|c", "d"]
    assert got[1] == ["x", 'say "hi"', ""]
    assert got[2] == ["", ""]
    assert got[3] == [""]
    assert got[4] == ["only"]
    assert got[5] == ["a", "", "b"]
    assert got[6] == ['"a"x', "b"]
    assert got[7] == ["ключ", "値", "é"]


text = st.text(alphabet=st.sampled_from(list('ab |,"é\t')), max_size=6)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(text, min_size=1, max_size=5), min_size=1, max_size=8), st.sampled_from(["|", ","]))
def test_round_trip_against_brute_force(spark, rows, d):
    lines = [encode(r, d) for r in rows]
    got = split_all(spark, lines, d)
    for i, line in enumerate(lines):
        assert got[i] == brute_split(line, d) == rows[i]


def test_drop_cr_and_header(spark):
    df = spark.createDataFrame([("a|b\r",), ("\r",), ("a\r\r",), ("﻿COA|X\r",)], "line string")
    rows = df.select(drop_cr(F.col("line")).alias("t"), header_text(F.col("line")).alias("h")).collect()
    assert [r.t for r in rows] == ["a|b", "", "a\r", "﻿COA|X"]
    assert rows[3].h == "COA|X"
