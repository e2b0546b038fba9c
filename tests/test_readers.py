"""JSON record arrays and header-led type inference on made-up files."""

import json
import os

from conftest import write_file
from loadgate.sources.delimited import infer_types
from loadgate.sources.files import read_json_records
from loadgate.sources.landing import read_lines


def test_json_records_with_override(spark, workdir):
    os.makedirs(f"{workdir}/j")
    with open(f"{workdir}/j/a.json", "w", encoding="utf-8") as f:
        json.dump([{"Index": "1", "User Id": " u1 ", "Name": "Zoë"}, {"Index": "12a", "User Id": "u2", "Name": ""}],
                  f, ensure_ascii=False)
    with open(f"{workdir}/j/b.json", "w", encoding="utf-8") as f:
        json.dump([{"Index": "3", "User Id": "u3", "Name": "値"}], f, ensure_ascii=False)
    df = read_json_records(spark, f"{workdir}/j/*.json", {"Index": "int", "User Id": "string", "Name": "string"})
    assert df.columns == ["Index", "User_Id", "Name"]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [(1, " u1 ", "Zoë"), (None, "u2", ""), (3, "u3", "値")], key=str)


def test_inferred_types(spark, workdir):
    write_file(f"{workdir}/l/d/F_1.csv", ["﻿A|B|C|D|E|F", "1|1|1.5|2024-01-02|x|", "2|3000000000|2|2024-02-29||"])
    write_file(f"{workdir}/l/d/F_2.csv", ["other|names", "-3|4|1e3|2024-12-31|5|", "|", "4|5|6|7|8|9|extra"])
    lines = read_lines(spark, f"{workdir}/l", f"{workdir}/l/d/*.csv")
    got = [(r.position, r.column_name, r.inferred_type) for r in infer_types(lines, "|").orderBy("position").collect()]
    assert got == [(0, "A", "int"), (1, "B", "bigint"), (2, "C", "double"), (3, "D", "string"),
                   (4, "E", "string"), (5, "F", "int")]
