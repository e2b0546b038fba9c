"""Splitting delimited lines into fields, as column expressions.

Quoting rule: a field that starts with ``"`` is quoted, runs to the next
``"`` that is followed by the delimiter or the end of the line, and a
doubled ``""`` inside it is a literal quote. Quoted fields may hold the
delimiter. Everything runs inside the JVM (regular expressions), so it
stays in whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def drop_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.char_length(line) - 1)).otherwise(line)


def java_regex_literal(delimiter: str) -> str:
    """The delimiter as a regular expression matching itself."""
    if len(delimiter) != 1:
        raise ValueError(f"delimiter must be one character, got {delimiter!r}")
    return re.escape(delimiter)


def split_fields(text: Column, delimiter: str) -> Column:
    """array<string> of the fields of ``text`` (already without ``\\r``).

    Quoted fields lose their outer quotes and ``""`` becomes ``"``. An
    empty field is the empty string; a null text gives null. Lines holding
    no quote take a plain split.
    """
    d = java_regex_literal(delimiter)
    # A field is a quoted run that ends right before a delimiter, or any run
    # of non-delimiter characters; every field is followed by a delimiter
    # because one is appended to the text. Possessive loops avoid
    # backtracking on long quoted descriptions.
    field = f'("(?:[^"]++|"")*+"(?={d})|[^{d}]*+){d}'
    tokens = F.regexp_extract_all(F.concat(text, F.lit(delimiter)), F.lit(field), 1)
    unquoted = F.transform(
        tokens,
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.char_length(x) >= 2),
            F.regexp_replace(F.regexp_replace(x, '^"|"$', ""), '""', '"'),
        ).otherwise(x),
    )
    return F.when(F.instr(text, '"') == 0, F.split(text, d, -1)).otherwise(unquoted)


def header_text(line: Column) -> Column:
    """Header line text without a leading byte-order mark and trailing ``\\r``."""
    no_cr = drop_cr(line)
    return F.when(no_cr.startswith(BOM), F.substring(no_cr, 2, 1 << 30)).otherwise(no_cr)


def header_names(line: Column, delimiter: str) -> Column:
    """Column names of a header line, split like data."""
    return split_fields(header_text(line), delimiter)
