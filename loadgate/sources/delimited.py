"""Delimited feeds read from numbered lines.

Every function takes the ``(file_path, line_no, line)`` rows of
``sources.landing.read_lines`` (or any DataFrame of that shape), possibly
already carrying the columns of ``parse_lines`` when the lines were
parsed while staged. Line 1 of each file is its header; a *data line* is
any later line that is not empty once one trailing ``\\r`` is dropped.
Fields bind to contract columns by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.functions.fields import drop_cr, header_text, split_fields
from loadgate.functions.values import DOUBLE_PATTERN, INTEGER_PATTERN, STANDARD, Formats, is_blank, is_checked_type, parse_date_text, parse_value
from loadgate.operators.contracts import Contract


def with_fields(lines: DataFrame, delimiter: str) -> DataFrame:
    """Adds ``text`` (no trailing ``\\r``), ``is_data``, ``fields`` and
    ``n_fields`` to numbered lines."""
    text = drop_cr(F.col("line"))
    return (lines
            .withColumn("text", text)
            .withColumn("is_data", (F.col("line_no") > 1) & (F.col("text") != ""))
            .withColumn("fields", split_fields(F.col("text"), delimiter))
            .withColumn("n_fields", F.size("fields")))


def raw_field(i: int) -> Column:
    """Field ``i`` (0-based) of ``fields``; null when the line is shorter."""
    return F.get(F.col("fields"), i)


def value_column(position: int) -> str:
    return f"v_{position}"


def parse_lines(lines: DataFrame, contract: Contract, delimiter: str, formats: Formats = STANDARD) -> DataFrame:
    """Parse every row's ``line`` as a data line of ``contract``.

    Adds ``empty_text`` (nothing but a ``\\r``), ``n_fields``, one typed
    value ``v_<position>`` per contract column, ``blank_<position>`` and
    ``bad_<position>`` for each checked column, and ``error_details``. It
    needs no line numbers, so it runs in the same pass that stages the
    text; later passes read these columns instead of parsing again.
    """
    split = (lines.withColumn("text", drop_cr(F.col("line")))
             .withColumn("fields", split_fields(F.col("text"), delimiter)))
    values = {"empty_text": F.col("text") == "", "n_fields": F.size("fields")}
    flags = {}
    for c in contract.columns:
        values[value_column(c.position)] = parse_value(raw_field(c.position), c.spark_type, formats)
        if is_checked_type(c.spark_type):
            blank = is_blank(raw_field(c.position))
            flags[f"blank_{c.position}"] = blank
            flags[f"bad_{c.position}"] = ~blank & F.col(value_column(c.position)).isNull()
    # Flags come after the values, so that each value is parsed once.
    parsed = split.withColumns(values).withColumns(flags)
    return parsed.withColumn("error_details", _error_details(contract)).drop("text", "fields")


def parser(contract: Contract, delimiter: str, formats: Formats = STANDARD):
    """``parse_lines`` as a one-argument function, for staging."""
    return lambda lines: parse_lines(lines, contract, delimiter, formats)


def with_parsed(lines: DataFrame, contract: Contract, delimiter: str) -> DataFrame:
    """Numbered lines with the parsed columns (parsing only when the lines
    were not staged parsed), plus ``text`` and ``is_data``."""
    if "error_details" not in lines.columns:
        lines = parse_lines(lines, contract, delimiter)
    return (lines.withColumn("text", drop_cr(F.col("line")))
            .withColumn("is_data", (F.col("line_no") > 1) & ~F.col("empty_text")))


def typed_columns(contract: Contract) -> list[Column]:
    """The contract's typed columns of parsed lines, by name."""
    return [F.col(value_column(c.position)).alias(c.name) for c in contract.columns]


def wrong_field_count(contract: Contract) -> Column:
    return F.col("n_fields") != len(contract.columns)


def _error_details(contract: Contract) -> Column:
    m = len(contract.columns)
    per_column = [F.when(F.col(f"bad_{c.position}"), F.lit(f"{c.name} unparseable"))
                  for c in contract.columns if is_checked_type(c.spark_type)]
    joined = F.concat_ws("; ", *per_column) if per_column else F.lit("")
    return (F.when(wrong_field_count(contract),
                   F.format_string(f"field count %d, expected {m}", F.col("n_fields")))
            .when(joined != "", joined))


def typed_feed(lines: DataFrame, contract: Contract, delimiter: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed feed: one row per data line with the contract's columns,
    after any line columns named in ``keep`` (such as ``file_path``).

    Missing, blank or unparseable values are null; text is kept exactly
    except that an empty field is null."""
    return with_parsed(lines, contract, delimiter).filter("is_data").select(*keep, *typed_columns(contract))


def permissive_feed(lines: DataFrame, contract: Contract, delimiter: str) -> DataFrame:
    """Every data line with its typed values, plus ``corrupt_record``: the
    line text (without ``\\r``) when the line is malformed (a wrong field
    count, or a non-blank checked value that does not parse), else null."""
    parsed = with_parsed(lines, contract, delimiter).filter("is_data")
    return parsed.select("file_path", "line_no", *typed_columns(contract),
                         F.when(F.col("error_details").isNotNull(), F.col("text")).alias("corrupt_record"))


def string_fields(lines: DataFrame, delimiter: str) -> DataFrame:
    """Every data line as its list of text fields (no typing, no trimming)."""
    return (with_fields(lines, delimiter).filter("is_data")
            .select("file_path", "line_no", "fields"))


def string_columns(lines: DataFrame, names: list[str], delimiter: str) -> DataFrame:
    """Data lines with the named columns as text, bound by position; empty
    or missing fields are null."""
    parsed = with_fields(lines, delimiter).filter("is_data")
    cols = [F.when(raw_field(i) != "", raw_field(i)).alias(n) for i, n in enumerate(names)]
    return parsed.select("file_path", "line_no", *cols)


def infer_types(lines: DataFrame, delimiter: str) -> DataFrame:
    """Column types inferred from all values of a header-led feed.

    Names come from line 1 of the first file in path order; data lines of
    all files bind by position and extra fields are dropped. Over all
    non-empty values of a column the type is the first of int, bigint,
    double, date (``yyyy-MM-dd``) and string that fits every value. One
    aggregation pass counts, per column, the values failing each candidate.
    """
    first_file = lines.filter(F.col("line_no") == 1).agg(
        F.min_by(header_text(F.col("line")), F.col("file_path")).alias("header")).first()
    if first_file is None or first_file.header is None:
        return lines.sparkSession.createDataFrame([], "position int, column_name string, inferred_type string")
    header_row = lines.sparkSession.createDataFrame([(first_file.header,)], "header string")
    names = header_row.select(split_fields(F.col("header"), delimiter).alias("n")).first().n
    parsed = with_fields(lines, delimiter).filter("is_data")
    checks = {
        "int": lambda v: v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull(),
        "bigint": lambda v: v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull(),
        "double": lambda v: v.rlike(DOUBLE_PATTERN),
        "date": lambda v: parse_date_text(v, "yyyy-MM-dd").isNotNull(),
    }
    aggs = []
    for i in range(len(names)):
        v = raw_field(i)
        present = v.isNotNull() & (v != "")
        aggs.append(F.count_if(present).alias(f"n{i}"))
        for t, ok in checks.items():
            aggs.append(F.count_if(present & ~ok(v)).alias(f"{t}{i}"))
    counts = parsed.agg(*aggs).first()
    rows = []
    for i, name in enumerate(names):
        inferred = "string"
        if counts[f"n{i}"]:
            for t in ("int", "bigint", "double", "date"):
                if counts[f"{t}{i}"] == 0:
                    inferred = t
                    break
        rows.append((i, name, inferred))
    return lines.sparkSession.createDataFrame(rows, "position int, column_name string, inferred_type string")


def over_length_counts(contract: Contract) -> list[Column]:
    """Per length-bounded column, rows whose value has more characters than
    the declared length (nulls do not count)."""
    return [F.count_if(F.char_length(F.col(f"`{c.name}`")) > c.max_length).alias(c.name)
            for c in contract.columns if c.max_length is not None]
