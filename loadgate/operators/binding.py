"""Fields bound to contract columns by each file's own header.

A header name stands for the contract column of the same name, ignoring case,
surrounding spaces and a leading byte-order mark; of equal names the first
counts. Contract columns that a header lacks are taken to follow its last
name, in contract order. Columns that the contract lacks are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.functions.fields import drop_cr, header_names, split_fields
from loadgate.functions.values import STANDARD, Formats, is_blank, parse_value
from loadgate.operators.contracts import Contract
from loadgate.session import join_small


def field_places(header: Column, contract: Contract) -> tuple[Column, Column]:
    """Where each contract column lies in the lines under a header (an array
    of names): its 0-based field numbers, and how many fields a line has."""
    known = F.transform(header, lambda name: F.lower(F.trim(name)))
    width, places = F.size(header), []
    for column in contract.columns:
        found = F.array_position(known, F.lower(F.trim(F.lit(column.name)))).cast("int")
        places.append(F.when(found > 0, found - 1).otherwise(width))
        width = width + F.when(found > 0, 0).otherwise(1)
    return F.array(*places), width


def bound_rows(lines: DataFrame, contract: Contract, delimiter: str, formats: Formats = STANDARD) -> DataFrame:
    """Every data line typed by the contract, bound by its file's header.

    Takes numbered lines. Returns ``file_path``, ``line_no``, the contract's
    columns, ``raw_line`` (without a final carriage return) and
    ``error_details``, which says why a line is malformed: its field count
    isn't that of its header, or a value that isn't blank doesn't parse.
    """
    places, width = field_places(F.col("names"), contract)
    headers = lines.filter(F.col("line_no") == 1).select("file_path", header_names(F.col("line"), delimiter).alias("names"))
    layouts = headers.select("file_path", places.alias("places"), width.alias("width"))
    data = (lines.select("file_path", "line_no", drop_cr(F.col("line")).alias("raw_line"))
            .filter((F.col("line_no") > 1) & (F.col("raw_line") != "")))
    fields = join_small(data, layouts, "file_path").withColumn("fields", split_fields(F.col("raw_line"), delimiter))
    raw = {c.name: F.get("fields", F.get("places", F.lit(i))) for i, c in enumerate(contract.columns)}
    # Parsed in a step of its own, so that the check for errors doesn't parse again.
    typed = {c.name: f"typed_{i}" for i, c in enumerate(contract.columns)}
    parsed = fields.withColumns({typed[c.name]: parse_value(raw[c.name], c.spark_type, formats) for c in contract.columns})
    unparseable = F.concat_ws("; ", *[F.when(~is_blank(raw[c.name]) & F.col(typed[c.name]).isNull(), F.lit(f"{c.name} unparseable"))
                                      for c in contract.columns if c.spark_type != "string"])
    error = (F.when(F.size("fields") != F.col("width"), F.format_string("field count %d, expected %d", F.size("fields"), "width"))
             .when(unparseable != "", unparseable))
    return parsed.select("file_path", "line_no", *[F.col(typed[c.name]).alias(c.name) for c in contract.columns],
                         "raw_line", error.alias("error_details"))

