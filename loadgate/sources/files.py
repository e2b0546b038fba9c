"""JSON documents holding arrays of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.functions.values import parse_value


def read_json_records(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read JSON documents holding arrays of records with an override
    schema: ``types`` maps each key to a type name.

    Values are read as text and then typed by the load value rules, so a
    number written as a JSON string still types, and a value that does not
    fit gives null instead of voiding the record. Column names are the keys
    with each space replaced by an underscore.
    """
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in types])
    raw = spark.read.schema(schema).option("multiLine", "true").json(path)
    return raw.select(*[
        (F.col(f"`{k}`") if t == "string" else parse_value(F.col(f"`{k}`"), t)).alias(k.replace(" ", "_"))
        for k, t in types.items()])
