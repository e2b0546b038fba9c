"""Writers: Parquet, delimited text (plain or gzip), reject samples and
output file counts.

Delimited text is written so that it reads back exactly: values are
quoted when needed with doubled quotes inside, spaces are never trimmed,
null is an empty field and the empty string is ``""``. ``CSV_OPTIONS``
holds the defaults; caller options override them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

REJECT_SAMPLE_SIZE = 100
# Read-side stand-in for a quoted empty field (see ``read_csv``).
EMPTY_MARK = "\u0000"


def csv_options(**overrides) -> dict[str, str]:
    """The exact-round-trip defaults, with caller options winning."""
    opts = dict(CSV_OPTIONS)
    opts.update({k: (str(v).lower() if isinstance(v, bool) else str(v)) for k, v in overrides.items()})
    return opts


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replace the directory's contents with ``df`` as compressed Parquet."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Replace the directory's contents with ``df`` as delimited text."""
    df.write.mode("overwrite").options(**csv_options(**options)).csv(path)


def write_csv_gzip(df: DataFrame, path: str, **options) -> None:
    """As ``write_csv``, every data file gzip-compressed (``.gz``)."""
    write_csv(df, path, compression="gzip", **options)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, **options) -> DataFrame:
    """Read delimited text written by ``write_csv`` with the same options.

    An unquoted empty field reads as null and a quoted ``""`` as the empty
    string. The reader would map both to null, so quoted empties are read
    as a NUL marker and turned back into ``""`` in one projection."""
    opts = csv_options(**options)
    if "emptyValue" in options:
        return spark.read.options(**opts).schema(schema).csv(path)
    opts["emptyValue"] = EMPTY_MARK
    return restore_empty_strings(spark.read.options(**opts).schema(schema).csv(path))


def read_csv_strings(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read delimited text with a header as all-string columns, nulls and
    empty strings as ``write_csv`` wrote them."""
    opts = csv_options(**options)
    opts["emptyValue"] = EMPTY_MARK
    return restore_empty_strings(spark.read.options(**opts).csv(path))


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the read-side marker of quoted empty fields back into ``""``."""
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def write_with_file_cap(df: DataFrame, path: str, max_files: int) -> None:
    """Write Parquet into at most ``max_files`` data files.

    ``coalesce`` would also cap the upstream parallelism to ``max_files``
    tasks; a shuffle into ``max_files`` partitions keeps the upstream work
    spread over the cluster and only the final write narrow.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    df.repartition(max_files).write.mode("overwrite").parquet(path)


def write_reject_sample(rejects: DataFrame, path: str, size: int = REJECT_SAMPLE_SIZE) -> None:
    """Write the first ``size`` rejected lines, by file path then line
    number, as one pipe-delimited file with a header.

    ``orderBy(...).limit(size)`` plans as a per-partition top-k merged in
    one task, so only ``size`` rows per partition move. A feed without
    rejects gets a file holding only the header.
    """
    sample = (rejects.orderBy("file_path", "line_no").limit(size)
              .select("job_name", "file_path", "line_no", "raw_line", "error_details"))
    sample.coalesce(1).write.mode("overwrite").options(**csv_options()).csv(path)


REJECT_SAMPLE_SCHEMA = "job_name string, file_path string, line_no bigint, raw_line string, error_details string"


def read_reject_sample(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, REJECT_SAMPLE_SCHEMA)


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of data files (not markers) in a written directory."""
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.filter(~F.regexp_extract("path", r"[^/]*$", 0).startswith("_")).count()
