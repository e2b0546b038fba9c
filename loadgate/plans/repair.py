"""Loads that repair known faults instead of refusing the whole feed.

A validated load publishes nothing when one value is bad. Here every line that
can be read is published, and only lines beyond repair are held back, with the
reasons, so that their sender can correct them. Repaired are headers with
names in another case or order, missing or additional columns, numbers with
commas and dates in other common forms. Files sent twice count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.functions.values import TOLERANT, Formats
from loadgate.operators.binding import bound_rows
from loadgate.operators.contracts import Contract
from loadgate.operators.line_reports import resent_files
from loadgate.plans.load import output_path, publish
from loadgate.session import join_small, remove_scratch, scratch_path
from loadgate.sources.landing import FeedSpec, stage_lines


@dataclass(frozen=True)
class RepairedFeed:
    """The published rows, and the lines held back: ``file_path``,
    ``line_no``, ``raw_line`` and ``error_details``. Together they are all
    data lines of the feed's files, but for copies of files sent before."""

    published: DataFrame
    quarantined: DataFrame


def repair_load(spark: SparkSession, feed: FeedSpec, contract: Contract, landing_root: str, output_root: str,
                quarantine_root: str, formats: Formats = TOLERANT) -> RepairedFeed:
    """Publish all lines of a feed that can be repaired, with ``file_path`` and
    ``line_no``, as the job's table in ``output_root``, and write the others to
    ``quarantine_root``. Both replace those of the last load, the published
    table last, so whoever finds new rows there finds what they lack too.

    Fails without writing if the feed has no file or no usable contract.
    """
    if not feed.is_uniform or not contract.is_valid:
        raise ValueError(f"{feed.job_name} has no contract that fits all its files")
    staged, lines = stage_lines(spark, landing_root, feed.glob(landing_root))
    bound, resent = scratch_path(spark, "bound"), scratch_path(spark, "copies")
    try:
        # Stored, since headers and lines both need it and files are compared line by line.
        resent_files(lines).select("file_path", F.lit(True).alias("is_copy")).write.parquet(resent)
        copies = spark.read.parquet(resent)
        first = join_small(lines, copies, "file_path", "left").filter("is_copy is null").drop("is_copy")
        rows = bound_rows(first, contract, feed.delimiter, formats)
        # Parsed once: the text of good lines is not kept.
        rows.withColumn("raw_line", F.when(F.col("error_details").isNotNull(), F.col("raw_line"))).write.parquet(bound)
        parsed = spark.read.parquet(bound)
        publish(parsed.filter("error_details is not null").select("file_path", "line_no", "raw_line", "error_details"), quarantine_root, feed.job_name)
        publish(parsed.filter("error_details is null").drop("raw_line", "error_details"), output_root, feed.job_name)
    finally:
        remove_scratch(spark, bound)
        remove_scratch(spark, resent)
        remove_scratch(spark, staged)
    return RepairedFeed(*[spark.read.parquet(output_path(root, feed.job_name)) for root in (output_root, quarantine_root)])
