"""What would still fail in each feed under each choice of load options.

All choices are evaluated in one pass over a feed's lines: a line is parsed
once into counts that every combination of options is made of.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.functions.fields import drop_cr, header_text, split_fields
from loadgate.functions.values import STANDARD_DATE, Formats, is_blank, is_unparseable
from loadgate.operators.contracts import Contract, load_contracts
from loadgate.operators.validate import checked_columns, header_matches
from loadgate.plans.feed_reports import union_all
from loadgate.plans.load import LoadOptions
from loadgate.sources.delimited import raw_field
from loadgate.sources.landing import collect_feeds, files_frame, list_file_paths, stage_lines

DATE_FORMATS = (STANDARD_DATE, "d/M/yyyy", "yyyyMMdd")
TRIAL_SCHEMA = ("job_name string, case_sensitive boolean, allow_blank boolean, date_format string, bad_headers bigint, "
                "bad_numbers bigint, bad_dates bigint, passes boolean")


def _line_counts(contract: Contract, delimiter: str, date_formats: tuple[str, ...]):
    """A function that adds to lines how many of their values are blank or
    don't parse: numbers, and dates by format."""
    def total(flags: list[Column]) -> Column:
        return sum((flag.cast("int") for flag in flags), F.lit(0))

    def count(lines: DataFrame) -> DataFrame:
        split = lines.withColumn("fields", split_fields(drop_cr(F.col("line")), delimiter))
        numbers, dates = ([c for c in checked_columns(contract) if (c.spark_type == "date") == wanted] for wanted in (False, True))
        return split.select(
            *lines.columns, (F.size("fields") != len(contract.columns)).alias("miscounted"),
            total([is_blank(raw_field(c.position)) for c in numbers]).alias("blank_numbers"),
            total([is_unparseable(raw_field(c.position), c.spark_type) for c in numbers]).alias("wrong_numbers"),
            total([is_blank(raw_field(c.position)) for c in dates]).alias("blank_dates"),
            *[total([is_unparseable(raw_field(c.position), "date", Formats((form,))) for c in dates]).alias(f"wrong_dates_{i}") for i, form in enumerate(date_formats)])

    return count


def try_options(spark: SparkSession, manifest: DataFrame, contracts: DataFrame, landing_root: str,
                date_formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """One row per enabled job with files and combination of options (see
    ``LoadOptions``), with the ``TRIAL_SCHEMA``: files with another header than
    the contract's, numbers and dates that fail, and whether the load passes.

    A job whose contract is missing or unusable has no row. The staged counts
    stay in the scratch folder for the result.
    """
    known, parts = load_contracts(contracts), []
    for feed in {feed.job_name: feed for feed in collect_feeds(manifest)}.values():
        contract, paths = known.get(feed.file_name), list_file_paths(spark, landing_root, feed)
        if not paths or contract is None or not contract.is_valid or not feed.is_uniform:
            continue
        _, lines = stage_lines(spark, landing_root, feed.glob(landing_root), _line_counts(contract, feed.delimiter, date_formats))
        is_data = (F.col("line_no") > 1) & (drop_cr(F.col("line")) != "")
        counted = ["miscounted", "blank_numbers", "wrong_numbers", "blank_dates", *[f"wrong_dates_{i}" for i in range(len(date_formats))]]
        by_file = lines.groupBy("file_path").agg(
            F.get(F.collect_list(F.when(F.col("line_no") == 1, header_text(F.col("line")))), F.lit(0)).alias("header"),
            *[F.sum(F.when(is_data, F.col(c).cast("int")).otherwise(0)).alias(c) for c in counted])
        # A file without any line has a bad header too.
        totals = files_frame(spark, paths).join(by_file, "file_path", "left").agg(
            *[F.count_if(~header_matches(F.col("header"), contract, feed.delimiter, sensitive)).alias(f"headers_{sensitive}") for sensitive in (True, False)],
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted])

        def row(options: LoadOptions) -> Column:
            headers = F.col(f"headers_{options.case_sensitive}")
            numbers, dates = F.col("wrong_numbers"), F.col(f"wrong_dates_{date_formats.index(options.date_format)}")
            if not options.allow_blank:
                numbers, dates = numbers + F.col("blank_numbers"), dates + F.col("blank_dates")
            return F.struct(F.lit(options.case_sensitive).alias("case_sensitive"), F.lit(options.allow_blank).alias("allow_blank"), F.lit(options.date_format).alias("date_format"),
                            headers.alias("bad_headers"), numbers.alias("bad_numbers"), dates.alias("bad_dates"), (headers + numbers + dates + F.col("miscounted") == 0).alias("passes"))

        choices = [row(LoadOptions(*choice)) for choice in product((True, False), (False, True), date_formats)]
        parts.append(totals.select(F.explode(F.array(*choices)).alias("t")).select(F.lit(feed.job_name).alias("job_name"), "t.*"))
    return union_all(spark, parts, TRIAL_SCHEMA)
