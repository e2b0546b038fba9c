"""Reports over every enabled feed of a manifest.

Each report opens the distinct enabled feeds (one per job name), reads
each feed's files once into staged lines, and unions the per-feed
results. Feeds whose pattern matches no file are skipped unless the
report says otherwise.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.functions.fields import header_text
from loadgate.operators.column_matches import matching_columns
from loadgate.operators.contracts import Contract, load_contracts
from loadgate.operators.profile import PROFILE_COLUMNS, column_profile
from loadgate.operators.sinks import read_reject_sample, write_reject_sample
from loadgate.operators.validate import (
    file_profile,
    header_differences,
    header_matches,
    invalid_values,
    rejected_rows,
    value_check_rows,
)
from loadgate.sources.delimited import over_length_counts, parser, typed_feed, with_fields
from loadgate.session import remove_scratch
from loadgate.sources.landing import FeedSpec, collect_feeds, files_frame, list_file_paths, stage_lines


@dataclass
class OpenFeed:
    feed: FeedSpec
    contract: Contract | None
    lines: DataFrame | None
    files: DataFrame
    staged: str | None = None

    @property
    def usable(self) -> bool:
        return self.lines is not None and self.contract is not None and self.contract.is_valid


def open_feeds(spark: SparkSession, manifest: DataFrame, contracts: DataFrame, landing_root: str,
               jobs: list[str] | None = None, parallelism: int = 4) -> list[OpenFeed]:
    """The distinct enabled feeds (one per job, of all its file patterns), each
    with its contract, file list and staged lines (None without files).
    Feeds are listed and staged concurrently on a bounded thread pool."""
    contract_map = load_contracts(contracts)
    chosen = list({feed.job_name: feed for feed in collect_feeds(manifest) if jobs is None or feed.job_name in jobs}.values())

    def open_one(feed: FeedSpec) -> OpenFeed:
        paths = list_file_paths(spark, landing_root, feed)
        contract = contract_map.get(feed.file_name) if feed.is_uniform else None
        parse = parser(contract, feed.delimiter) if contract is not None and contract.is_valid else None
        staged, lines = stage_lines(spark, landing_root, feed.glob(landing_root), parse) if paths else (None, None)
        return OpenFeed(feed, contract, lines, files_frame(spark, paths), staged)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(open_one, chosen))


def jobs_with_files(spark: SparkSession, manifest: DataFrame, contracts: DataFrame, landing_root: str) -> DataFrame:
    """``table_name`` of every enabled job that has files and a usable
    contract. Lists the files and reads none of them."""
    known = {name for name, contract in load_contracts(contracts).items() if contract.is_valid}
    jobs = {f.job_name for f in collect_feeds(manifest) if f.is_uniform and f.file_name in known and list_file_paths(spark, landing_root, f)}
    return spark.createDataFrame([(job,) for job in sorted(jobs)], "table_name string")


def close_feeds(spark: SparkSession, feeds: list[OpenFeed]) -> None:
    """Remove the staged lines of opened feeds. Call it once every
    DataFrame computed from them has been consumed or written."""
    for f in feeds:
        if f.staged is not None:
            remove_scratch(spark, f.staged)
            f.staged, f.lines = None, None


def union_all(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def _headers(f: OpenFeed) -> DataFrame:
    """``(file_path, header)`` of every listed file; null for an empty file."""
    first = f.lines.filter(F.col("line_no") == 1).select("file_path", header_text(F.col("line")).alias("header"))
    return f.files.join(first, "file_path", "left")


def header_check(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """Every file's header against its contract: one row per differing
    position (``file_path, position, actual, expected``)."""
    parts = []
    for f in feeds:
        if f.lines is None or f.contract is None:
            continue
        parts.append(header_differences(_headers(f), f.contract, f.feed.delimiter))
    return union_all(spark, parts, "file_path string, position int, actual string, expected string")


def header_drift(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """Per job and distinct header text: how many files carry it and
    whether it matches the contract."""
    parts = []
    for f in feeds:
        if f.lines is None or f.contract is None:
            continue
        headers = _headers(f)
        parts.append(headers.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
                     .select(F.lit(f.feed.job_name).alias("job_name"), "header", "files",
                             header_matches(F.col("header"), f.contract, f.feed.delimiter).alias("matches")))
    return union_all(spark, parts, "job_name string, header string, files bigint, matches boolean")


def value_checks(spark: SparkSession, feeds: list[OpenFeed], dates: bool) -> DataFrame:
    """Blank and unparseable counts per job and checked column: integer and
    decimal columns, or date columns when ``dates``."""
    parts = []
    for f in feeds:
        if not f.usable:
            continue
        profile = file_profile(f.lines, f.contract, f.feed.delimiter)
        parts.append(value_check_rows(profile, f.contract, f.feed.job_name, dates))
    return union_all(spark, parts, "job_name string, column_name string, blank bigint, unparseable bigint, failed boolean")


def all_rejected_rows(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """Rejected lines of every feed, with reasons."""
    parts = [rejected_rows(f.lines, f.contract, f.feed.delimiter, f.feed.job_name) for f in feeds if f.usable]
    return union_all(spark, parts, "job_name string, file_path string, line_no bigint, raw_line string, error_details string")


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejected line counts per job and reason."""
    return rejected.groupBy("job_name", "error_details").agg(F.count(F.lit(1)).alias("rows"))


def reconciliation(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """Per file: lines = 1 + blank + data and data = accepted + rejected."""
    parts = []
    for f in feeds:
        if not f.usable:
            continue
        p = file_profile(f.lines, f.contract, f.feed.delimiter)
        parts.append(p.select(F.lit(f.feed.job_name).alias("job_name"), "file_path", "lines", "blank", "data",
                              (F.col("data") - F.col("rejected")).alias("accepted"), "rejected"))
    return union_all(spark, parts, "job_name string, file_path string, lines bigint, blank bigint, data bigint, "
                                   "accepted bigint, rejected bigint")


def varchar_lengths(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """Per job and length-bounded column: values longer than the bound."""
    parts = []
    for f in feeds:
        if not f.usable:
            continue
        bounded = [c for c in f.contract.columns if c.max_length is not None]
        if not bounded:
            continue
        counts = typed_feed(f.lines, f.contract, f.feed.delimiter).agg(*over_length_counts(f.contract))
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("column_name"), F.lit(c.max_length).alias("max_length"),
                     F.col(f"`{c.name}`").alias("over_length")) for c in bounded]))
        parts.append(counts.select(stacked.alias("s")).select(
            F.lit(f.feed.job_name).alias("job_name"), "s.column_name",
            F.col("s.max_length").cast("int").alias("max_length"),
            F.col("s.over_length").cast("bigint").alias("over_length")))
    return union_all(spark, parts, "job_name string, column_name string, max_length int, over_length bigint")


def invalid_value_sample(spark: SparkSession, feeds: list[OpenFeed], per_column: int = 100) -> DataFrame:
    """Up to ``per_column`` offending values per job and checked column."""
    parts = [invalid_values(f.lines, f.contract, f.feed.delimiter, f.feed.job_name, per_column)
             for f in feeds if f.usable]
    return union_all(spark, parts, "job_name string, column_name string, rank int, value string")


def reject_samples(spark: SparkSession, feeds: list[OpenFeed], reject_root: str) -> DataFrame:
    """Write one reject sample file per feed with files, then read them all back."""
    parts = []
    for f in feeds:
        if not f.usable:
            continue
        path = f"{reject_root.rstrip('/')}/{f.feed.job_name}"
        write_reject_sample(rejected_rows(f.lines, f.contract, f.feed.delimiter, f.feed.job_name), path)
        parts.append(read_reject_sample(spark, path))
    return union_all(spark, parts, "job_name string, file_path string, line_no bigint, raw_line string, error_details string")


def feed_profiles(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """A profile of every column of each typed feed, for writing contracts and
    rules (see ``operators.profile.column_profile``)."""
    parts = [column_profile(typed_feed(f.lines, f.contract, f.feed.delimiter)).select(F.lit(f.feed.job_name).alias("job_name"), *PROFILE_COLUMNS)
             for f in feeds if f.usable]
    return union_all(spark, parts, "job_name string, position int, column_name string, rows bigint, nulls bigint, distinct_values bigint, "
                                   "min_value string, max_value string, top_value string, top_rows bigint, max_length int")


def join_columns(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """Which columns of different typed feeds hold the same values, for
    writing rules that join them (see ``operators.column_matches``)."""
    tables = {f.feed.job_name: typed_feed(f.lines, f.contract, f.feed.delimiter) for f in feeds if f.usable}
    if tables:
        return matching_columns(tables)
    return union_all(spark, [], "job_name string, position int, column_name string, other_job_name string, other_position int, other_column_name string, "
                                "distinct_values bigint, shared_values bigint, matched_rows bigint, joined_rows bigint")


def glob_matches(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """Per enabled feed, its matched files with their data line counts; a
    feed matching nothing gives one row with a null path."""
    parts = []
    for f in feeds:
        if f.lines is None:
            parts.append(spark.createDataFrame([(f.feed.job_name, None, 0)],
                                               "job_name string, file_path string, data_lines bigint"))
            continue
        counted = (with_fields(f.lines.select("file_path", "line_no", "line"), f.feed.delimiter)
                   .groupBy("file_path").agg(F.count_if("is_data").alias("data_lines")))
        parts.append(f.files.select("file_path").join(counted, "file_path", "left")
                     .select(F.lit(f.feed.job_name).alias("job_name"), "file_path",
                             F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines")))
    return union_all(spark, parts, "job_name string, file_path string, data_lines bigint")


def landing_calendar(spark: SparkSession, feeds: list[OpenFeed]) -> DataFrame:
    """Per feed and business date (the ``yyyymmdd`` after the file-name
    prefix): files landed, how many of them are re-sent copies (a ``_R<n>``
    before the extension) and their data lines. Missing or doubled days
    stand out; files without a date in their name have a null date."""
    parts = []
    for f in feeds:
        if f.lines is None:
            continue
        name = F.regexp_extract("file_path", r"[^/]*$", 0)
        per_file = (with_fields(f.lines.select("file_path", "line_no", "line"), f.feed.delimiter)
                    .groupBy("file_path").agg(F.count_if("is_data").alias("data_lines")))
        dated = (f.files.join(per_file, "file_path", "left")
                 .withColumn("business_date", F.try_to_date(F.regexp_extract(
                     name, rf"^{re.escape(f.feed.file_name)}_([0-9]{{8}})", 1), "yyyyMMdd"))
                 .withColumn("resent", name.rlike(r"_R[0-9]+\.[^.]*$")))
        parts.append(dated.groupBy("business_date").agg(
            F.count(F.lit(1)).alias("files"), F.count_if("resent").alias("resent_files"),
            F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"))
            .select(F.lit(f.feed.job_name).alias("job_name"), "business_date", "files", "resent_files", "data_lines"))
    return union_all(spark, parts, "job_name string, business_date date, files bigint, resent_files bigint, "
                                   "data_lines bigint")
