"""Landed files: feed specs, file listing and numbered lines.

A feed is every file directly in ``source_directory`` whose name starts
with ``file_name`` and ends with ``.`` + ``file_type``. A job may have several
such patterns, whose files form one feed. Directories in the
manifest are logical (``/landing/...``); a deployment maps them onto
storage with ``landing_root`` (a local folder, ``hdfs://...``,
``s3a://...``). Reported paths are the logical ones.

``read_lines`` reads files once with Spark's text source (``\\n`` ends a
line, so a CRLF file keeps its ``\\r``; a leading UTF-8 byte-order mark
is dropped by the line reader), stages the lines as Parquet in
the shared scratch folder, and numbers them per file without a window
over whole files: each input split gets its line count, splits of a file
are summed in order, and a line's number is its split's offset plus its
position in the split. The offset table has one row per split.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from loadgate.session import join_small, scratch_path

FILES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType(), False)])

# Largest split table broadcast without counting it first. Its rows carry
# the file URI (about 150 bytes each), so a million splits is ~150 MB; at
# 128 MB per split that covers 128 TB of text in one read.
SPLIT_BROADCAST_MAX_ROWS = 1_000_000


@dataclass(frozen=True)
class FeedSpec:
    """Where a job's files land and how to read them: one manifest row, and
    ``others``, the job's further rows."""

    batch_name: str
    job_name: str
    source_directory: str
    file_name: str
    file_type: str
    delimiter: str
    others: tuple[FeedSpec, ...] = ()

    @property
    def is_uniform(self) -> bool:
        """Whether all patterns share a contract and a delimiter, as one feed must."""
        return all((other.file_name, other.delimiter) == (self.file_name, self.delimiter) for other in self.others)

    @property
    def pattern_text(self) -> str:
        """The feed's file patterns as reported: ``dir/prefix*.ext``, joined by commas."""
        return ", ".join(f"{f.source_directory.rstrip('/')}/{f.file_name}*.{f.file_type}" for f in (self, *self.others))

    def glob(self, landing_root: str) -> str:
        """Hadoop glob of the feed's files under ``landing_root``."""
        own = [f"{glob_escape(f.source_directory.rstrip('/'))}/{glob_escape(f.file_name)}*.{glob_escape(f.file_type)}" for f in (self, *self.others)]
        return landing_root.rstrip("/") + (own[0] if len(own) == 1 else "{" + ",".join(own) + "}")


def glob_escape(text: str) -> str:
    """A path in which glob characters stand for themselves."""
    out = []
    for ch in text:
        if ch in "{},[]*?\\":
            out.append("\\")
        out.append(ch)
    return "".join(out)


def collect_feeds(manifest: DataFrame, batch_names: list[str] | None = None) -> list[FeedSpec]:
    """Enabled feeds as specs on the driver (the manifest is a control
    table), sorted by batch and job. All patterns of a job form one feed,
    whichever of the chosen batches list them; exact repeats count once."""
    feeds = manifest.filter(F.col("flag") == 1).select(
        "batch_name", "job_name", "source_directory", "file_name", "file_type",
        F.coalesce(F.col("delimiter"), F.lit("|")).alias("delimiter"))
    if batch_names is not None:
        feeds = feeds.filter(F.col("batch_name").isin(list(batch_names)))
    specs = sorted({FeedSpec(*r) for r in feeds.collect()}, key=lambda f: (f.job_name, f.source_directory, f.file_name, f.file_type, f.delimiter))
    jobs: dict[str, dict[FeedSpec, None]] = {}
    for spec in specs:
        jobs.setdefault(spec.job_name, {})[replace(spec, batch_name="")] = None
    wanted = sorted({(spec.batch_name, spec.job_name) for spec in specs})
    return [replace(first, batch_name=batch, others=tuple(others)) for batch, job in wanted for first, *others in [jobs[job]]]


def logical_path(uri: Column, landing_root: str) -> Column:
    """The path of a file URI relative to ``landing_root``, with a leading ``/``."""
    root_path = urlparse(landing_root).path.rstrip("/")
    path = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.startswith(root_path + "/"), F.substring(path, len(root_path) + 1, 1 << 30)).otherwise(path)


def logical_path_text(uri: str, landing_root: str) -> str:
    """``logical_path`` for one URI on the driver."""
    root_path = urlparse(landing_root).path.rstrip("/")
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "", unquote(uri))
    return path[len(root_path):] if path.startswith(root_path + "/") else path


def list_file_paths(spark: SparkSession, landing_root: str, feed: FeedSpec) -> list[str]:
    """Logical paths of the feed's files, empty files included; empty when
    nothing matches.

    The listing is the file index Spark builds for any file scan (held on
    the driver, listed in parallel for many folders); no content is read
    and no job runs.
    """
    try:
        uris = spark.read.format("binaryFile").load(feed.glob(landing_root)).inputFiles()
    except AnalysisException:
        uris = []
    return sorted(logical_path_text(u, landing_root) for u in uris)


def files_frame(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_path)`` rows of a listing."""
    return spark.createDataFrame([(p,) for p in paths], FILES_SCHEMA)


def list_files(spark: SparkSession, landing_root: str, feed: FeedSpec) -> DataFrame:
    """The feed's files as ``(file_path)`` rows (see ``list_file_paths``)."""
    return files_frame(spark, list_file_paths(spark, landing_root, feed))


def read_lines(spark: SparkSession, landing_root: str, paths: str | list[str], parse=None) -> DataFrame:
    """Every line of the files at ``paths``; see ``stage_lines``."""
    return stage_lines(spark, landing_root, paths, parse)[1]


def stage_lines(spark: SparkSession, landing_root: str, paths: str | list[str],
                parse=None) -> tuple[str, DataFrame]:
    """Every line of the files at ``paths`` as ``(file_path, line_no, line)``,
    with the folder it is staged in.

    ``line_no`` is 1-based within each file. The text is read once and
    staged as Parquet in the shared scratch folder, so later passes
    (checks, reject samples, publishing) read columns, not text, and a
    lost executor never forces the text to be read again. ``parse``, a
    function adding columns computed from ``line`` alone, runs in that
    same pass and its columns are staged too.
    """
    raw = (spark.read.format("text").option("lineSep", "\n").load(paths)
           .select(F.col("_metadata.file_path").alias("uri"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("rid"),
                   F.col("value").alias("line")))
    if parse is not None:
        raw = parse(raw)
    # Each input split is one (file, block); splits of a file beyond its
    # first fill a scan partition, so files + partitions bounds the splits.
    max_splits = len(raw.inputFiles()) + raw.rdd.getNumPartitions()
    staged_path = scratch_path(spark, "lines")
    raw.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    # The split table is small and every later pass needs it: write it once
    # (a folder starting with "_" is not part of the staged table).
    split_offsets(staged, landing_root).write.parquet(f"{staged_path}/_splits")
    splits = spark.read.parquet(f"{staged_path}/_splits")
    return staged_path, number_lines(staged, landing_root, max_splits, splits)


def split_offsets(staged: DataFrame, landing_root: str) -> DataFrame:
    """One row per input split: ``uri, block, file_path, first_rid, offset``.
    Paths are made here, once per split instead of once per line.

    Row ids are consecutive within an input split, so a split's first id
    and line count are enough; a running sum over a file's splits gives
    each split's offset (lines before it in the file)."""
    splits = staged.groupBy("uri", "block").agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select("uri", "block", logical_path(F.col("uri"), landing_root).alias("file_path"), "first_rid", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))


def number_lines(staged: DataFrame, landing_root: str, max_splits: int | None = None,
                 splits: DataFrame | None = None) -> DataFrame:
    """Line numbers from staged ``(uri, block, rid, line)`` rows, joined
    with the split table (computed here unless given). The split table is
    broadcast when ``max_splits`` (an upper bound on its rows) allows,
    else its rows are counted first."""
    if splits is None:
        splits = split_offsets(staged, landing_root)
    if max_splits is not None and max_splits <= SPLIT_BROADCAST_MAX_ROWS:
        numbered = staged.join(F.broadcast(splits), ["uri", "block"])
    else:
        numbered = join_small(staged, splits, ["uri", "block"], max_rows=SPLIT_BROADCAST_MAX_ROWS)
    extra = [c for c in staged.columns if c not in ("uri", "block", "rid", "line")]
    return numbered.select(
        "file_path",
        (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
        F.col("line"),
        *extra,
    )
