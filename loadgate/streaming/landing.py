"""Continuous loading of a feed's files as they land.

A Structured Streaming file source watches the feed's file pattern and
gives each micro-batch the names of new files, whose lines are then staged
as for any load. Every file is validated on its own as a validated load
checks a feed: header, field counts, numbers and dates. Then, per batch:

* typed rows of passing files are written to ``<out>/published/batch_id=<n>``;
* every line of a failing file, with its reject reason, goes to
  ``<out>/quarantine/batch_id=<n>`` and the file's reasons to
  ``<out>/quarantine_reasons/batch_id=<n>``;
* one status row per file goes to ``<out>/status/batch_id=<n>``.

Every write replaces its batch's folder, and the source logs each batch's
files before running it, so a restart replays an unfinished batch into
the same folders: no repeats and no gaps. Source files are left in place.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadgate.operators.contracts import Contract
from loadgate.operators.validate import checked_columns, file_profile, header_matches
from loadgate.session import remove_scratch, scratch_path
from loadgate.sources.delimited import parser, typed_feed, with_parsed
from loadgate.sources.landing import FeedSpec, glob_escape, logical_path_text, stage_lines

STATUS_SCHEMA = "file_path string, rows_read bigint, status string, rows_published bigint"
PUBLISHED = "Published"
QUARANTINED = "Quarantined"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_passes(contract: Contract, delimiter: str):
    """Per-file pass condition over a file profile."""
    ok = header_matches(F.col("header"), contract, delimiter) & (F.col("wrong_count") == 0)
    for c in checked_columns(contract):
        ok = ok & (F.col(f"blank_{c.position}") == 0) & (F.col(f"bad_{c.position}") == 0)
    return F.coalesce(ok, F.lit(False))


def _process_batch(spark: SparkSession, contract: Contract, feed: FeedSpec, landing_root: str,
                   out_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        # A trigger takes a bounded number of files, some of which Spark may name twice.
        uris = [r.uri for r in batch.distinct().collect()]
        staged, lines = stage_lines(spark, landing_root, [glob_escape(unquote(u)) for u in uris],
                                    parser(contract, feed.delimiter))
        profiled = scratch_path(spark, "profile")
        try:
            # Stored, since the status and the reasons of files both come from it.
            (file_profile(lines, contract, feed.delimiter).withColumn("passed", file_passes(contract, feed.delimiter))
             .write.parquet(profiled))
            load(lines, spark.read.parquet(profiled), batch_id)
        finally:
            remove_scratch(spark, profiled)
            remove_scratch(spark, staged)

    def load(lines: DataFrame, profile: DataFrame, batch_id: int) -> None:
        status = profile.select(
            "file_path", F.col("data").alias("rows_read"),
            F.when(F.col("passed"), F.lit(PUBLISHED)).otherwise(F.lit(QUARANTINED)).alias("status"),
            F.when(F.col("passed"), F.col("data")).otherwise(F.lit(0)).cast("bigint").alias("rows_published"))
        status.write.mode("overwrite").parquet(f"{out_root}/status/batch_id={batch_id}")
        passed = profile.filter("passed").select("file_path")
        failed = profile.filter(~F.col("passed")).select("file_path")
        (typed_feed(lines.join(F.broadcast(passed), "file_path"), contract, feed.delimiter)
         .write.mode("overwrite").parquet(f"{out_root}/published/batch_id={batch_id}"))
        quarantined = with_parsed(lines.join(F.broadcast(failed), "file_path"), contract, feed.delimiter)
        (quarantined.select("file_path", "line_no", "line",
                            F.when(F.col("is_data"), F.col("error_details")).alias("error_details"))
         .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}"))
        (profile.filter(~F.col("passed")).select("file_path", F.explode(file_reasons(contract, feed.delimiter))
                                                  .alias("reason"))
         .write.mode("overwrite").parquet(f"{out_root}/quarantine_reasons/batch_id={batch_id}"))
    return run


def file_reasons(contract: Contract, delimiter: str):
    """Why a file failed, from its profile row: a header differing from
    the contract, lines with a wrong field count, and blank or unparseable
    values per checked column."""
    m = len(contract.columns)
    reasons = [
        F.when(~header_matches(F.col("header"), contract, delimiter),
               F.concat(F.lit("header differs from the contract: "), F.coalesce(F.col("header"), F.lit("(none)")))),
        F.when(F.col("wrong_count") > 0,
               F.format_string(f"%d data lines have a field count other than {m}", F.col("wrong_count"))),
    ]
    for c in checked_columns(contract):
        b, u = F.col(f"blank_{c.position}"), F.col(f"bad_{c.position}")
        reasons.append(F.when((b + u) > 0, F.format_string(f"{c.name}: %d blank, %d unparseable", b, u)))
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def start_landing_stream(spark: SparkSession, feed: FeedSpec, contract: Contract, landing_root: str,
                         out_root: str, checkpoint: str, max_files_per_trigger: int = 1000,
                         available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Start the stream over ``feed``'s files under ``landing_root``.

    With ``available_now`` the query processes every file present and
    stops; otherwise it keeps watching, starting a micro-batch of up to
    ``max_files_per_trigger`` files every ``interval``. ``checkpoint`` holds the stream's progress and must be in
    shared storage.
    """
    if not contract.is_valid:
        raise ValueError(f"contract {contract.name} has unknown types")
    source = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .load(feed.glob(landing_root))
              .select(F.col("_metadata.file_path").alias("uri")))
    writer = (source.writeStream
              .foreachBatch(_process_batch(spark, contract, feed, landing_root, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_status(spark: SparkSession, out_root: str, feed: FeedSpec, landing_root: str) -> DataFrame:
    """One row per processed file: rows read, status and rows published.

    Streams pass over files without any byte; those that lie in the landing
    folder now are listed here as quarantined, since they have no header.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(feed.glob(landing_root))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    empty = [(logical_path_text(f.getPath().toUri().getRawPath(), landing_root), 0, QUARANTINED, 0) for f in found if f.getLen() == 0]
    status = spark.createDataFrame(empty, STATUS_SCHEMA)
    try:
        return status.union(spark.read.parquet(f"{out_root}/status").select(*status.columns))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return status


def published_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The published table: typed rows of every published file."""
    return spark.read.parquet(f"{out_root}/published").drop("batch_id")
