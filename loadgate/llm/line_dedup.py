"""Lines repeated across documents, exactly or but for one word.

Two lines are within one word of each other (inserted, dropped or replaced)
if and only if deleting a word from one or both can make them equal. Every
line therefore emits a hash of itself and of each variant that lacks a
word, and equal hashes join. A variant that stands for a replacement also
carries the place of its missing word, so all lines that share it are
within one word of each other, and comparing each with the earliest of them
is enough: no group of lines is ever paired with itself.

A line close to another one shares the first or the last half of its words
with it. Lines that share no half with any other are spared the variants, and
so are short lines, which only equal lines repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.word_hashes import RunHashes, hash_words, mixed
from loadgate.llm.worker_memory import releasing
from loadgate.session import scratch_path

#: Lines with fewer words repeat equal lines only: one word makes up too much of them.
MIN_WORDS = 8
#: Characters of text handled at once; a longer text is handled alone.
BATCH_CHARS = 500_000
_ITSELF, _SHORTER, _REPLACED = 0, 1, 2
_HALVES = ("head", "tail", "shorter_head", "shorter_tail")


def _line_words(texts: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number (from 0) and word count of each line of the texts that has
    a word, and the hashes of all their words, one line after another."""
    encoded = [text.encode("utf-8") for _, text in texts]
    joined = b"\n".join(encoded)
    words, starts = hash_words(joined)
    line_ends = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == ord("\n"))
    lines, counts = np.unique(np.searchsorted(line_ends, starts), return_counts=True)
    # Lines count on from one text to the next.
    begins = np.cumsum([0, *[len(text) + 1 for text in encoded[:-1]]])
    firsts = np.searchsorted(line_ends, begins)
    own = np.searchsorted(firsts, lines, side="right") - 1
    return np.array([row for row, _ in texts], dtype=np.int64)[own], (lines - firsts[own]).astype(np.int32), counts, words


def _line_hashes(runs: RunHashes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of lines that begin at so many words and have so many."""
    return mixed(runs.of(starts, starts + counts) + counts.astype(np.uint64))


def _whole_texts(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """Texts with their rows, together until they reach ``BATCH_CHARS``."""
    batch, size = [], 0
    for row, text in enumerate(texts):
        batch.append((row, text.as_py() or ""))
        size += len(batch[-1][1])
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def line_keys(documents: DataFrame) -> DataFrame:
    """A row per line with a word: ``doc_id``, ``line_no``, ``line`` (a hash of
    its words) and hashes of its halves, both as they are and as a line with
    one word less would have them; null in lines of fewer than ``MIN_WORDS``
    words."""

    @releasing
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _whole_texts(batch.column("text")):
                rows, numbers, counts, words = _line_words(texts)
                runs, ends = RunHashes(words), np.cumsum(counts)
                starts = ends - counts
                line, halves = _line_hashes(runs, starts, counts), []
                for total in (counts, counts - 1):
                    half, tag = total // 2, (2 * total).astype(np.uint64)
                    halves += [mixed(runs.of(starts, starts + half) + tag), mixed(runs.of(ends - (total - half), ends) + tag + np.uint64(1))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(numbers), pa.array(line.view(np.int64)),
                                                  *[pa.array(x.view(np.int64), mask=counts < MIN_WORDS) for x in halves]],
                                                 ["doc_id", "line_no", "line", *_HALVES])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        keys, "doc_id long, line_no int, line long, " + ", ".join(f"{half} long" for half in _HALVES))


def _variants(lines: DataFrame) -> DataFrame:
    """``line``, ``place``, and a row per ``key`` of it and its variants."""

    @releasing
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column("words")[i].values.to_numpy().view(np.uint64)
                n, runs = len(words), RunHashes(words)
                at = np.arange(n)
                # Within equal words it does not matter which one is missing: the first stands for all.
                at = at[np.concatenate([[True], words[1:] != words[:-1]])]
                lacking = runs.joined(runs.of(np.zeros_like(at), at), at, runs.of(at + 1, np.full_like(at, n)))
                replaced = mixed(runs.joined(runs.of(np.zeros(n, int), np.arange(n)), np.arange(n), runs.of(np.arange(1, n + 1), np.full(n, n))) + np.arange(1, n + 1).astype(np.uint64))
                keys = np.concatenate([runs.of(np.array([0]), np.array([n])), lacking, replaced])
                kinds = np.repeat(np.array([_ITSELF, _SHORTER, _REPLACED], dtype=np.int32), [1, len(at), n])
                row = pa.array(np.full(len(keys), i))
                yield pa.RecordBatch.from_arrays([batch.column("line").take(row), batch.column("place").take(row), pa.array(keys.view(np.int64)), pa.array(kinds)], ["line", "place", "key", "kind"])

    return lines.select("line", "place", "words").mapInArrow(emit, "line long, place struct<doc_id:long,line_no:int>, key long, kind int")


def _within_one_word(a: Column | str, b: Column | str) -> Column:
    """Whether two word lists have an edit distance of at most one: what
    they share at the front and at the back leaves at most one word."""

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right, strict=True):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            n = min(len(x), len(y))
            front = int(np.argmax(np.append(x[:n] != y[:n], True)))
            back = int(np.argmax(np.append(x[::-1][:n] != y[::-1][:n], True)))
            found.append(max(len(x), len(y)) - min(n, front + back) <= 1)
        return pa.array(found)

    return close(a, b)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of each line that an earlier line
    equals or comes within one word of.

    Lines are the parts of ``text`` between line feeds, compared by their
    words; earlier is by ``doc_id`` and then place. Lines of fewer than
    ``MIN_WORDS`` words repeat equal lines only, and lines without a word
    nothing. Rows with the same ``doc_id`` count as one document.
    """
    spark = documents.sparkSession

    def stored(kind: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := scratch_path(spark, kind))
        return spark.read.parquet(path)

    lines = stored("lines", line_keys(documents))
    place = F.struct("doc_id", "line_no")
    distinct = stored("distinct-lines", lines.groupBy("line").agg(F.min(place).alias("place"), *[F.first(half).alias(half) for half in _HALVES]))
    halves = distinct.where(F.col(_HALVES[0]).isNotNull()).select("line", "place", F.explode(F.array(*_HALVES)).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least != most").select("half")
    wanted = (halves.join(shared, "half", "left_semi").select("line", "place").distinct()
              .groupBy("place.doc_id").agg(F.collect_list(F.struct("place.line_no", "line")).alias("wanted")))

    @releasing
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(*(batch.column(c) for c in ("doc_id", "text", "wanted")), strict=True):
                _, numbers, counts, words = _line_words([(0, text.as_py())])
                starts = np.cumsum(counts) - counts
                hashes = _line_hashes(RunHashes(words), starts, counts).view(np.int64)
                # Rows may share an id: only the text that holds the line there counts.
                wanted = {(x["line_no"], x["line"]) for x in own.as_py()}
                found = [i for i, place in enumerate(zip(numbers.tolist(), hashes.tolist(), strict=True)) if place in wanted]
                places = [{"doc_id": doc_id.as_py(), "line_no": numbers[i]} for i in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[found]), pa.array(places, pa.struct({"doc_id": pa.int64(), "line_no": pa.int32()})),
                     pa.array([words[starts[i] : starts[i] + counts[i]].view(np.int64) for i in found], pa.list_(pa.int64()))], ["line", "place", "words"])

    # Rows that repeat give the same lines again, which does no harm below.
    compared = stored("compared-lines", documents.where("text is not null").select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
                      .mapInArrow(fetch, "line long, place struct<doc_id:long,line_no:int>, words array<long>"))
    variants = stored("line-variants", _variants(compared))
    known = F.struct("place", "line")
    earliest = variants.groupBy("key").agg(
        *[F.min(F.when(F.col("kind") == kind, known)).alias(f"of_{kind}") for kind in (_ITSELF, _SHORTER, _REPLACED)],
        F.min("line").alias("least"), F.max("line").alias("most")).where("least != most")
    partner = (F.when(F.col("kind") == _ITSELF, F.col(f"of_{_SHORTER}")).when(F.col("kind") == _SHORTER, F.col(f"of_{_ITSELF}"))
               .otherwise(F.col(f"of_{_REPLACED}")))
    pairs = (variants.join(earliest, "key").select("line", "place", partner.alias("partner"))
             .where("partner.place < place").select("line", F.col("partner.line").alias("partner")).distinct())
    near = (pairs.join(compared.select("line", "words"), "line")
            .join(compared.select(F.col("line").alias("partner"), F.col("words").alias("partner_words")), "partner")
            .where(_within_one_word("words", "partner_words")).select("line").distinct())
    kept = distinct.select("line", "place").join(near, "line", "left_anti")
    # Joined by place as well, so that a line found everywhere is spread over all tasks.
    return lines.select("line", place.alias("place")).join(kept, ["line", "place"], "left_anti").select("place.*")


def without_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` with the given lines (``doc_id``, ``line_no``) taken out
    of ``text``; all other columns are kept as they are."""
    gone = repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    # Within a struct, no column of the table can clash with those added here.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), "doc_id").join(gone, "doc_id", "left")
    left = F.filter(F.split("document.text", "\n", -1), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(F.array_join(left, "\n"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns])


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of every document: one row per row of ``documents``
    with ``doc_id``, ``n_removed`` and ``removed_lines``, the sorted numbers
    (from 0) of its lines that an earlier line repeats."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    return (documents.select("doc_id").join(gone, "doc_id", "left")
            .select("doc_id", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))
