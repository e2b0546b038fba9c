"""Documents packed into training sequences of a fixed number of tokens.

Best fit in rounds that the whole cluster works on together. In each round
the documents left and the gaps of open sequences are ranged by size. A
sweep from small to large gives every gap the largest document that fits
and that no smaller gap takes, the way a closing bracket takes the last
open one; documents of equal size are told apart by rank. Then gaps shrink
and the next round begins. What the driver sees of a round is the number
of documents and gaps of each size, which the length of a sequence bounds.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadgate.llm.text_chunks import BATCH_CHARS, REMEMBERED, ChunkCache, balanced_arrays, split_words
from loadgate.llm.worker_memory import release_memory, releasing
from loadgate.session import scratch_path

#: Tokens in a sequence, and the token after each document.
SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Parts into which rows of one size are split for ranking.
SALTS = 16
_ITEM, _GAP, _PLACED = 0, 1, 2
#: Bytes of text that a worker splits at once, and words that the tokenizer gets at once,
#: since what it returns takes much more memory than their ids.
_AT_ONCE = BATCH_CHARS, 32_768
#: The same where workers release memory.
_LESS_AT_ONCE = 1_000_000, 4_096


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str, remembered: int = REMEMBERED, encoded: int = _AT_ONCE[1]) -> tuple[ChunkCache, tuple[str, ...]]:
    """This worker's memory of the token ids of so many words, as bytes of
    32-bit integers, and the strings that the tokenizer takes whole. So many
    words are ``encoded`` at once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())

    # ASCII letters need no more than lower case before the model gets them.
    plain = Tokenizer(tokenizer.model)

    def encode(words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), encoded):
            own = words[start : start + encoded]
            simple = [word.isascii() and word.isalpha() for word in own]
            lower = iter(plain.encode_batch_fast([word.lower() for word in compress(own, simple)], add_special_tokens=False))
            other = iter(tokenizer.encode_batch_fast([word for word, is_simple in zip(own, simple, strict=True) if not is_simple], add_special_tokens=False))
            for is_simple in simple:
                yield array("I", next(lower if is_simple else other).ids).tobytes()

    return ChunkCache(encode, remembered), whole


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, remembered: int = REMEMBERED, release: bool = False) -> DataFrame:
    """Documents as runs of at most ``capacity`` tokens.

    Each document is its tokens and a separator; a longer one is cut, and
    its last piece may be shorter. Returns ``doc_id``, ``piece`` (from 0),
    ``start``, ``length`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers). A null text counts as empty: one separator.
    A worker remembers the ids of so many distinct words, for its next tasks
    too unless it is to ``release`` them and the tokenizer after each. Then it
    also handles less text at once.
    """
    limit, encoded = _LESS_AT_ONCE if release else _AT_ONCE
    separator = np.array([SEPARATOR], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, whole = word_ids(tokenizer_file, remembered, encoded)
        for batch in batches:
            doc_ids, rows = batch.column("doc_id"), []
            current, parts = 0, []

            def close(row: int, parts: list[memoryview]) -> None:
                ids = b"".join([*parts, separator])
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    rows.append((row, piece, start // 4, len(own) // 4, zlib.crc32(own)))

            for first, texts in balanced_arrays(batch.column("text"), limit):
                words, places = split_words(texts, whole)
                distinct = words.dictionary.to_pylist()
                known = cache.values([distinct])
                # Arrow lays the ids of all words one after another.
                _, ends, ids = pa.array([known[word] for word in distinct], pa.large_binary()).take(words.indices).buffers()
                ends, ids = np.frombuffer(ends, dtype=np.int64)[places].tolist(), memoryview(ids or b"")
                for row, (start, end) in enumerate(pairwise(ends), first):
                    if row != current:
                        close(current, parts)
                        current, parts = row, []
                    parts.append(ids[start:end])
                if release:
                    release_memory()
            if batch.num_rows:
                close(current, parts)
                row, piece, start, length, crc = (pa.array(column) for column in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([doc_ids.take(row), piece.cast("int32"), start, length, crc], ["doc_id", "piece", "start", "length", "ids_crc32"])
        if release:
            word_ids.cache_clear()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(cut) if release else cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _sweep(items: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts by size of the documents and gaps that a sweep leaves."""
    waiting: list[list[int]] = []
    rest = np.zeros_like(gaps)
    for size, (new, free) in enumerate(zip(items.tolist(), gaps.tolist(), strict=True)):
        if new:
            waiting.append([size, new])
        while free and waiting:
            taken = min(free, waiting[-1][1])
            rest[size - waiting[-1][0]] += taken
            free -= taken
            waiting[-1][1] -= taken
            if not waiting[-1][1]:
                waiting.pop()
        rest[size] += free
    left = np.zeros_like(items)
    for size, n in waiting:
        left[size] = n
    return left, rest


def _round_plan(counts: pd.DataFrame, capacity: int) -> tuple[pd.DataFrame, int, int]:
    """What a row needs to know in a round, by its kind, size and salt:
    ``first`` (rank of the salt's first row among those of its size),
    ``opened`` (so many documents of this size open sequences of their own),
    ``level`` (bracket depth at rank 0) and ``own_level`` (that of the gap
    beside the first document that opens a sequence).

    Also returns, for the next round, the size of the largest document left
    and into how many slots of that size a gap should be split, so that
    many small documents can enter one sequence at once.
    """
    counts = counts.sort_values(["kind", "size", "salt"]).reset_index(drop=True)
    counts["first"] = counts.groupby(["kind", "size"])["n"].cumsum() - counts["n"]
    items, gaps = (np.bincount(own["size"], own["n"], capacity + 1).astype(np.int64)
                   for own in (counts[counts["kind"] == kind] for kind in (_ITEM, _GAP)))
    sizes = np.arange(capacity + 1)
    # New sequences: for documents over half a sequence, for what exceeds all
    # gaps together, and for documents that no gap could take any more.
    left, rest = _sweep(items, gaps)
    stranded = left[np.flatnonzero(rest).max(initial=0) + 1 :]
    lacking = max(int((items - gaps) @ sizes), int(stranded @ sizes[len(sizes) - len(stranded) :]))
    opening = max(-(-lacking // capacity), int(items[capacity // 2 + 1 :].sum()))
    larger = items[::-1].cumsum()[::-1] - items
    opened = np.clip(opening - larger, 0, items)
    waiting, open_gaps = items - opened, gaps + opened[::-1]
    below = np.concatenate([[0], np.cumsum(waiting - open_gaps)[:-1]])
    counts["opened"] = np.where(counts["kind"] == _ITEM, opened[counts["size"]], 0)
    counts["level"] = np.where(counts["kind"] == _ITEM, (below - opened + 1)[counts["size"]], (below + waiting)[counts["size"]])
    counts["own_level"] = (below + waiting - gaps)[capacity - counts["size"]]
    left, rest = _sweep(waiting, open_gaps)
    largest = int(np.flatnonzero(left).max(initial=0))
    return counts.drop(columns="n"), largest, -(-int(left.sum()) // max(1, int(rest[largest:].sum())))


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign items of ``length`` 1 to ``capacity`` to sequences.

    ``items`` has a unique ``item`` (long) per row. Returns ``item`` and
    ``sequence_id``, the item that opened the sequence. Each round's rows
    are written to the shared scratch folder.
    """
    spark = items.sparkSession
    full = items.where(F.col("length") == capacity).select("item", F.col("item").alias("sequence_id"))
    state = items.where(F.col("length") < capacity).select(F.lit(_ITEM).alias("kind"), F.col("item").alias("id"), F.col("length").cast("int").alias("size"))
    rounds: list[str] = []
    while True:
        state = state.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS)))
        counts = state.groupBy("kind", "size", "salt").agg(F.count("*").alias("n")).toPandas()
        if not (counts["kind"] == _ITEM).any():
            break
        # At most one row per kind, size and salt, whatever the number of documents.
        known, largest, slots = _round_plan(counts, capacity)
        rank = F.row_number().over(Window.partitionBy("kind", "size", "salt").orderBy("id")) - 1
        ranked = (state.withColumn("nth", rank).join(F.broadcast(spark.createDataFrame(known)), ["kind", "size", "salt"])
                  .withColumn("nth", F.col("nth") + F.col("first"))
                  .withColumn("opens", (F.col("kind") == _ITEM) & (F.col("nth") < F.col("opened")))
                  .select("id", "opens",
                          F.when(F.col("opens"), _GAP).otherwise(F.col("kind")).alias("kind"),
                          F.when(F.col("opens"), capacity - F.col("size")).otherwise(F.col("size")).alias("size"),
                          F.when(F.col("opens"), F.col("own_level") - F.col("nth"))
                          .when(F.col("kind") == _ITEM, F.col("level") + F.col("nth"))
                          .otherwise(F.col("level") - F.col("nth")).alias("level")))
        # A level holds at most one document and one gap of each size, by turns.
        level = Window.partitionBy("level").orderBy("size", "kind")
        swept = ranked.withColumns({"gap": F.lead(F.struct("kind", "id")).over(level), "item": F.lag(F.struct("kind", "size")).over(level)})
        taken = F.coalesce(F.col("gap.kind") == _GAP, F.lit(False))
        rest = F.col("size") - F.when(F.col("item.kind") == _ITEM, F.col("item.size")).otherwise(0)

        def row(kind: int, size: Column, sequence: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), F.col("id"), size.cast("int").alias("size"), sequence.cast("long").alias("sequence_id"))

        none = F.lit(None)
        after = F.when(F.col("kind") == _ITEM, F.array(
            F.when(taken, row(_PLACED, none, F.col("gap.id"))).otherwise(row(_ITEM, F.col("size"), none)),
        )).otherwise(F.array(
            F.when(F.col("opens"), row(_PLACED, none, F.col("id"))),
            F.when(rest > 0, row(_GAP, rest, none))))
        rounds.append(scratch_path(spark, "packing"))
        swept.select(F.inline(F.array_compact(after))).write.parquet(rounds[-1])
        last = spark.read.parquet(rounds[-1]).select("kind", "id", "size")
        if not largest:
            break
        slot = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.lit(slots), F.floor(F.col("size") / largest).cast("int")))))
        gaps = (last.where(F.col("kind") == _GAP).groupBy("kind", "id").agg(F.sum("size").cast("int").alias("size")).withColumn("slot", slot)
                .withColumn("size", F.when(F.col("slot") > 1, largest).otherwise(
                    F.col("size") - largest * F.greatest(F.lit(0), F.least(F.lit(slots), F.floor(F.col("size") / largest)) - 1)).cast("int"))
                .drop("slot"))
        state = last.where(F.col("kind") == _ITEM).union(gaps)
    if not rounds:
        return full
    placed = spark.read.parquet(*rounds).where(F.col("kind") == _PLACED)
    return full.union(placed.select(F.col("id").alias("item"), "sequence_id"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, remembered: int = REMEMBERED, release: bool = False) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and pack them: the columns of
    ``token_pieces`` with ``sequence_id`` and ``offset``. Pieces of a sequence
    follow each other from offset 0 without a gap. Where workers also run other
    jobs, ``release`` frees the tokenizer's memory after each task."""
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "pieces")
    token_pieces(documents, tokenizer_file, capacity, remembered, release).withColumn("item", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    before = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(pack(pieces.select("item", "length"), capacity), "item")
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("item"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece
    with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
