"""Byte strings that occur more than once in a table of documents.

Every window of 200 bytes is assigned to an anchor inside it, the place of
the smallest hash near its start, so equal windows have equal anchors.
Windows with the same anchor form one fragment of text. Fragments whose
bytes after the anchor occur nowhere else are done; so are those that occur
twice as a whole. The others are compared by the suffixes that begin at
their anchors:

* fragments with a common beginning meet in one task, as shards of sorted
  suffixes, each with its Burrows-Wheeler column, the bytes before them;
* the shards are merged by refining their interleave: each round reads the
  next symbol of the suffixes that are still in one block with others, keeps
  their order otherwise, and notes the common prefix where neighbours part;
* stepping back through the column, byte by byte, turns common prefixes of
  suffixes into repeated windows, without sorting the longer suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.word_hashes import RunHashes, mixed
from loadgate.session import scratch_path

#: Bytes of a string that may occur only once.
WINDOW = 200
#: An anchor lies at one of the first so many places of its windows; the
#: bytes from there to the end of the last one are in all of them.
ANCHOR_PLACES = 160
KEY_BYTES = WINDOW - ANCHOR_PLACES
#: Fragments with a common beginning that one task merges. Larger groups are
#: split, and what their parts can't settle alone is counted across them.
GROUP_FRAGMENTS = 50_000
#: Fragments merged at once, and suffixes in a shard.
BATCH_FRAGMENTS = 100_000
SHARD = 4096
_BLOCK = 1 << 17
_GRAM = 8
_OF_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def window_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each run of windows
    with a common anchor, in the order of the text."""
    found = []
    for start in range(0, len(data) - WINDOW + 1, _BLOCK):
        part = data[start : start + _BLOCK + WINDOW - 1]
        n = len(part) - _GRAM + 1
        grams = np.empty(n, dtype=np.uint64)
        for i in range(_GRAM):
            own = grams[i::_GRAM]
            own[:] = np.frombuffer(part, dtype="<u8", offset=i, count=len(own))
        # Hash above, place below: the smallest is the leftmost of the smallest hashes.
        least = mixed(grams) >> np.uint64(24) << np.uint64(24) | np.arange(n, dtype=np.uint64)
        width = 1
        while width < ANCHOR_PLACES:
            step = min(width, ANCHOR_PLACES - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least[: len(part) - WINDOW + 1] & np.uint64(2**24 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        found.append((anchors[first] + start, first + start, np.diff(first, append=len(anchors))))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def fragments(documents: DataFrame) -> DataFrame:
    """A row per run of windows: ``row``, ``anchor``, ``first``, ``windows``,
    ``key`` (hash of the bytes at the anchor) and ``fragment`` (of all)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text"), strict=True):
                data = (text.as_py() or "").encode("utf-8")
                anchor, first, windows = window_runs(data)
                if len(anchor):
                    runs = RunHashes(_OF_BYTE[np.frombuffer(data, dtype=np.uint8)])
                    key = mixed(runs.of(anchor, anchor + KEY_BYTES))
                    whole = mixed(runs.of(first, first + windows + WINDOW - 1) + mixed((anchor - first << 10 | windows).astype(np.uint64)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(anchor), row.as_py())), *[pa.array(x) for x in (anchor, first, windows.astype(np.int32), key.view(np.int64), whole.view(np.int64))]],
                        ["row", "anchor", "first", "windows", "key", "fragment"])

    return documents.select("row", "text").mapInArrow(cut, "row long, anchor long, first long, windows int, key long, fragment long")


def merge_shards(suffixes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by group and bytes, and the common prefix, in
    bytes, of each with the one before it (-1 at the start of a group).

    ``suffixes`` is a matrix of big-endian 8-byte symbols. Shards of suffixes
    are sorted by their first symbol; their interleave is then refined
    symbol by symbol until every suffix is told apart or ends.
    """
    shards = [start + np.lexsort((suffixes[start : start + SHARD, 0], groups[start : start + SHARD])) for start in range(0, len(groups), SHARD)]
    order = np.concatenate(shards)
    order = order[np.argsort(groups[order], kind="stable")]
    common = np.where(np.diff(groups[order], prepend=-1) != 0, -1, suffixes.shape[1] * 8)
    active = np.arange(len(order))
    for depth in range(suffixes.shape[1]):
        # Only blocks of two or more suffixes go on.
        heads = common[active] < suffixes.shape[1] * 8
        active = active[~heads | np.append(~heads[1:], False)]
        if not len(active):
            break
        block = np.cumsum(common[active] < suffixes.shape[1] * 8)
        symbol = suffixes[order[active], depth]
        refined = np.lexsort((symbol, block))
        order[active], symbol = order[active][refined], symbol[refined]
        parted = np.flatnonzero((np.diff(symbol) != 0) & (np.diff(block) == 0)) + 1
        differing = symbol[parted] ^ symbol[parted - 1]
        equal_bytes = 7 - np.floor(np.log2(np.maximum(differing >> np.uint64(1), np.uint64(1)).astype(np.float64)) + (differing > 1)).astype(np.int64) // 8
        common[active[parted]] = 8 * depth + equal_bytes
    return order, common


def repeated_windows(before: np.ndarray, after: np.ndarray, groups: np.ndarray, reach: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which windows of distinct fragments occur in more than one of them.

    ``before`` holds the bytes before each anchor, last first, ``after`` those
    from it on; the windows of a fragment begin ``reach`` bytes before the
    anchor and at the following ``windows`` - 1 places. Returns a matrix of
    fragments and distances from a window's start to the anchor.
    """
    order, common = merge_shards(after, groups)
    found = np.zeros((len(groups), ANCHOR_PLACES), dtype=bool)
    same_before = np.zeros(len(groups), dtype=np.int64)
    for distance in range(ANCHOR_PLACES):
        if distance:
            # One step back: suffixes stay alike if the bytes before them are.
            column = same_before[order] * 256 + before[order, distance - 1]
            same_before[order] = np.unique(column, return_inverse=True)[1]
        has = (reach >= distance) & (reach - windows < distance)
        interval = np.cumsum(common < WINDOW - distance)
        rows = has[order]
        if rows.any():
            own = interval[rows] * np.int64(len(groups) + 1) + same_before[order][rows]
            _, inverse, counts = np.unique(own, return_inverse=True, return_counts=True)
            found[order[rows], distance] = counts[inverse] > 1
    return found


def _spans(found: np.ndarray, reach: np.ndarray) -> list[list[dict]]:
    """Found windows of each fragment as runs of starts from its beginning."""
    rows: list[list[dict]] = [[] for _ in reach]
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    for (row, low), (_, high) in zip(np.argwhere(edges == 1), np.argwhere(edges == -1), strict=True):
        rows[row].append({"from": int(reach[row] - high + 1), "to": int(reach[row] - low)})
    return rows


_MERGED = "fragment long, spans array<struct<from:int,to:int>>, digests array<binary>"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of fragments that arrive sorted by ``key``."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        _, fragment, split, data, reach, windows = zip(*rows, strict=True)
        _, groups = np.unique([row[0] for row in rows], return_inverse=True)
        reach, windows = np.array(reach), np.array(windows)
        before = np.frombuffer(b"".join(x[:r][::-1].ljust(ANCHOR_PLACES, b"\0") for x, r in zip(data, reach, strict=True)), dtype=np.uint8).reshape(-1, ANCHOR_PLACES)
        after = np.frombuffer(b"".join(x[r : r + WINDOW].ljust(WINDOW, b"\0") for x, r in zip(data, reach, strict=True)), dtype=">u8").reshape(-1, WINDOW // 8).astype(np.uint64)
        found = repeated_windows(before, after, groups, reach, windows)
        digests = [[blake2b(x[i : i + WINDOW], digest_size=16).digest() for i in range(n)] if cut else [] for x, n, cut in zip(data, windows, split, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(fragment), pa.array(_spans(found, reach), pa.list_(pa.struct({"from": pa.int32(), "to": pa.int32()}))), pa.array(digests, pa.list_(pa.binary()))],
                                          ["fragment", "spans", "digests"])

    waiting: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if len(waiting) >= BATCH_FRAGMENTS and row[0] != waiting[-1][0]:
                yield settle(waiting)
                waiting = []
            waiting.append(row)
    if waiting:
        yield settle(waiting)


def repeated_ranges(documents: DataFrame, group_fragments: int = GROUP_FRAGMENTS) -> DataFrame:
    """``row`` and ``ranges``, the starts and ends of windows that also occur
    elsewhere, for documents with a ``row`` key, ``text`` and ``packed`` text."""
    spark = documents.sparkSession

    def stored(kind: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := scratch_path(spark, kind))
        return spark.read.parquet(path)

    runs = fragments(documents)
    shared = runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    runs = stored("runs", runs.join(shared, "key", "left_semi"))
    distinct = stored("fragments", runs.groupBy("key", "fragment").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "anchor", "first", "windows")).alias("at")))
    # Fragments that occur once need a comparison, if others begin alike.
    groups = (distinct.groupBy("key").agg(F.count("*").alias("members"), F.min("n").alias("least"))
              .where("members > 1 and least = 1").select("key", F.ceil(F.col("members") / group_fragments).alias("parts")))
    wanted = (distinct.join(groups, "key").groupBy("at.row").agg(F.collect_list(F.struct("key", "fragment", "parts", "at.anchor", "at.first", "at.windows")).alias("wanted")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, own in zip(batch.column("packed"), batch.column("wanted").to_pylist(), strict=True):
                data = _unpack(packed.as_py())
                columns = zip(*[(x["key"], x["fragment"], x["parts"], data[x["first"] : x["first"] + x["windows"] + WINDOW - 1], x["anchor"] - x["first"], x["windows"]) for x in own], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32()), strict=True)],
                                                 ["key", "fragment", "parts", "data", "reach", "windows"])

    part = F.pmod(F.col("fragment"), F.col("parts"))
    sent = documents.select("row", "packed").join(wanted, "row").mapInArrow(fetch, "key long, fragment long, parts long, data binary, reach int, windows int")
    merged = stored("merged", sent.repartition("key", part).sortWithinPartitions("key", part).select(
        F.xxhash64("key", part).alias("key"), "fragment", (F.col("parts") > 1).alias("split"), "data", "reach", "windows").mapInArrow(_merge, _MERGED))
    across = merged.select("fragment", F.posexplode("digests").alias("from", "digest"))
    twice = across.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    across = across.join(twice, "digest", "left_semi").select("fragment", "from", F.col("from").alias("to"))
    whole = distinct.where("n > 1").select("fragment", F.lit(0).alias("from"), (F.col("at.windows") - 1).alias("to"))
    spans = (merged.select("fragment", F.inline("spans")).union(across).union(whole)
             .groupBy("fragment").agg(F.collect_list(F.struct("from", "to")).alias("spans")))
    return (runs.select("row", "first", "fragment").join(spans, "fragment").select("row", "first", F.inline("spans"))
            .groupBy("row").agg(F.collect_list(F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + WINDOW).alias("end"))).alias("ranges")))


def _unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def _packed(text: Column | str) -> Column:
    """Compressed UTF-8 bytes of a text, to halve what travels; null is empty."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        data = ((text.as_py() or "").encode("utf-8") for text in texts)
        return pa.array([len(x).to_bytes(8, "little") + pa.compress(x, codec="zstd", asbytes=True) for x in data], pa.binary())

    return pack(text)


def without_repeats(documents: DataFrame, group_fragments: int = GROUP_FRAGMENTS) -> DataFrame:
    """Remove each byte of a 200-byte string that also starts anywhere else,
    in the same document or another; all strings are judged on the input.

    ``documents`` has ``doc_id`` and ``text``. Returns a row for each, repeated
    rows included: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes, which may cut through a
    character. A null text is empty; repeated rows repeat each other.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    ranges = repeated_ranges(documents.withColumn("packed", _packed("text")), group_fragments)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, packed, ranges in zip(*(batch.column(c) for c in ("doc_id", "packed", "ranges")), strict=True):
                data, kept, at, spans = _unpack(packed.as_py()), [], 0, 0
                for start, end in sorted((x["start"], x["end"]) for x in ranges.as_py() or []):
                    if start > at or not spans:
                        kept.append(data[at:start])
                        spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), spans, kept))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (*[pa.int64()] * 4, pa.binary()), strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return documents.select("doc_id", "row", _packed("text").alias("packed")).join(ranges, "row", "left").mapInArrow(remove, schema)


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere: a row per row of
    ``documents`` with ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the bytes that remain."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
