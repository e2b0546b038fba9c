"""Digests of texts that stay alike when part of a text changes.

The byte triplets of a text are hashed into buckets and counted. The digest
holds, per bucket, the quartile of the counts that it falls into, and the
length of the text on a logarithmic scale. Two digests are compared by a
bounded difference score, so no text is needed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of triplets; each takes two bits of the digest.
BUCKETS = 256
#: Distances from a triplet's first byte to its second and third.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
#: Difference between buckets in opposite quartiles (0 and 3), which rarely arises by chance.
OPPOSITE = 6
#: Summed bucket difference at which two digests count as having nothing in common.
UNRELATED = 1.5 * BUCKETS
_BLOCK_BYTES = 1_000_000
#: Documents whose texts a worker holds as Python strings at once.
_BLOCK_ROWS = 500


def digest(text: bytes) -> str:
    """Hexadecimal digest of a text's bytes: length, then bucket quartiles."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), _BLOCK_BYTES):
        data = np.frombuffer(text, dtype=np.uint8, offset=start, count=min(_BLOCK_BYTES + 4, len(text) - start)).astype(np.uint32)
        for salt, (second, third) in enumerate(TRIPLETS, 1):
            n = min(_BLOCK_BYTES, len(data) - third)
            if n > 0:
                mixed = (data[:n] << np.uint32(16) | data[second : second + n] << np.uint32(8) | data[third : third + n]) * np.uint32(0x9E3779B1)
                mixed = (mixed ^ np.uint32(salt * 0x27D4EB2F)) * np.uint32(0x85EBCA77)
                counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.searchsorted(np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]], counts, side="left")
    packed = quartiles.reshape(-1, 4) @ np.array([64, 16, 4, 1])
    return f"{min(255, round(8 * np.log2(len(text) + 1))):02x}" + packed.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, down to 0 for digests that differ as those of
    unrelated texts do."""
    x, y = (np.frombuffer(bytes.fromhex(d), dtype=np.uint8) for d in (a, b))
    pairs = [(z[1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3).astype(np.int64) for z in (x, y)]
    apart = np.abs(pairs[0] - pairs[1])
    apart[apart == 3] = OPPOSITE
    return max(0.0, 1.0 - (apart.sum() + abs(int(x[0]) - int(y[0]))) / UNRELATED)


def fingerprint(text: Column | str) -> Column:
    """Digest of a text column's UTF-8 bytes; a null text counts as empty."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([digest((x.as_py() or "").encode("utf-8")) for x in texts], type=pa.string())

    return digests(text)


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """``likeness`` of two digest columns; null if either is null."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True)], type=pa.float64())

    return compare(a, b)


def edited_documents(documents: DataFrame, ranges: int) -> DataFrame:
    """Each document beside a changed copy of its text: the last third of
    its characters gives way to as many first characters (or all) of the
    next document, by descending id; after the smallest id comes the largest.

    Returns ``doc_id``, ``n_chars``, ``edited`` (the changed text),
    ``fingerprint``, ``edited_fingerprint``, ``next_fingerprint``, and the
    likeness of the first to the others, ``near_edited`` and ``near_next``.
    All come from one pass, since further Python workers beside it would
    each hold the texts again. A null text counts as empty,
    rows with equal ids follow each other by text, and rows without an id
    are left out, since they have no place in the order.

    Documents are dealt out by ``ranges`` ranges of ids. The first document
    of each range also goes, as a guest, to the end of the range before it,
    so every neighbour is found within one range.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    quantiles = [i / ranges for i in range(1, ranges)]
    cuts = np.unique(documents.approxQuantile("doc_id", quantiles, 0.2 / ranges) if quantiles else [])

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    tops = (documents.select("doc_id").withColumn("part", range_of("doc_id"))
            .groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect())
    # One guest per range at most, so this table is as small as the list of cuts.
    hosts = [(top.doc_id, tops[(i + 1) % len(tops)].part) for i, top in enumerate(tops)]
    guests = F.broadcast(spark.createDataFrame(hosts, "doc_id long, host int"))
    place = "struct<part:int,guest:boolean>"
    placed = (documents.withColumns({"part": range_of("doc_id"), "fingerprint": fingerprint("text")})
              .join(guests, "doc_id", "left")
              .withColumn("at", F.explode(F.array_compact(F.array(
                  F.struct("part", F.lit(False)).cast(place),
                  F.when(F.col("host").isNotNull(), F.struct("host", F.lit(True)).cast(place))))))
              .select("at.part", "at.guest", "doc_id", "text", "fingerprint")
              .repartition(ranges, "part").sortWithinPartitions("part", "guest", F.desc("doc_id"), "text"))

    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, next_fingerprint string, near_edited double, near_next double"
    names = [column.split()[0] for column in schema.split(", ")]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in (whole.slice(start, _BLOCK_ROWS) for whole in batches for start in range(0, whole.num_rows, _BLOCK_ROWS)):
            found: list[tuple] = []
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if last and last[0] == row[0] and not last[1]:
                    _, _, doc_id, text, own = last
                    third = len(text) // 3
                    edited = text[: len(text) - third] + row[3][:third]
                    changed = digest(edited.encode("utf-8"))
                    found.append((doc_id, len(text), edited, own, changed, row[4], likeness(own, changed), likeness(own, row[4])))
                last = row
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names)

    return placed.mapInArrow(edit, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how far they tell texts apart.

    One row per row of ``documents``: ``doc_id``, ``n_chars``, ``edited_sha256``
    (of the text with its last third replaced, see ``edited_documents``),
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to that of the edited text (``near_edited``) and of the next
    document (``near_next``).
    """
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edited = edited_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranges)
    return edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         "fingerprint", "edited_fingerprint", "near_edited", "near_next")
