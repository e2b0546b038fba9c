"""Near-duplicate documents by min-max hashing of their two-word shingles.

Each permutation of the shingles gives two values of a signature, the
smallest and the largest, which halves the hashing for a given length.
Documents that agree in a band of values are compared on their full sets:
first with one document per band bucket, which joins groups of copies
quickly; then, where a bucket still holds several groups, each
document outside the largest one with all others there. These meet in
blocks of bounded size: a product of two small matrices gives the common
shingles of all documents of two blocks, and only links leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.components import connected_components
from loadgate.llm.word_hashes import hash_words, mixed
from loadgate.llm.worker_memory import releasing
from loadgate.session import scratch_path

#: Permutations, and values in a band. Two sets with a similarity of 0.8
#: miss each other in all 30 bands with a probability of 7 in a million.
PERMUTATIONS = 75
BAND_VALUES = 5
#: Smallest similarity of a link, in percent of the union.
MIN_PERCENT = 80
#: Words in a shingle.
SHINGLE_WORDS = 2
_KEYS = mixed(np.arange(1, 1 + 2 * PERMUTATIONS, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 8192
#: Shingles of all documents in a block, on average, and pairs of blocks
#: handed to a Python worker at once.
BLOCK_SHINGLES = 16_384
_BLOCK_PAIRS = 64


def shingle_set(text: str | None, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles. Words are what lies
    between ASCII white space, with A-Z in lower case; a text with fewer
    words than a shingle has them all as its only one."""
    words, _ = hash_words((text or "").encode("utf-8").lower())
    if not len(words):
        return words
    each = min(words_each, len(words))
    mix = np.full(len(words) - each + 1, each, dtype=np.uint64)
    for i in range(each):
        mix = mixed(mix + words[i : i + len(mix)])
    return np.unique(mix)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the min-max signature of a set."""
    low, high = np.full(PERMUTATIONS, 2**64 - 1, dtype=np.uint64), np.zeros(PERMUTATIONS, dtype=np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        values = (shingles[start : start + _BLOCK] ^ _KEYS[::2, None]) * _KEYS[1::2, None]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    bands = np.stack([low, high], axis=1).reshape(-1, BAND_VALUES)
    keys = np.arange(len(bands), dtype=np.uint64)
    for value in bands.T:
        keys = mixed(keys + value)
    return keys.view(np.int64)


def signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets only) and
    ``bands`` (null for a document without words)."""

    @releasing
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text"):
                own = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(own))
                keys.append(blake2b(own.tobytes(), digest_size=16).digest())
                bands.append(band_keys(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                             ["doc_id", "n_shingles", "set_key", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    sized = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    common = sized.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).cast("long").alias("both"), (F.size("set_a") + F.size("set_b")).alias("sum"))
    return common.where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * min_percent).select("a", "b")


def _blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of each band bucket with their sets, in blocks: ``band`` and
    ``docs``. ``size`` counts the shingles of all members of a bucket."""
    return (members.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK_SHINGLES)))
            .select("band", "block", "doc_id", "component").join(sets, "doc_id")
            .groupBy("band", "block").agg(F.collect_list(F.struct("doc_id", "component", "shingles")).alias("docs")).drop("block"))


def common_shingles(sets: tuple[pa.ListArray, pa.ListArray]) -> np.ndarray:
    """How many shingles each set of the first list shares with each of the second."""
    flat = [np.asarray(side.flatten()) for side in sets]
    owners = [np.repeat(np.arange(len(side)), np.asarray(side.value_lengths())) for side in sets]
    shared = np.intersect1d(*flat)
    total = np.zeros((len(sets[0]), len(sets[1])), dtype=np.int64)
    for start in range(0, len(shared), _BLOCK):
        part, holds = shared[start : start + _BLOCK], []
        for side, values, owner in zip(sets, flat, owners, strict=True):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            found = part[place] == values
            holds.append(np.zeros((len(side), len(part)), dtype=np.float32))
            holds[-1][owner[found], place[found]] = 1
        total += (holds[0] @ holds[1].T).astype(np.int64)
    return total


def _linked_blocks(outside: DataFrame, everyone: DataFrame, min_percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents of different components in the
    blocks of a bucket, one for each document and other component."""

    @releasing
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.zeros((0, 2), dtype=np.int64)]
            for pair in zip(batch.column("outside"), batch.column("docs"), strict=True):
                (a, group_a, set_a), (b, group_b, set_b) = (side.values.flatten() for side in pair)
                both = common_shingles((set_a, set_b))
                union = np.add.outer(np.asarray(set_a.value_lengths(), dtype=np.int64), np.asarray(set_b.value_lengths(), dtype=np.int64)) - both
                i, j = np.nonzero((100 * both >= min_percent * union) & np.not_equal.outer(np.asarray(group_a), np.asarray(group_b)))
                _, first = np.unique(np.stack([i, np.asarray(group_b)[j]], axis=1), axis=0, return_index=True)
                links.append(np.stack([np.asarray(a)[i[first]], np.asarray(b)[j[first]]], axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.concatenate(links).T], ["a", "b"])

    return outside.withColumnRenamed("docs", "outside").join(everyone, "band").select("outside", "docs").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of near-duplicate documents (``doc_id``, ``text``).

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept``
    (true for that document). A null or empty text is linked with nothing.
    """
    spark = documents.sparkSession

    def stored(kind: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := scratch_path(spark, kind))
        return spark.read.parquet(path)

    signed = stored("signatures", signatures(documents, shingle_words))
    # Equal sets share one representative; only these are compared.
    classes = stored("classes", signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))
    banded = signed.select("doc_id", "n_shingles", "bands").join(classes.select("doc_id"), "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("doc_id").alias("order"), "doc_id")
    buckets = (banded.groupBy("band").agg(F.min(order).alias("first"), F.max(order).alias("last"))
               .where("first.doc_id != last.doc_id").select("band", F.col("first.doc_id").alias("first")))
    members = stored("buckets", banded.join(buckets, "band"))

    @releasing
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([shingle_set(text.as_py(), shingle_words).view(np.int64) for text in batch.column("text")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), own], ["doc_id", "shingles"])

    compared = members.select("doc_id").distinct()
    sets = stored("sets", documents.select(F.col("doc_id").cast("long"), "text").join(compared, "doc_id", "left_semi")
                  .mapInArrow(shingled, "doc_id long, shingles array<long>")).dropDuplicates(["doc_id"])

    stars = members.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    # A document has at most one centre per band. All of its centres are joined
    # through the smallest, so what is left to connect is little more than a tree.
    centres = stored("centres", _confirmed(stars, sets, min_percent).groupBy("a").agg(F.min("b").alias("b"), F.collect_set("b").alias("all")))
    links = centres.select("a", "b").union(centres.select(F.explode("all"), "b")).distinct()
    joined = connected_components(links)
    grouped = stored("grouped", members.select("band", "doc_id", "n_shingles").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")))
    # Where a bucket still holds several groups, documents outside its largest one meet all others.
    split = (grouped.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
             .groupBy("band").agg(F.max(F.struct("n", "component", "size")).alias("largest"), F.sum("size").alias("size"), F.count("*").alias("groups"))
             .where("groups > 1").select("band", "largest", "size"))
    mixed = grouped.join(split, "band")
    outside = mixed.where("component != largest.component").withColumn("size", F.col("size") - F.col("largest.size"))
    # Rows of blocks are large, so a session of its own hands few of them to Python at once.
    few = spark.newSession()
    few.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(_BLOCK_PAIRS))
    blocks = []
    for rows in (outside, mixed):
        _blocks(rows, sets).write.parquet(path := scratch_path(spark, "blocks"))
        blocks.append(few.read.parquet(path))
    rest = _linked_blocks(*blocks, min_percent)
    components = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(stored("links", rest)))
    represented = classes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(represented, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: one row per row of
    ``documents``, as ``near_duplicates`` returns it."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
