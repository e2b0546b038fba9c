"""Merkle manifest of a table of documents, with versions for changed rows.

Every document is a leaf, the documents of a source form a tree with 16
children per node, and the trees' roots form another such tree. Its root
stands for the whole table: whoever holds it can check any document against
it with the digests beside its way up.

The tree is persistent. A changed leaf creates a new version that copies only
the nodes between it and the root and shares all others with every other
version. Work is dealt in aligned blocks of three levels of the
tree, 4096 nodes: a task holds one block at a time, whatever the size of a source.
First the blocks are folded level by level into the root, then each block of
leaves gets the way from it to the root and creates its versions on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.session import scratch_path

#: Children of a node, and levels of the tree within a block of nodes.
FANOUT = 16
BLOCK_LEVELS = 3
#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_OUTPUT_ROWS = 8192

#: The digests on the left and on the right of a node among its siblings.
Step = tuple[str, str]
_STEPS = "array<struct<before:string,after:string>>"


def written(value: Column) -> Column:
    """A value as a leaf holds it: ``-`` for null, else the number of its
    UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: dict[str, Column]) -> Column:
    """Digest of a document from its ``FIELDS``."""
    return F.sha2(F.concat(*[written(values[name]) for name in FIELDS]).cast("binary"), 256)


def digest(nodes: Iterable[str]) -> str:
    """The node above some nodes: the digest of their digests as text."""
    return sha256("".join(nodes).encode("ascii")).hexdigest()


def fold(nodes: list[str], levels: int) -> list[list[str]]:
    """The levels of a tree above some nodes, these included."""
    tree = [nodes]
    for _ in range(levels):
        tree.append([digest(tree[-1][i : i + FANOUT]) for i in range(0, len(tree[-1]), FANOUT)])
    return tree


def steps_up(tree: list[list[str]], place: int) -> list[Step]:
    """The siblings of each node on the way from a place to the tree's top."""
    steps = []
    for level in tree[:-1]:
        first = place - place % FANOUT
        steps.append(("".join(level[first:place]), "".join(level[place + 1 : first + FANOUT])))
        place //= FANOUT
    return steps


def copy_path(node: str, steps: Iterable[Step]) -> str:
    """Root of the version in which ``node`` is new: one copy of each of its
    ancestors, beside the siblings that all versions share."""
    for before, after in steps:
        node = digest((before, node, after))
    return node


def _levels(size: int, most: int) -> int:
    """Levels above a block of a tree with so many nodes."""
    return next(k for k in range(most + 1) if k == most or FANOUT**k >= size)


def _by_block(nodes: DataFrame, block: int, *order: str) -> DataFrame:
    """Nodes with those of a block together in one task, in an order."""
    return (nodes.withColumn("block", F.floor(F.col("place") / block)).repartition("tree", "block")
            .sortWithinPartitions("tree", "block", *order))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows with equal values in the first columns, as they come."""
    rows = chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns], strict=True) for batch in batches)
    return ((key, list(group)) for key, group in groupby(rows, key=itemgetter(*range(keys))))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, _OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number (from 0) within ``tree`` in an
    order, and ``size``, the number of rows there.

    Rows are dealt by ranges of the order, and only the ranges are counted up
    within a tree. So one tree may hold most rows. ``tree`` isn't null.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "ranges")
    rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    own = Window.partitionBy(tree)
    counts = (ranged.groupBy(tree, "range").agg(F.count("*").alias("size"))
              .withColumn("before", F.sum("size").over(own.orderBy("range")) - F.col("size")).withColumn("size", F.sum("size").over(own)))
    nth = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order))
    return (ranged.withColumn("place", nth.cast("long") - 1).join(counts, [tree, "range"])
            .withColumn("place", F.col("place") + F.col("before")).drop("range", "before"))


def _folded(nodes: DataFrame, with_steps: bool, block_levels: int) -> DataFrame:
    """Fold each block of nodes (``tree``, ``place``, ``size``, ``node``).

    Returns the top of each block as a node of the next level, under a null
    ``steps``; ``with_steps``, also each node itself with its steps up there.
    """
    width = FANOUT**block_levels
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("node", pa.string()),
                        ("steps", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])

    def fold_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (tree, block), group in _groups(batches, 2):
                size = group[0][3]
                levels = fold([row[4] for row in group], _levels(size, block_levels))
                yield tree, block, -(-size // width), levels[-1][0], None
                if with_steps:
                    for place, row in enumerate(group):
                        yield tree, row[2], size, row[4], [{"before": before, "after": after} for before, after in steps_up(levels, place)]

        return _batches(rows(), schema)

    return _by_block(nodes, width, "place").select("tree", "block", "place", "size", "node").mapInArrow(fold_blocks, f"tree string, place long, size long, node string, steps {_STEPS}")


def _tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The top of each tree, and the way there from each of the nodes:
    ``tree``, ``place``, ``node``, ``steps`` and ``top``.

    Every round covers the levels of a block, so with three of them it leaves
    a 4096th of the nodes.
    """
    spark, rounds = nodes.sparkSession, []
    while nodes is not None:
        _folded(nodes, True, block_levels).write.parquet(path := scratch_path(spark, "nodes"))
        done = spark.read.parquet(path)
        rounds.append(done.where("steps is not null"))
        above = done.where("steps is null").drop("steps")
        nodes = above if above.where("size > 1").limit(1).count() else None
    ways = above.select("tree", "place", F.col("node").alias("top"), F.array().cast(_STEPS).alias("steps"))
    for level in reversed(rounds):
        higher = ways.select("tree", F.col("place").alias("block"), F.col("steps").alias("higher"), "top")
        ways = (level.withColumn("block", F.floor(F.col("place") / FANOUT**block_levels)).join(higher, ["tree", "block"])
                .select("tree", "place", "node", F.concat("steps", "higher").alias("steps"), "top"))
    return ways


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of leaves, and a version of it for each changed one.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` and ``changed``, the
    leaf's digest after a change; null for none. Sources may be null, and
    rows may repeat. Returns a row per leaf: ``doc_id``, ``leaf``,
    ``subroot`` (top of its source's tree), ``root``, ``proof_sha256`` (digest
    of all siblings on the way up, from left to right and level by level) and
    ``folded_root``, the root of the version with the changed leaf, or that
    found from the leaf itself. No leaves give no rows.
    """
    spark = leaves.sparkSession

    def stored(kind: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := scratch_path(spark, kind))
        return spark.read.parquet(path)

    # As written in a leaf, a source is never null. Stored first, since finding ranges reads the leaves once more.
    named = stored("leaves", leaves.select(written(F.col("source")).alias("tree"), "source", "doc_id", F.col("leaf").alias("node"), "changed"))
    placed = stored("placed-leaves", numbered(named, "tree", ["doc_id", "node", "changed"]))

    subroots = _tops(stored("nodes", _folded(placed, False, block_levels).drop("steps")), block_levels)
    # One node per source, which together form the last tree: null first, then sources by their bytes.
    firsts = placed.where("place = 0").select("tree", "source").join(subroots.where("place = 0").select("tree", F.col("top").alias("node")), "tree")
    sources = stored("subroots", numbered(firsts.select(F.lit("").alias("tree"), "source", F.col("tree").alias("name"), "node"), "tree", ["source"]))
    roots = _tops(sources, block_levels).select("place", F.col("steps").alias("last_steps"), F.col("top").alias("root"))
    named_roots = sources.select(F.col("name").alias("tree"), "place").join(roots, "place").drop("place")
    # The way up from each block of leaves travels as a row before the block's first.
    ways = subroots.join(named_roots, "tree").select(
        "tree", (F.col("place") * FANOUT**block_levels).alias("place"), "top", "root", F.concat("steps", "last_steps").alias("steps"), F.lit(0).alias("is_leaf"))
    rows = _by_block(placed.withColumn("is_leaf", F.lit(1)).unionByName(ways, allowMissingColumns=True), FANOUT**block_levels, "is_leaf", "place")
    schema = pa.schema([("doc_id", pa.int64()), *[(name, pa.string()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]])

    def create_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def versions() -> Iterator[tuple]:
            for _, ((*_, top, root, ways), *group) in _groups(batches, 2):
                levels = fold([row[3] for row in group], _levels(group[0][5], block_levels))
                higher = [(step["before"], step["after"]) for step in ways]
                shared = copy_path(levels[-1][0], higher)
                for place, (_, _, doc_id, node, changed, *_) in enumerate(group):
                    steps = steps_up(levels, place) + higher
                    yield doc_id, node, top, root, digest(chain.from_iterable(steps)), shared if changed is None else copy_path(changed, steps)

        return _batches(versions(), schema)

    return rows.select("tree", "block", "doc_id", "node", "changed", "size", "top", "root", "steps").mapInArrow(
        create_versions, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def leaves(documents: DataFrame, changed_text: Column | None = None) -> DataFrame:
    """Leaves of documents for ``manifest``. Where ``changed_text`` isn't
    null, it is the text of a version of its own."""
    own = {name: F.col(name) for name in FIELDS}
    changed = F.lit(None).cast("string") if changed_text is None else F.when(changed_text.isNotNull(), leaf(own | {"text": changed_text}))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", leaf(own).alias("leaf"), changed.alias("changed"))


def tampered_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of ``documents``, with a trial of tampering with a fifth.

    Documents whose id has a CRC-32 that 5 divides get their A-Z in lower
    case. One row per document: the columns of ``manifest`` and ``verified``,
    whether the root found from the possibly tampered document is the true one.
    """
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.when(chosen, F.translate("text", ascii_uppercase, ascii_lowercase))
    found = manifest(leaves(spark.read.parquet(f"{data_dir}/documents.parquet"), lowered))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
