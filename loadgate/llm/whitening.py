"""Embeddings whitened by the principal components of an exact covariance.

Entries become whole numbers, so sums over any number of vectors are exact in
whatever order tasks finish. The covariance comes from squares alone: beside
each dimension, every sum of two dimensions is squared, and what the variance
of the sum exceeds theirs by is twice their covariance.

What reaches the driver is one number per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry ``c`` counts as the whole number floor(SCALE * c) + SHIFT.
SCALE = 64
SHIFT = 1_000_000
#: Entries whose absolute value reaches this count as not finite.
ENTRY_LIMIT = 2.0**40
#: Most components that are kept.
COMPONENTS = 32
#: Entries handled at once.
_BLOCK = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``count`` vectors, by falling variance.

    ``sums`` are those of the vectors' whole numbers. ``directions`` has a
    unit vector per column, and ``explained`` the shares of all variance.
    """

    count: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable(vector: Column, dimensions: int | None = None) -> Column:
    """Whether a vector has entries (so many, if given), all of them finite."""
    sized = F.size(vector) > 0 if dimensions is None else F.size(vector) == dimensions
    return sized & F.forall(vector, lambda c: F.coalesce(F.abs(c) < ENTRY_LIMIT, F.lit(False)))


def _exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """The numbers, as Python's integers if results up to ``largest`` need these."""
    return numbers if largest < 2**63 else numbers.astype(object)


def _largest(numbers: np.ndarray) -> int:
    return int(np.abs(numbers).max(initial=0))


def _blocks(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Vectors of one length as rows of whole numbers."""
    width = len(vectors[0]) if len(vectors) else 1
    step = max(1, _BLOCK // width)
    for start in range(0, len(vectors), step):
        entries = np.asarray(vectors.slice(start, step).flatten(), dtype=np.float64)
        yield np.floor(SCALE * entries).astype(np.int64).reshape(-1, width) + SHIFT


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums, of a Spark type, of the numbers that ``measure`` returns for
    blocks of vectors. A task adds up its own before they are shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(block) for batch in batches for block in _blocks(batch.column(0)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(str, total.tolist()))], ["place", "total"])

    sums = vectors.mapInArrow(add, "place int, total string").groupBy("place").agg(F.sum(F.col("total").cast(kind)).alias("total"))
    return [row.total for row in sorted(sums.collect())]


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Principal components of the column ``vector`` over all usable rows.

    If lengths differ, only vectors of the most frequent length (of equally
    frequent ones the largest) take part. Directions in which vectors don't
    differ are no components. Without usable vectors there is no result.
    """
    sizes = vectors.where(usable(F.col(vector))).groupBy(F.size(vector).alias("size")).count()
    most = sizes.agg(F.max(F.struct("count", "size")).alias("most")).first()["most"]
    if most is None:
        return None
    count, width = most
    own = vectors.where(usable(F.col(vector), width)).select(vector)
    sums = [int(total) for total in _summed(own, lambda x: _exact(x, len(x) * _largest(x)).sum(axis=0).astype(object), "decimal(38,0)")]
    # Squares are taken around the whole number nearest to each mean. What this leaves of the mean is known exactly.
    centres = [round(Fraction(total, count)) for total in sums]
    rests = [total - count * centre for total, centre in zip(sums, centres, strict=True)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]

    def squares(x: np.ndarray) -> np.ndarray:
        x = x - np.array(centres, dtype=np.int64)
        x = _exact(x, 4 * len(x) * _largest(x) ** 2)
        added = (np.concatenate([x[:, i : i + 1], x[:, i + 1 :] + x[:, i : i + 1]], axis=1) for i in range(width))
        return np.concatenate([(y * y).sum(axis=0) for y in added]).astype(object)

    # Variances of dimensions and of their sums, in units of 1 / count**2.
    spread = {(i, j): count * int(total) - (rests[i] + (rests[j] if i != j else 0)) ** 2
              for (i, j), total in zip(pairs, _summed(own, squares, "decimal(38,0)"), strict=True)}
    covariance = np.zeros((width, width))
    for i, j in pairs:
        both = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = Fraction(both, 2 * count**2)
    variances, directions = (found[..., ::-1] for found in np.linalg.eigh(covariance))
    kept = min(components, int((variances > variances[0] * width * np.finfo(float).eps).sum()))
    return Whitening(count, tuple(sums), directions[:, :kept], variances[:kept], variances[:kept] / np.trace(covariance))


def _deviations(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``count`` times each vector less the sums: exact, whatever the mean."""
    largest = model.count * _largest(x) + max(map(abs, model.sums))
    return _exact(x, largest) * model.count - np.array(model.sums, dtype=np.int64 if largest < 2**63 else object)


def _project(deviations: np.ndarray, model: Whitening) -> np.ndarray:
    return deviations.astype(np.float64) / model.count @ model.directions / np.sqrt(model.variances)


def whiten(vector: Column | str, model: Whitening) -> Column:
    """``deviation``, the squared distance from the mean in units of 1 /
    count**2, and ``whitened``, a value per component with mean 0 and
    variance 1. For vectors that ``usable`` accepts."""

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        squared, values = [pa.array([], pa.decimal128(38))], [np.zeros((0, len(model.variances)))]
        for x in _blocks(vectors):
            far = _deviations(x, model)
            far = _exact(far, len(model.sums) * _largest(far) ** 2)
            squared.append(pa.array(map(Decimal, (far * far).sum(axis=1).tolist()), pa.decimal128(38)))
            values.append(_project(far, model))
        flat = np.concatenate(values)
        offsets = pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32())
        return pa.StructArray.from_arrays([pa.concat_arrays(squared), pa.ListArray.from_arrays(offsets, pa.array(flat.ravel()))], ["deviation", "whitened"])

    return project(vector)


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors, as
    measured, and that of independent values with variance 1."""
    own = vectors.where(usable(F.col(vector), len(model.sums))).select(vector)
    kept = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        y = _project(_deviations(x, model), model)
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    totals = np.array(_summed(own, products, "double")) / model.count
    mean, square = totals[:kept], totals[kept:].reshape(kept, kept)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(kept)).max(initial=0.0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``embeddings``, whitened: a row per usable vector and
    component (from 1) with ``vec_id``, ``component``, ``n`` (vectors used),
    ``deviation`` (see ``whiten``; null if too large for a long),
    ``whitened``, ``explained`` and ``identity_error``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = fit(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = vectors.where(usable(F.col("embedding"), len(model.sums))).select("vec_id", whiten("embedding", model).alias("w"))
    return (found.select("vec_id", F.col("w.deviation").try_cast("long").alias("deviation"), F.posexplode("w.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, model.explained.tolist())), F.col("place")).alias("explained"),
                    F.lit(identity_error(vectors, model)).alias("identity_error")))
