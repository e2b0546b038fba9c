"""Language identification by naive Bayes over hashed character n-grams.

Training sums n-gram counts per language on the cluster; the resulting
matrix of log-probabilities has a fixed number of rows and one column per
language, and is broadcast. Scoring gathers the matrix rows of all n-grams
of a batch in numpy and adds them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.worker_memory import release_memory, releasing

#: Hash buckets of n-grams, and the lengths of n-grams in characters.
BUCKETS_LOG2 = 16
ORDERS = (1, 2, 3)
#: How far below the range of its language a text is clearly not in it, in nats per n-gram.
MARGIN = 1.0
#: N-grams at which a text's mean log-probability counts for about 70 %: that of short texts varies.
SHORT_GRAMS = 300
#: The answer for texts without a letter.
UNDETERMINED = "und"

_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
_BLOCK_CHARS = 250_000
_OVERLAP = max(ORDERS) - 1
#: Texts of which a worker holds only the letters at once: a copy for each batch would take much memory.
_CLEANED_ROWS = 500


def gram_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of lower-cased texts, in blocks of bounded size.

    Yields (rows, starts, buckets): ``buckets[k]`` holds the n-grams of order
    ``ORDERS[k]`` by the place where they begin, and the text of ``rows[j]``
    has those from ``starts[2 * j]`` to ``starts[2 * j + 1]``. An n-gram at
    the end of a text is filled up with zeros, and a long text goes on in
    the next block, so neither batches nor blocks change the result.
    """
    pieces: list[str] = []
    rows: list[int] = []
    size = 0
    for row in range(len(texts)):
        text = (texts[row].as_py() or "").lower() + "\0" * _OVERLAP
        for start in range(0, len(text) - _OVERLAP, _BLOCK_CHARS):
            pieces.append(text[start : start + _BLOCK_CHARS + _OVERLAP])
            rows.append(row)
            size += len(pieces[-1])
            if size >= _BLOCK_CHARS:
                yield _hash_block(rows, pieces)
                pieces, rows, size = [], [], 0
    if rows:
        yield _hash_block(rows, pieces)


def _hash_block(rows: list[int], pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chars = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(piece) for piece in pieces])
    starts = np.stack([np.concatenate([[0], ends[:-1]]), ends - _OVERLAP], axis=1).ravel()
    n = len(chars) - _OVERLAP
    buckets = np.empty((len(ORDERS), n), dtype=np.uint32)
    for k, order in enumerate(ORDERS):
        mixed = np.full(n, order, dtype=np.uint32)
        for i in range(order):
            mixed = (mixed ^ chars[i : i + n]) * _MULTIPLIERS[i]
            mixed ^= mixed >> np.uint32(15)
        buckets[k] = mixed >> np.uint32(32 - BUCKETS_LOG2)
    return np.array(rows), starts, buckets


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix, from ``text`` and ``lang``
    of all labelled documents.

    The last row of the matrix is the log prior. Rows without text or lang
    are left out.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((2**BUCKETS_LOG2 + 1, 0), dtype=np.float32)

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for rows, starts, buckets in gram_blocks(batch.column("text")):
                own: dict[str, list[np.ndarray]] = {}
                for row, start, end in zip(rows, starts[::2], starts[1::2], strict=True):
                    own.setdefault(langs[row], []).append(buckets[:, start:end].ravel())
                for lang, grams in own.items():
                    counts[lang] = counts.get(lang, 0) + np.bincount(np.concatenate(grams), minlength=2**BUCKETS_LOG2)
        for lang, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used.astype(np.int32), "n": found[used]})

    totals = (labelled.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    matrix = np.full((2**BUCKETS_LOG2 + 1, len(languages)), 0.5)
    column = pc.index_in(totals.column("lang"), pa.array(languages)).to_numpy()
    matrix[totals.column("bucket").to_numpy(), column] += totals.column("n").to_numpy()
    matrix[:-1] /= matrix[:-1].sum(axis=0)
    matrix[-1] = [sizes[lang] for lang in languages]
    matrix[-1] /= matrix[-1].sum()
    return languages, np.log(matrix).astype(np.float32)


def predict(spark: SparkSession, text: Column | str, languages: list[str], matrix: np.ndarray) -> Column:
    """``struct<lang string, score double>`` of a text column: the likeliest
    language and its posterior probability.

    A null text, a text without a letter, and any text under a model without
    languages give ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast((languages, matrix))

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        names, log_p = shared.value
        n = len(texts)
        if not names:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * n), pa.array(np.zeros(n))], ["lang", "score"])
        totals = np.tile(log_p[-1].astype(np.float64), (n, 1))
        for rows, starts, buckets in gram_blocks(texts):
            # A last boundary at the very end would be out of range for reduceat.
            cut = starts[:-1] if starts[-1] == buckets.shape[1] else starts
            for grams in buckets:
                np.add.at(totals, rows, np.add.reduceat(log_p[grams], cut, axis=0, dtype=np.float64)[::2])
        best = totals.argmax(axis=1)
        score = 1 / np.exp(totals - totals[np.arange(n), best][:, None]).sum(axis=1)
        unknown = ~pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        lang = np.where(unknown, UNDETERMINED, np.array(names, dtype=object)[best])
        release_memory()
        return pa.StructArray.from_arrays([pa.array(lang, type=pa.string()), pa.array(np.where(unknown, 0.0, score))], ["lang", "score"])

    return classify(text)


def likelihood(spark: SparkSession, text: Column | str, languages: list[str], matrix: np.ndarray) -> Column:
    """``struct<lang string, mean double, grams long>``: the language in which
    the letters of a text are likeliest, the mean log-probability that its
    n-grams have there, and their number.

    Whatever stands between letters counts as one space, so that numbers and
    mark-up make no text unlikely. Null without text or languages.
    """
    shared = spark.sparkContext.broadcast((languages, matrix))

    @F.arrow_udf("lang string, mean double, grams long")
    def measure(texts: pa.Array) -> pa.Array:
        names, log_p = shared.value
        sums, sizes = np.zeros((len(texts), max(1, len(names)))), np.zeros(len(texts), dtype=np.int64)
        for first in range(0, len(texts) if names else 0, _CLEANED_ROWS):
            for rows, starts, buckets in gram_blocks(_letters(texts.slice(first, _CLEANED_ROWS))):
                for row, start, end in zip(rows + first, starts[::2], starts[1::2], strict=True):
                    sums[row] += log_p[buckets[:, start:end]].sum(axis=(0, 1), dtype=np.float64)
                    sizes[row] += buckets[:, start:end].size
        lang = np.array(names or [None], dtype=object)[sums.argmax(axis=1)]
        release_memory()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string(), mask=sizes == 0), pa.array(sums.max(axis=1) / np.maximum(sizes, 1), mask=sizes == 0), pa.array(sizes)],
                                          ["lang", "mean", "grams"])

    return measure(text)


def _letters(texts: pa.Array) -> pa.Array:
    """Texts with one space for whatever stands between letters. Letters after
    a digit belong to a number or key, not to a word."""
    return pc.replace_substring_regex(pc.replace_substring_regex(texts, r"\p{N}[\p{L}\p{M}\p{N}]*", " "), r"[^\p{L}\p{M}]+", " ")


def usual_likelihoods(spark: SparkSession, labelled: DataFrame) -> dict[str, tuple[float, float]]:
    """For each language the median of its documents' mean log-probabilities,
    and how far below it all but a hundredth of them stay, short ones
    counting less. Measured on all held-out documents, under a model of the
    others; languages without either are left out."""
    model = fit(labelled.where(~held_out()))
    found = labelled.where(held_out()).where("text is not null").select("lang", likelihood(spark, "text", *model).alias("found")).where("lang = found.lang")
    # Counted by hundredths, so that what is gathered doesn't grow with the documents.
    counts = found.groupBy("lang", F.round("found.mean", 2).alias("mean"), F.round(_weight(F.col("found.grams")), 2).alias("weight")).agg(F.count("*").alias("n")).toArrow()
    langs, means, weights, n = (counts.column(c).to_numpy() for c in ("lang", "mean", "weight", "n"))
    usual = {}
    for lang in set(langs):
        own = langs == lang
        median = _quantile(means[own], n[own], 0.5)
        usual[lang] = median, _quantile((median - means[own]) * weights[own], n[own], 0.99)
    return usual


def _weight(grams: Column) -> Column:
    """How much the mean log-probability of so many n-grams counts, up to 1."""
    return F.sqrt(grams / (grams + SHORT_GRAMS))


def _quantile(values: np.ndarray, counts: np.ndarray, share: float) -> float:
    """The smallest value that so large a share of all does not exceed."""
    return float(np.quantile(values, share, weights=counts, method="inverted_cdf"))


def is_unlike(found: Column, usual: dict[str, tuple[float, float]]) -> Column:
    """Whether a text with the ``likelihood`` ``found`` lies clearly below the
    range of its likeliest language; false if that range is unknown."""
    below = F.lit(False)
    for name, (median, reach) in usual.items():
        below = F.when(found["lang"] == name, (F.lit(median) - found["mean"]) * _weight(found["grams"]) > reach + MARGIN).otherwise(below)
    return F.coalesce(below, F.lit(False))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, predicted from its whole text.

    One row per row of ``documents``: ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``. The model learns from the other four fifths
    of the labelled documents.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    languages, matrix = fit(documents.where(~held_out()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), predict(spark, "text", languages, matrix).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
