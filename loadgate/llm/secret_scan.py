"""Secrets in texts: passwords, keys and tokens.

Fixed patterns with checks find the plain cases. Elsewhere, each long run of
letters, digits and symbols is judged by two Markov models of the character
after a given one, one of random strings and one of ordinary words and
identifiers: where the first explains a run much better, it is a secret.

Only DataFrame functions touch the texts. What reaches the driver is one count
per pair of characters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.text_spans import blank_out, count_of, let, match_spans, spans_text, tagged


@dataclass(frozen=True)
class Kind:
    """A kind of secret with a fixed form."""

    name: str
    #: A cheap test that every text with a match passes.
    hint: str
    pattern: str
    #: The secret within a match, and the fewest characters that it has.
    value: Callable[[Column], Column]
    min_chars: int


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
#: Runs too short to count are left out by the patterns where no shorter match could hide a longer one.
KINDS = (
    Kind("assign", r"""[dtnyDTNY]["']?\x20*+[:=]""", _ASSIGNED, lambda match: F.regexp_extract(match, _ASSIGNED, 1), 12),
    Kind("access", "AKIA", "AKIA[A-Z0-9]{14,}+", lambda match: match, 18),
    Kind("hex", "(?<![0-9a-f])[0-9a-f]{16}", "(?<![0-9a-f])[0-9a-f]{16,}+", lambda match: match, 16),
)
#: The kind of spans that only the models find.
RANDOM = "random"
#: Characters of runs, and the fewest in a run that is judged and in one that the models learn from.
ALPHABET = ascii_letters + digits + "+/_=-"
MIN_JUDGED_CHARS = 20
MIN_LEARNED_CHARS = 12
#: How much likelier a secret must be as a random string, as a natural logarithm. Few runs are secrets, so a narrow lead isn't enough.
MIN_LOG_RATIO = 15.0
#: Added to each count, so that pairs never seen are unlikely but possible.
SMOOTHING = 0.5


def _run(min_chars: int) -> str:
    """Pattern of whole runs of so many characters."""
    return f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{min_chars},}}+"


def fixed_spans(text: Column) -> Column:
    """Tagged spans of all ``KINDS``, by start and then kind."""
    def of_kind(order: int, kind: Kind) -> Column:
        found = F.filter(match_spans(text, kind.pattern), lambda span: F.length(kind.value(span["value"])) >= kind.min_chars)
        return F.when(text.rlike(kind.hint), tagged(found, order, kind.name)).otherwise(tagged(F.array().cast("array<struct<start:int,end:int>>"), order, kind.name))

    return F.sort_array(F.concat(*[of_kind(order, kind) for order, kind in enumerate(KINDS)]))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Strings to learn from: ``value`` and ``random``.

    Every distinct run in the column ``text`` that no fixed pattern covers is
    an ordinary one, and its digest in base 64 a random one beside it.
    """
    text = F.coalesce("text", F.lit(""))
    spare = documents.select(blank_out(text, fixed_spans(text)).alias("text"))
    runs = spare.select(F.explode(F.regexp_extract_all("text", F.lit(_run(MIN_LEARNED_CHARS)), F.lit(0))).alias("value"))
    ordinary = runs.where(F.col("value").rlike("[A-Za-z]")).distinct()
    digest = F.rtrim(F.base64(F.unhex(F.sha2("value", 256))), F.lit("="))
    return ordinary.select(F.explode(F.array(F.struct("value", F.lit(False).alias("random")), F.struct(digest.alias("value"), F.lit(True).alias("random")))).alias("s")).select("s.*")


def _pairs(value: Column) -> Column:
    """A number for each pair of neighbouring characters of a run."""
    codes = F.transform(F.split(value, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1)
    return let(codes, lambda own: F.zip_with(F.slice(own, F.lit(1), F.size(own) - 1), F.slice(own, F.lit(2), F.size(own) - 1), lambda a, b: a * len(ALPHABET) + b))


def fit(samples: DataFrame) -> list[float]:
    """Weights of all pairs of characters, from ``value`` and ``random``: the
    logarithm of how much likelier the second follows the first in a random
    string. Without samples, all weights are 0."""
    counted = samples.where(F.length("value") > 1).select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()
    counts = Counter({(row["random"], row["pair"]): row["count"] for row in counted})
    totals, size = Counter(), len(ALPHABET)
    for (is_random, pair), n in counts.items():
        totals[is_random, pair // size] += n

    def likelihood(is_random: bool, pair: int) -> float:
        return math.log((counts[is_random, pair] + SMOOTHING) / (totals[is_random, pair // size] + SMOOTHING * size))

    return [likelihood(True, pair) - likelihood(False, pair) for pair in range(size * size)]


def log_ratio(value: Column, weights: list[float]) -> Column:
    """How much likelier a run is as a random string than as an ordinary one."""
    # Written as text, the weights reach the plan as one constant.
    known = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(known, pair))


def secret_spans(documents: DataFrame, weights: list[float]) -> DataFrame:
    """``documents`` with two more columns of tagged spans, each by start and
    then kind: ``plain_secrets``, which fixed patterns find, and ``secrets``,
    these and the runs that the models take for random, of which none touches
    a plain one. A null text has none."""
    text = F.coalesce("text", F.lit(""))
    run, plain = _run(MIN_JUDGED_CHARS), documents.withColumn("plain_secrets", fixed_spans(text))

    def likely(span: Column) -> Column:
        return span["value"].rlike("[A-Za-z]") & (log_ratio(span["value"], weights) >= MIN_LOG_RATIO)

    spare = tagged(F.filter(match_spans(blank_out(text, F.col("plain_secrets")), run), likely), len(KINDS), RANDOM)
    return plain.withColumn("secrets", F.when(text.rlike(run), F.sort_array(F.concat("plain_secrets", spare))).otherwise(F.col("plain_secrets")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document.

    One row per row of ``documents``: ``doc_id``, the number of plain spans of
    each kind (``n_assign``, ``n_access``, ``n_hex``), the digest
    ``base_sha256`` of these spans, and ``spans``, all spans. Both write a
    span as ``kind:start:end`` in characters, end exclusive, by start and
    then kind, joined by commas.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = secret_spans(documents, fit(labelled_samples(documents)))
    return found.select("doc_id", *[count_of(F.col("plain_secrets"), kind.name).alias(f"n_{kind.name}") for kind in KINDS],
                        F.sha2(spans_text(F.col("plain_secrets")).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
