"""Quality rules for documents and for the hosts that they come from.

Every document is measured and judged by simple rules. A host's failure
rate per rule is shrunk towards that of all hosts by a beta prior fitted to
their rates, so that a host with few documents isn't condemned by chance.
A host that mostly fails a rule takes its documents with it.

Only DataFrame functions are used, so the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.session import scratch_path

#: A document has a word for each run of characters other than these.
SPACES = r"[\x20\x09-\x0D]"
WORDS = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Shrunk share of failing documents from which a host fails a rule.
HOST_FAILURE_RATE = 0.5
#: The prior weighs at least as much as so many documents.
MIN_PRIOR_DOCUMENTS = 2.0

#: Rules by name, over the measures of a document.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def _sorted_windows(words: str) -> Column:
    """Hash and first word (from 1) of each window of three words, by hash,
    so that equal windows are neighbours; null for fewer words."""
    return F.when(F.size(words) > 2, F.sort_array(F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.struct(F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("i")))))


def measure(documents: DataFrame, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The columns ``keep`` and the measures of each text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_lines`` (those with a word),
    ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (in
    three-word windows found twice or more). A null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = documents.select(
        *keep,
        F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORDS)).alias("lines"),
        (F.length(text) - F.regexp_count(text, F.lit(SPACES))).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"))
    windows = words.select(
        *keep, "word_chars", "n_symbols",
        F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _sorted_windows("words").alias("windows"))

    def repeated(window: Column, i: Column) -> Column:
        return (F.coalesce(F.get("windows", i - 1)["h"] == window["h"], F.lit(False))
                | F.coalesce(F.get("windows", i + 1)["h"] == window["h"], F.lit(False)))

    covered = F.flatten(F.transform(F.filter("windows", repeated), lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    return windows.select(
        *keep, *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"))


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: ``n_documents``, the shrunk failure rate of each
    rule, and ``host_failed``, true if one reaches ``HOST_FAILURE_RATE``.

    The prior of a rule is the beta distribution with the mean and variance
    of the hosts' rates, or a stronger one with that mean if it would weigh
    less than ``MIN_PRIOR_DOCUMENTS``. Documents without a host form none.
    """
    rates = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n_documents"), *[F.avg(F.expr(rule).cast("double")).alias(name) for name, rule in RULES.items()])
    moments = rates.agg(*[f(name).alias(f"{name}_{kind}") for name in RULES for kind, f in (("mean", F.avg), ("var", F.var_samp))]).first()
    shrunk = {}
    for name in RULES:
        mean, var = moments[f"{name}_mean"], moments[f"{name}_var"]
        strength = max(MIN_PRIOR_DOCUMENTS, mean * (1 - mean) / var - 1) if var else MIN_PRIOR_DOCUMENTS
        shrunk[name] = (F.col(name) * F.col("n_documents") + (mean or 0.0) * strength) / (F.col("n_documents") + strength)
    return rates.withColumns(shrunk).withColumn("host_failed", F.greatest(*RULES, F.lit(0.0)) >= HOST_FAILURE_RATE)


def judge(documents: DataFrame) -> DataFrame:
    """Measures and verdicts of documents with ``doc_id``, ``text`` and
    ``source``: ``base_failed`` if a document has too few or too repetitive
    words, ``kept`` if it hasn't and its host didn't fail either. A document
    without a source is judged by itself."""
    spark = documents.sparkSession
    path = scratch_path(spark, "quality")
    measure(documents).write.parquet(path)
    measured = spark.read.parquet(path)
    failed = host_verdicts(measured).where("host_failed").select("source", "host_failed")
    return (measured.join(failed, "source", "left")
            .withColumn("base_failed", F.expr(f"({RULES['few_words']}) or ({RULES['repeated_words']})"))
            .withColumn("kept", ~F.col("base_failed") & F.col("host_failed").isNull()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document: one row per row of
    ``documents`` with ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and
    ``kept``."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
