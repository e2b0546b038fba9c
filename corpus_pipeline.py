"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with
the columns of ``documents``; the last returns packed sequences. ``run``
writes each stage's result to the shared scratch folder and reads it again,
so a stage starts from files and never repeats the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm import language_id, line_dedup, minhash, packing, pii
from loadgate.session import scratch_path

#: Posterior probability below which a document's language counts as unclear.
MIN_LANGUAGE_SCORE = 0.5
#: Words in a shingle when whole documents are compared.
SHINGLE_WORDS = 5
#: Words whose tokens a worker remembers: fewer than when packing is all that
#: it does, since workers also hold memory of earlier stages.
REMEMBERED_WORDS = 200_000
#: Rows handed to a Python worker at once, since Spark and the worker each hold their whole texts.
BATCH_ROWS = 2_000


def _few_at_once(spark: SparkSession) -> None:
    """Have the session hand at most ``BATCH_ROWS`` rows to a Python worker at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:  # without a limit it is 0 or less
        spark.conf.set(setting, str(BATCH_ROWS))


def _apart(docs: DataFrame) -> DataFrame:
    """Each document as one column, so that no name of its own can clash with added ones."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is recognisably in one of the languages of
    the column ``lang``; null texts and texts without letters go, and so do
    texts much less likely in the best of these languages than its own are."""
    _few_at_once(spark)
    model = language_id.fit(docs)
    usual = language_id.usual_likelihoods(spark, docs)
    # One condition, so that the same Python workers find the language and the likelihood.
    known = ((F.col("found.lang") != language_id.UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)
             & ~language_id.is_unlike(F.col("likelihood"), usual))
    return _apart(docs).withColumns({"found": language_id.predict(spark, "row.text", *model),
                                     "likelihood": language_id.likelihood(spark, "row.text", *model)}).where(known).select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that an earlier line repeats. Documents of which
    nothing is left go, since other documents hold all their lines."""
    _few_at_once(spark)
    left = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    return left.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group,
    and one of the rows that share both id and text."""
    _few_at_once(spark)
    groups = minhash.near_duplicates(docs, SHINGLE_WORDS)
    return docs.dropDuplicates(["doc_id", "text"]).join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind in angle brackets."""
    found = _apart(docs).withColumn("spans", pii.personal_spans(F.col("row.text"), pii.fit(docs))["every"])
    text = F.when(F.size("spans") > 0, pii.redact(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return found.select(text.alias("text"), "row").select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of equal length for training."""
    _few_at_once(spark)
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", remembered=REMEMBERED_WORDS, release=True)


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``data_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
