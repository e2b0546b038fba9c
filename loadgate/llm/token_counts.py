"""Token counts of whole texts under a tokenizer file.

Only lengths leave the Arrow function. Its batches are balanced by bytes,
and a long text is split where a word ends, which changes no token.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.text_chunks import ChunkCache, balanced_batches, split_chunks

#: Tokens a document may have before it is reported as over the limit.
TOKEN_LIMIT = 1024


@lru_cache(maxsize=1)
def chunk_lengths(tokenizer_file: str) -> tuple[ChunkCache, tuple[str, ...]]:
    """This worker's memory of chunk lengths for a tokenizer file, and the
    strings that the tokenizer takes whole."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())
    return ChunkCache(lambda chunks: map(len, tokenizer.encode_batch_fast(chunks, add_special_tokens=False))), whole


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of a text column, without begin, end or other
    added tokens. A null or empty text has none. ``tokenizer_file`` is a
    ``tokenizers`` JSON file of a byte-level BPE that every executor can
    read; its special strings inside texts count as one token each."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), dtype=np.int64)
        cache, whole = chunk_lengths(tokenizer_file)
        for batch in balanced_batches(texts):
            chunks = [split_chunks(piece, whole) for _, piece in batch]
            known = cache.values(chunks)
            for (row, _), own in zip(batch, chunks, strict=True):
                totals[row] += sum(map(known.__getitem__, own))
        return pa.array(totals)

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit.

    One row per row of ``documents``, repeated rows included: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``. A null text counts
    as empty.
    """
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
