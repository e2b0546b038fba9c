"""Byte-level BPE encoding and decoding by a file of merge ranks.

Words that a worker has not seen are encoded together: words of like
length form a padded matrix of token ids, and in each round every row
merges its leftmost pair of the lowest rank. Ranks of pairs come from a
hash table held in arrays; rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.text_chunks import ChunkCache, token_ids

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Longer words (in bytes) are merged one by one with a heap instead of in a matrix.
MATRIX_BYTES = 256
_NONE = np.iinfo(np.int32).max


class PairTable:
    """Rank of the merged token by the ids of a pair, as a hash table of
    ``slots`` buckets whose entries lie in a few parallel arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int], slots_log2: int = 20):
        self.shift = np.uint64(64 - slots_log2)
        keys = np.array([a << 32 | b for a, b in pairs] or [0], dtype=np.uint64)
        merged = np.array(list(pairs.values()) or [_NONE], dtype=np.int32)
        slot = self._slot(keys)
        order = np.argsort(slot, kind="stable")
        slot, keys, merged = slot[order], keys[order], merged[order]
        depth = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self.keys = np.full((int(depth.max()) + 1, 1 << slots_log2), np.uint64(2**64 - 1))
        self.merged = np.full(self.keys.shape, _NONE, dtype=np.int32)
        self.keys[depth, slot] = keys
        self.merged[depth, slot] = merged

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the largest integer where there is no merge.
        An id of -1 stands for padding and merges with nothing."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32).astype(np.uint64)
        slot = self._slot(keys)
        found = np.full(left.shape, _NONE, dtype=np.int32)
        for level_keys, level_merged in zip(self.keys, self.merged, strict=True):
            np.copyto(found, level_merged[slot], where=level_keys[slot] == keys)
        return found


class ByteBpe:
    """Encoder and decoder for a ``.tiktoken`` rank file."""

    def __init__(self, rank_file: str, split_pattern: str):
        with open(rank_file, "rb") as lines:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.split = regex.compile(split_pattern).findall
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = {
            (self.ids[token[:i]], self.ids[token[i:]]): rank
            for token, rank in self.ids.items() for i in range(1, len(token))
            if token[:i] in self.ids and token[i:] in self.ids
        }
        self.table = PairTable(self.pairs)
        self.words = ChunkCache(self.encode_words)
        self.chunks = ChunkCache(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, as bytes of 32-bit integers."""
        split = [self.split(chunk) for chunk in chunks]
        known = self.words.values(split)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, which the split pattern no longer divides."""
        raw = [word.encode("utf-8") for word in words]
        found: list[bytes] = [b""] * len(raw)
        buckets: dict[int, list[int]] = {}
        for i, word in enumerate(raw):
            if len(word) > MATRIX_BYTES:
                found[i] = self.encode_long(word)
            else:
                buckets.setdefault(len(word) if len(word) < 16 else 1 << (len(word) - 1).bit_length(), []).append(i)
        for width, rows in buckets.items():
            for start in range(0, len(rows), step := max(1, 2_000_000 // width)):
                part = rows[start : start + step]
                for i, ids in zip(part, self.encode_matrix([raw[i] for i in part], width), strict=True):
                    found[i] = ids
        return found

    def encode_matrix(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes."""
        length = np.array([len(word) for word in words])
        raw = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), dtype=np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < length[:, None], self.of_byte[raw], np.int32(-1))
        ranks = np.full(ids.shape, _NONE, dtype=np.int32)
        ranks[:, :-1] = self.table.ranks(ids[:, :-1], ids[:, 1:])
        found: list[bytes] = [b""] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NONE
            if done.any():
                for row, own, n in zip(rows[done], ids[done], length[rows[done]], strict=True):
                    found[row] = own[:n].tobytes()
                more = ~done
                rows, ids, ranks, at, best = rows[more], ids[more], ranks[more], at[more], best[more]
                if not len(rows):
                    break
            # Each row loses the right half of its pair; what follows moves up.
            each, last = np.arange(len(rows)), ids.shape[1] - 1
            ids[each, at] = best
            source = np.minimum(np.arange(last + 1) + (np.arange(last + 1) > at[:, None]), last)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[:, last], ranks[:, last] = -1, _NONE
            length[rows] -= 1
            after = np.minimum(at + 1, last)
            ranks[each, at] = np.where(at < last, self.table.ranks(ids[each, at], ids[each, after]), _NONE)
            before = at > 0
            ranks[each[before], at[before] - 1] = self.table.ranks(ids[each[before], at[before] - 1], ids[each[before], at[before]])
        return found

    def encode_long(self, word: bytes) -> bytes:
        """The same merges for one long word: a heap holds its pairs by rank
        and place, so the time grows little faster than the length."""
        ids = self.of_byte[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (rank := self.pairs.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j == len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (new := self.pairs.get((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (new, left, ids[left], ids[right]))
        return np.array([i for i in ids if i >= 0], dtype="<i4").tobytes()


@lru_cache(maxsize=1)
def codec(rank_file: str, split_pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """This worker's encoder for a rank file."""
    return ByteBpe(rank_file, split_pattern)


def encode(text: Column | str, rank_file: str, split_pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as ``array<int>``; null and empty texts
    have none. ``rank_file`` must be readable on every executor."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return token_ids(texts, codec(rank_file, split_pattern).chunks)

    return ids_of(text)


def decode(ids: Column | str, rank_file: str) -> Column:
    """The bytes that token ids stand for; null gives null, and an id that
    the rank file lacks raises an error."""

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        token = codec(rank_file).tokens.__getitem__
        return pa.array([None if own is None else b"".join(map(token, own.tolist())) for own in (
            x.values.to_numpy() if x.is_valid else None for x in lists)], type=pa.binary())

    return bytes_of(ids)


def encoding_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both.

    One row per row of ``documents``: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes, which are those of the text).
    A null text counts as empty.
    """
    rank_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    encoded = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", encode("text", rank_file).alias("ids"))
    return encoded.select("doc_id", "ids", decode("ids", rank_file).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
