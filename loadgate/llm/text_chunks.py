"""Texts cut into chunks that tokenizers treat independently.

A chunk is white space, then symbols, then letters and digits; each part
may be missing. No token of the supported tokenizers reaches from a letter
or digit into a symbol after it, or from either into white space after it,
so the tokens of a text are those of its chunks, one after another. Words
recur, so each distinct chunk is encoded once per worker and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode's white space, for use inside a character class.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}\\w]*\\w*").findall
_COARSE_CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
_WORD_END = re.compile(f"[^{WHITE}](?=[{WHITE}])")

#: Characters of text handled at once, and chunks remembered by a worker.
BATCH_CHARS = 3_000_000
REMEMBERED = 600_000
#: Kinds of bytes: ASCII white space, letters and digits, symbols; the rest belongs to other characters.
_SPACE, _LETTER, _SYMBOL, _OTHER = range(4)
_KINDS = np.array([_SPACE if b in b"\t\n\v\f\r " else _OTHER if b > 127 else _LETTER if chr(b).isalnum() else _SYMBOL for b in range(256)], dtype=np.uint8)


def split_words(texts: pa.Array, whole: tuple[str, ...] = ()) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Chunks of all texts without their white space, for tokenizers that drop
    it and compose accents and lower-case first, and the place where those of
    each text begin (and the last one's end).

    Chunks end before ASCII white space, and where a symbol follows a letter
    or digit, both ASCII: neither accents nor lower case reach across. In
    texts with one of the strings ``whole`` they end before white space only.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, data = texts.buffers()
    places = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    kinds = _KINDS[(raw := np.frombuffer(data or b"", dtype=np.uint8)[places[0] : places[-1]])]
    places = places - places[0]
    inside = kinds != _SPACE
    begins = inside.copy()
    begins[1:] &= (kinds[:-1] == _SPACE) | ((kinds[:-1] == _LETTER) & (kinds[1:] == _SYMBOL))
    for string in whole:
        for row in np.flatnonzero(pc.match_substring(texts, string)):
            own = slice(places[row] + 1, places[row + 1])
            begins[own] = inside[own] & ~inside[places[row] : places[row + 1] - 1]
    first = places[:-1][places[:-1] < places[1:]]
    begins[first] = inside[first]
    ends = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside))
    words = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(raw[inside]))
    return words.dictionary_encode(), np.searchsorted(np.flatnonzero(begins), places)


def split_chunks(text: str, whole: tuple[str, ...] = ()) -> list[str]:
    """Chunks of a text. Where it holds one of the strings ``whole``, which
    a tokenizer takes as one token, or an underscore, a symbol that regular
    expressions count among letters, chunks end only before white space."""
    if "_" in text or any(string in text for string in whole):
        return _COARSE_CHUNKS(text)
    return _CHUNKS(text)


def safe_pieces(text: str, limit: int = BATCH_CHARS) -> Iterator[str]:
    """Pieces of a long text, each ending where a word ends, of ``limit``
    characters and the rest of the word there."""
    start = 0
    while len(text) - start > limit and (end := _WORD_END.search(text, start + limit)):
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]


def balanced_arrays(texts: pa.Array, limit: int = BATCH_CHARS) -> Iterator[tuple[int, pa.Array]]:
    """Texts of about ``limit`` bytes together, with the row of the first. A
    longer text comes in pieces, each by itself."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        if stop == start + 1:
            for piece in safe_pieces(texts[start].as_py() or "", limit):
                yield start, pa.array([piece])
        else:
            yield start, texts.slice(start, stop - start)
        start = stop


def balanced_batches(texts: pa.Array, limit: int = BATCH_CHARS) -> Iterator[list[tuple[int, str]]]:
    """(row, piece) lists of about ``limit`` bytes each; null is empty."""
    for start, rows in balanced_arrays(texts, limit):
        yield [(start + i, text or "") for i, text in enumerate(rows.to_pylist())]


class ChunkCache:
    """Remembers what ``compute`` returned for each distinct chunk.

    ``compute`` gets a list of chunks and returns as many values. Beyond
    ``limit`` chunks the memory is emptied, so a worker's use of memory is
    bounded whatever the number of distinct words.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = REMEMBERED):
        self.compute, self.limit, self.known = compute, limit, {}

    def values(self, chunk_lists: list[list[str]]) -> dict:
        """A mapping that covers every chunk of the lists."""
        distinct = set().union(*chunk_lists)
        missing = [chunk for chunk in distinct if chunk not in self.known]
        if len(self.known) + len(missing) > self.limit:
            self.known = {}
            missing = list(distinct)
        if missing:
            self.known.update(zip(missing, self.compute(missing), strict=True))
        return self.known


def token_ids(texts: pa.Array, cache: ChunkCache) -> pa.Array:
    """Token ids of each text as int lists. The cache's values are the ids
    of a chunk as the bytes of 32-bit little-endian integers."""
    parts: list[bytes] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for batch in balanced_batches(texts):
        chunks = [split_chunks(piece) for _, piece in batch]
        known = cache.values(chunks)
        for (row, _), own in zip(batch, chunks, strict=True):
            parts.append(b"".join(map(known.__getitem__, own)))
            counts[row] += len(parts[-1]) // 4
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))
