"""Spans of texts found, replaced and written by DataFrame functions alone.

The time that these functions take grows with the length of a text, not with
its square, whatever the number of spans in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items whose results are put together at once, and characters in a block of text.
_CHUNK = 256
_BLOCK_BITS = 10
_BLOCK = 1 << _BLOCK_BITS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def scan(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` returns for each item of an array, as an array of ``kind``.

    ``step`` gets the place reached so far (0 at first) and an item; it returns
    the new place and the item's result. Results are gathered in chunks, since
    adding to an array copies it.
    """
    state = f"struct<end:int,out:array<{kind}>>"

    def add(done: Column, item: Column) -> Column:
        end, out = step(done["end"], item)
        return F.struct(end.alias("end"), F.concat(done["out"], F.array(out)).alias("out")).cast(state)

    def add_chunk(done: Column, chunk: Column) -> Column:
        reached = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0))
        start = F.struct(reached.alias("end"), F.array().cast(f"array<{kind}>").alias("out")).cast(state)
        return F.concat(done, F.array(F.aggregate(chunk, start, add)))

    chunks = let(items, lambda every: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(every) - 1, F.lit(0)), F.lit(_CHUNK)), lambda i: F.slice(every, i + 1, F.lit(_CHUNK))))
    return F.aggregate(chunks, F.array().cast(f"array<{state}>"), add_chunk, lambda done: F.flatten(F.transform(done, lambda chunk: chunk["out"])))


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``end`` (in
    characters, exclusive) and ``value``. No match may be empty."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def place(end: Column, match: Column) -> tuple[Column, Column]:
        start = end + match["gap"]
        end = start + F.length(match["value"])
        return end, F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))

    # There is one gap more than there are matches.
    pairs = F.filter(F.zip_with(matches, gaps, lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"))), lambda pair: pair["value"].isNotNull())
    return scan(pairs, place, "struct<start:int,end:int,value:string>")


def text_blocks(text: Column) -> Column:
    """The text in blocks for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` to ``end``, without counting from the text's beginning."""
    first = F.shiftright(start, _BLOCK_BITS)
    own = F.slice(blocks, first + 1, F.shiftright(end, _BLOCK_BITS) - first + 1)
    return F.substring(F.array_join(own, ""), start - first * _BLOCK + 1, end - start)


def replace_spans(text: Column, spans: Column, new: Callable[[Column], Column]) -> Column:
    """The text with ``new(span)`` in place of each span. Spans are sorted by
    their start; overlapping ones count as one, replaced as the first is."""

    def fill(blocks: Column) -> Column:
        def piece(end: Column, span: Column) -> tuple[Column, Column]:
            return F.greatest(end, span["end"]), F.when(span["start"] >= end, F.concat(cut(blocks, end, span["start"]), new(span))).otherwise("")

        return F.array_join(scan(spans, piece, "string"), "")

    last = F.coalesce(F.array_max(F.transform(spans, lambda span: span["end"])), F.lit(0))
    return F.concat(let(text_blocks(text), fill), F.substring(text, last + 1, F.length(text)))


def blank_out(text: Column, spans: Column) -> Column:
    """The text with NUL characters in place of spans, so that all other characters stay in theirs."""
    return let(spans, lambda own: F.when(F.size(own) > 0, replace_spans(text, own, lambda span: F.repeat(F.lit("\0"), span["end"] - span["start"]))).otherwise(text))


def tagged(spans: Column, order: int, kind: str) -> Column:
    """Spans as ``struct<start, order, end, kind>``, which sort by start and then order."""
    return F.transform(spans, lambda span: F.struct(span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind).alias("kind")))


def spans_text(spans: Column) -> Column:
    """Tagged spans written as ``kind:start:end`` and joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
