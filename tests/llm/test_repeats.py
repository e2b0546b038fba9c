"""Repeated byte strings, lines and documents against brute force."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from document_fixtures import documents

from loadgate.llm.components import connected_components
from loadgate.llm.line_dedup import repeated_lines, without_lines
from loadgate.llm.minhash import common_shingles, near_duplicates
from loadgate.llm.suffix_dedup import WINDOW, without_repeats
from loadgate.llm.word_hashes import hash_words


def words(rng, n):
    return " ".join(rng.choice("ab cde fgh ij klm nöp qr stu vw xyz".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, passages with changed surroundings, periodic and odd ones."""
    rng = random.Random(7)
    passage = words(rng, 80)
    rows = [None, "", " \n\t", "x", "ab" * 400, "a" * 1000, passage, passage, words(rng, 3000)]
    rows += [words(rng, rng.randrange(30)) + passage[rng.randrange(60) :] + words(rng, 20) for _ in range(12)]
    base = words(rng, 200).split()
    for _ in range(10):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append("\n".join(" ".join(copy[i : i + 20]) for i in range(0, 200, 20)))
    return list(enumerate(rows))


@pytest.mark.parametrize("group", [50_000, 3])
def test_repeated_bytes(documents, texts, group):
    data = {doc_id: (text or "").encode() for doc_id, text in texts}
    starts = Counter(text[i : i + WINDOW] for text in data.values() for i in range(len(text) - WINDOW + 1))
    found = {row.doc_id: row for row in without_repeats(documents(texts), group).collect()}
    assert len(found) == len(texts)
    for doc_id, text in data.items():
        gone = set()
        for i in range(len(text) - WINDOW + 1):
            if starts[text[i : i + WINDOW]] > 1:
                gone.update(range(i, i + WINDOW))
        row = found[doc_id]
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(gone), sum(i - 1 not in gone for i in gone))


def test_repeated_rows_repeat_each_other(documents):
    text = words(random.Random(1), 60)
    assert [row.n_removed for row in without_repeats(documents([(1, text), (1, text)])).collect()] == [len(text.encode())] * 2


def within_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return a == b
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_repeated_lines(documents, texts):
    lines = [((doc_id, i), line.split()) for doc_id, text in texts for i, line in enumerate((text or "").encode().split(b"\n")) if len(line.split()) >= 8]
    expected = {place for n, (place, line) in enumerate(lines) if any(within_one(other, line) for _, other in lines[:n])}
    table = documents(texts)
    repeated = repeated_lines(table)
    assert {tuple(row) for row in repeated.collect()} == expected
    left = without_lines(table, repeated)
    assert left.columns == table.columns
    for row in left.collect():
        text = dict(texts)[row.doc_id]
        assert row.text == (text if text is None else "\n".join(line for i, line in enumerate(text.split("\n")) if (row.doc_id, i) not in expected))


def test_short_lines_repeat_equal_lines_only(documents):
    table = documents([(1, "Released under the MIT License.\n\none two three\nend"), (2, "one two  three\n\none two four\nend\nReleased under the MIT License."), (3, "end\n \nend")])
    assert {tuple(row) for row in repeated_lines(table).collect()} == {(2, 0), (2, 3), (2, 4), (3, 0), (3, 2)}


@pytest.mark.parametrize("each", [2, 5])
def test_near_duplicates(documents, texts, each):
    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[i : i + each]) for i in range(max(1, len(own) - each + 1))} if own else set()

    sets = {doc_id: shingles(text) for doc_id, text in texts}
    root = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates(documents(texts), each).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in rows} == {i: (len(x), root[i], root[i] == i) for i, x in sets.items()}


def test_components_of_random_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    root = {node: node for link in links for node in link}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert {tuple(row) for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == {(n, root[n]) for n in linked}


def test_empty_table(documents):
    nothing = documents([(1, "x")]).where("false")
    assert without_repeats(nothing).count() == repeated_lines(nothing).count() == near_duplicates(nothing).count() == 0


def test_common_shingles():
    rng = random.Random(7)
    sides = [[sorted(rng.sample(range(30_000), n)) for n in sizes] for sizes in ((20_000, 1, 300), (25_000, 40))]
    got = common_shingles(tuple(pa.array(side, pa.list_(pa.int64())) for side in sides))
    assert got.tolist() == [[len(set(a) & set(b)) for b in sides[1]] for a in sides[0]]


def test_near_duplicates_around_the_limit(documents):
    """Made-up copies of one text, each with many changes, so that some
    pairs in a group are links and others just miss."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    texts = []
    for doc_id in range(150):
        own = list(base)
        for _ in range(rng.randrange(12)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
        texts.append((doc_id, " ".join(own)))
    sets = {doc_id: set(zip(text.split(), text.split()[1:])) for doc_id, text in texts}
    root = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and 100 * len(x & y) >= 80 * len(x | y)]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert len(set(root.values())) > 10
    assert {row.doc_id: row.component_id for row in near_duplicates(documents(texts)).collect()} == root


def test_lines_of_rows_that_share_an_id(documents):
    line = "one two three four five six seven eight nine ten"
    table = documents([(1, "short"), (1, f"a\nb\n{line}"), (2, f"x\n{line} more"), (2, "y"), (3, line), (3, line)])
    assert {tuple(row) for row in repeated_lines(table).collect()} == {(2, 1), (3, 0)}


def test_word_hashes():
    text = "ab  cd\tab\x0bé\x1cx\n\nab cd" * 50
    hashes, starts = hash_words(text.encode())
    own = re.findall(rb"[^\x20\x09-\x0D]+", text.encode())
    assert len(own) == len(hashes) == len(starts) and len(set(zip(own, hashes.tolist()))) == len(set(own)) == len(set(hashes.tolist()))
    assert [len(part) for part in hash_words(b"")] == [len(part) for part in hash_words(b" \n")] == [0, 0]
