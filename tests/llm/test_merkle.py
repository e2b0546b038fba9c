"""The manifest against one built plainly, node by node."""

from hashlib import sha256
from zlib import crc32

import pytest

from loadgate.llm import merkle


def plain_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return plain_hash(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row])


def plain_tree(nodes):
    """The top, and the siblings of each node by level."""
    level, places, ways = list(nodes), list(range(len(nodes))), [[] for _ in nodes]
    while len(level) > 1:
        for way, place in zip(ways, places, strict=True):
            first = place // 16 * 16
            way.append((level[first:place], level[place + 1 : first + 16]))
        level = [plain_hash(*level[i : i + 16]) for i in range(0, len(level), 16)]
        places = [place // 16 for place in places]
    return level[0], ways


def plain_manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: plain_tree([plain_leaf(row) for row in sorted(by_source[source], key=lambda row: (row[0], plain_leaf(row)))]) for source in sources}
    root, upper = plain_tree([trees[source][0] for source in sources])
    expected = []
    for source, above in zip(sources, upper, strict=True):
        top, ways = trees[source]
        for row, way in zip(sorted(by_source[source], key=lambda row: (row[0], plain_leaf(row))), ways, strict=True):
            text = row[4]
            if text is not None and crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = plain_leaf((*row[:4], text))
            for before, after in way + above:
                node = plain_hash(*before, node, *after)
            expected.append((row[0], plain_leaf(row), top, root, plain_hash(*[d for before, after in way + above for d in before + after]), node, node == root))
    return sorted(expected)


def rows_of(sizes):
    """Made-up documents, with sizes by source; every seventh lacks its text."""
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id = (doc_id * 31 + 7) % 1_000_003
            rows.append((doc_id, source, None if doc_id % 3 else "en", None if doc_id % 4 else 5, None if doc_id % 7 == 0 else f"Text É {doc_id}" if doc_id % 2 else f"low {doc_id}"))
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 17, None: 3, "-": 16, "é": 1, "": 2},
    {"big": 9000, **{f"host{i}": 1 + i % 3 for i in range(300)}},
])
def test_manifest_equals_plain_tree(spark, workdir, sizes):
    rows = rows_of(sizes)
    if len(rows) > 20:
        rows += rows[:2]  # repeated rows
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, source string, lang string, n_chars long, text string, tree int, place int")
    table.write.parquet(f"{workdir}/documents.parquet")
    assert sorted(map(tuple, merkle.tampered_manifest(spark, workdir).collect())) == plain_manifest(rows)


def test_blocks_of_one_level_and_many_rounds(spark):
    leaves = spark.createDataFrame([(i, None, f"{i:064x}", None) for i in range(700)], "doc_id long, source string, leaf string, changed string")
    expected = {row.doc_id: tuple(row) for row in merkle.manifest(leaves).collect()}
    # Three rounds of one level each give what one round of three levels gives.
    assert {row.doc_id: tuple(row) for row in merkle.manifest(leaves, 1).collect()} == expected


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string, changed string")
    assert merkle.manifest(empty).collect() == []
