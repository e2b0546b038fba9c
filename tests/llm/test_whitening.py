"""Whitening against plain exact sums and NumPy's own covariance."""

import math
import random

import numpy as np
import pytest

from loadgate.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, component int")


def odd_rows():
    """Made-up vectors; some hold no number, repeat or lie far off."""
    rng = random.Random(4)
    rows = [(i, [rng.gauss(3 * k, 1 + k) + (0 if k else rng.random()) for k in range(5)]) for i in range(400)]
    rows += rows[:3] + [(500, [1e5, 0.0, -1e5, 5.0, 1.0])]
    return rows, [(600, None), (601, [None] * 5), (602, [1.0, float("nan"), 0.0, 0.0, 0.0]), (603, [math.inf] + [0.0] * 4), (604, []), (605, [1.0, 2.0])]


def test_whitened_rows(spark, workdir):
    used, unused = odd_rows()
    vectors(spark, used + unused).write.parquet(f"{workdir}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, workdir).collect()
    whole = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v in used]
    n, sums = len(whole), [sum(column) for column in zip(*whole)]
    far = sorted((i, min(d, d if d < 2**63 else -1)) for (i, _), row in zip(used, whole) for d in [sum((n * x - s) ** 2 for x, s in zip(row, sums))] for _ in range(5))
    assert sorted((row.vec_id, -1 if row.deviation is None else row.deviation) for row in found) == far
    exact = np.array([[x - s / n for x, s in zip(row, sums)] for row in whole])
    values, directions = np.linalg.eigh(np.cov(exact.T, bias=True))
    for k in range(1, 6):
        own = sorted((row.vec_id, row.whitened) for row in found if row.component == k)
        expected = exact @ directions[:, -k] / math.sqrt(values[-k])
        expected = np.array([y for _, y in sorted(zip([i for i, _ in used], expected))])
        actual = np.array([y for _, y in own])
        assert min(np.abs(actual - expected).max(), np.abs(actual + expected).max()) < 1e-4
    assert {row.n for row in found} == {n} and found[0].identity_error < 1e-4
    assert math.isclose(sum({row.component: row.explained for row in found}.values()), 1)


def test_sums_beyond_64_bits_are_exact(spark):
    rows = [(i, [float(2**38 + 2**20 * (i % 3)), float(i % 2)]) for i in range(6)]
    model = whitening.fit(vectors(spark, rows))
    whole = np.array([[64 * int(c) + 1_000_000 for c in v] for _, v in rows], dtype=object)
    assert model.sums == tuple(whole.sum(axis=0))
    assert math.isclose(model.variances[0], 2**52 * 2 / 3, rel_tol=1e-12) and math.isclose(model.variances[1], 1024, rel_tol=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, workdir, rows):
    vectors(spark, rows).write.parquet(f"{workdir}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, workdir).collect() == []
