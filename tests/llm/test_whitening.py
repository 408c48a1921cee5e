"""Whitening against NumPy on one machine."""

import numpy as np
import pytest

from lojista.llm import whitening


def check(vectors):
    rows = [(r.vec_id, np.floor(np.array(r.embedding, float) * 256).astype(int)) for r in vectors.collect()
            if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    width = max(len(x) for _, x in rows)
    rows = [(i, x) for i, x in rows if len(x) == width]
    x = np.unique([x for _, x in rows], axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:4]
    n, total = len(x), x.sum(axis=0)
    found = whitening.whiten(vectors).collect()
    assert len(found) == 4 * len(rows)
    expected = {}
    for i, c in rows:
        places = (c - total / n) @ axes[:, order] / np.sqrt(values[order])
        expected.setdefault(i, []).append((int(((n * c - total) ** 2).sum()), places))
    signs = {}
    for r in found:
        assert r.n == n and r.identity_error < 1e-4
        assert r.explained == pytest.approx(values[order[r.component - 1]] / values.sum(), rel=1e-6)
        near = [p[r.component - 1] for deviation, p in expected[r.vec_id] if deviation == r.deviation]
        assert near and min(abs(abs(r.whitened) - abs(p)) for p in near) < 1e-6
        if len(expected[r.vec_id]) == 1 and abs(near[0]) > 1e-3:
            signs.setdefault(r.component, set()).add(np.sign(r.whitened / near[0]))
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_matches_numpy(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        check(spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet"))


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(rng.normal(size=(3000, 6)).astype(np.float32))]
    rows += [(5000, rows[0][1], "x"), (5001, None, "x"), (5002, [], "x"), (5003, [float("nan")] * 6, "x"), (5004, [1.0, None] * 3, "x"), (5005, [1.0, 2.0], "x"),
             (5006, [float("inf")] * 6, "x"), (None, rows[1][1], None), (0, rows[0][1], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")
    check(vectors)
    assert whitening.whiten(vectors.limit(0)).isEmpty()
    assert whitening.whiten(vectors.filter("vec_id = 5000")).isEmpty()  # one vector has no variance
