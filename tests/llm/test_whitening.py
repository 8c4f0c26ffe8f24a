"""Whitened vectors against numpy, on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tiffin.llm import whitening
from tiffin.llm.whitening import embedding_whitening, whiten


def frame(spark, x):
    return spark.createDataFrame([(i, v, "kept") for i, v in enumerate(x.tolist())], "vec_id long, x array<long>, row string")


def test_against_numpy(spark, monkeypatch):
    # Several blocks, and several tasks for the scatter matrix.
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 60)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    r = np.random.default_rng(5)
    x = (r.normal(size=(150, 6)) @ r.normal(size=(6, 6)) * 500).astype(np.int64) + 10**8
    found = whiten(frame(spark, x), 4)
    centred = x - x.mean(axis=0)
    variance, direction = np.linalg.eigh(centred.T @ centred / len(x))
    wanted = centred @ direction[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    rows = sorted(found.rows.collect())
    assert found.rows.columns == ["vec_id", "x", "row", "whitened"] and len(rows) == 150
    np.testing.assert_allclose(np.abs([row["whitened"] for row in rows]), np.abs(wanted), atol=1e-8)
    np.testing.assert_allclose(found.explained, (variance[::-1] / variance.sum())[:4])
    assert (found.n, found.sums) == (150, x.sum(axis=0).tolist()) and found.identity_error < 1e-10


def test_directions_without_variance_are_left_out(spark):
    flat = np.array([[1, 7, 2], [3, 7, 6], [5, 7, 10], [9, 7, 18]])
    found = whiten(frame(spark, flat))
    assert len(found.explained) == 1 and found.identity_error < 1e-10
    assert {len(r["whitened"]) for r in found.rows.collect()} == {1}
    same = whiten(frame(spark, np.array([[1, 2], [1, 2]])))
    assert [r["whitened"] for r in same.rows.collect()] == [[], []] and same.explained == []
    assert whiten(frame(spark, flat[:0])).rows.count() == 0


@pytest.mark.parametrize("rows, kept", [([], set()), (
    [(i, [0.1 * i, 0.5, (-0.3) ** i]) for i in range(9)] + [(9, None), (10, [None, 1.0, 1.0]), (11, [float("nan"), 1.0, 1.0]), (12, [float("inf"), 1.0, 1.0]), (13, []), (14, [1.0]), (1, [0.1, 0.5, -0.3])], set(range(9)),
)])
def test_odd_embeddings(spark, scratch, rows, kept):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = embedding_whitening(spark, scratch)
    assert got.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    found = got.collect()
    assert {r["vec_id"] for r in found} == kept
    if kept:
        x = np.array([np.floor(np.float32(v).astype(float) * 1024) for i, v in rows if i in kept]).astype(np.int64)
        deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
        wanted = {(i, d) for (i, _), d in zip([row for row in rows if row[0] in kept], deviation.tolist())}
        assert {(r["vec_id"], r["deviation"]) for r in found} == wanted and {r["n"] for r in found} == {10}
