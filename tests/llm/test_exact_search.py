"""Largest inner products against all of them; all vectors are made up for the test."""

import numpy as np
import pytest

from rollcall.llm import exact_search


def test_statistics_bound_distances():
    vectors = np.random.default_rng(0).normal(size=(60, 21)) * 100
    apart = ((vectors[:, None] - vectors) ** 2).sum(2)
    before = np.zeros_like(apart)
    for segments in (1, 4, 16, 50):
        found = exact_search.segment_statistics(vectors, segments)
        bound = ((found[:, None] - found) ** 2).sum(2)
        assert (bound <= apart + 1e-6).all() and np.allclose((found ** 2).sum(1), (vectors ** 2).sum(1))
        before = bound
    assert np.allclose(before, apart)


@pytest.mark.parametrize("smooth, size, block", [(False, 1.0, 16 << 20), (True, 1.0, 4096), (True, 1e5, 16 << 20)])
def test_against_all_products(spark, monkeypatch, smooth, size, block):
    monkeypatch.setattr(exact_search, "BLOCK_BYTES", block)
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors = ((vectors.cumsum(1) if smooth else vectors) * size).astype(np.float32)
    vectors[2000:2200] = vectors[0]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3050, [float("nan")] * 24), (3100, [None] * 24), (3150, [1.0]), (None, [0.5] * 24), (3001, [])]
    found = exact_search.largest_products(
        spark.createDataFrame(table + odd, "vec_id long, embedding array<float>").repartition(3)).collect()
    whole = np.floor(vectors.astype(float) * 256).astype(np.int64)
    expected = []
    for q in range(0, 3000, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:5]
        expected += [(q, r + 1, i, score[i]) for r, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert exact_search.largest_products(spark.createDataFrame([], schema)).collect() == []
    found = exact_search.largest_products(spark.createDataFrame([(0, [1.0, 0.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0])], schema))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 3, 0), (0, 2, 3, 0)]
