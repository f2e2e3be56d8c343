"""Whitened embeddings against the same arithmetic in numpy. All vectors are made up, damaged ones too."""

from __future__ import annotations

import numpy as np
import pytest

from postpulse.llm.whitening import fit_whitening, whiten

ROWS = "vec_id long, embedding array<double>, whitened string, row int, index string"


def _vectors() -> list[list[float]]:
    random = np.random.default_rng(5)
    spread = random.normal(size=(60, 6)) * [9, 5, 3, 2, 1, 0] + 1000
    return [*spread.tolist(), spread[0].tolist(), spread[0].tolist()]


@pytest.fixture(scope="module")
def table(spark):
    damaged = [None, [], [None] * 6, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5, [1.0, 2.0]]
    rows = [(k, v, "own column", 7, "x") for k, v in enumerate([*_vectors(), *damaged])]
    return spark.createDataFrame([*rows, (None, _vectors()[1], None, None, None)], ROWS).repartition(5)


def test_matches_numpy(table):
    found = fit_whitening(table, components=4)
    different = np.unique(np.array(_vectors()), axis=0)
    centred = different - different.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(different))
    assert found.n == len(different) and found.identity_error < 1e-9
    assert np.allclose(found.variances, values[::-1][:4])
    assert np.isclose(found.total_variance, values.sum())
    rows = whiten(table, found).collect()
    assert sorted(r["row"]["vec_id"] for r in rows if r["row"]["vec_id"] is not None) == list(range(len(_vectors())))
    want = {k: (np.array(v) - different.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]) for k, v in enumerate(_vectors())}
    for r in rows:
        assert np.allclose(np.abs(r["whitened"]), np.abs(want[1 if r["row"]["vec_id"] is None else r["row"]["vec_id"]]))
        assert r["row"]["index"] in ("x", None)


def test_directions_without_variance_give_no_component(table, spark):
    assert len(fit_whitening(table, components=6).variances) == 5
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    found = fit_whitening(same)
    assert found.n == 1 and [r["whitened"] for r in whiten(same, found).collect()] == [[], []]


def test_whole_numbers_far_from_zero_stay_exact(spark):
    rows = [(k, [10**12 + k, 10**12 - 3 * k]) for k in range(8)]
    found = fit_whitening(spark.createDataFrame(rows, "vec_id long, embedding array<long>"))
    assert found.sums.tolist() == [8 * 10**12 + 28, 8 * 10**12 - 84]
    assert np.allclose(found.variances, [52.5])


def test_wide_vectors_fall_into_several_blocks(spark):
    values = np.random.default_rng(2).normal(size=(12, 1500))
    found = fit_whitening(spark.createDataFrame(list(enumerate(values.tolist())), "vec_id int, embedding array<double>"), components=3)
    want = np.linalg.svd(values - values.mean(0), compute_uv=False)[:3] ** 2 / 12
    assert np.allclose(found.variances, want) and found.identity_error < 1e-9


def test_empty_table(table):
    assert fit_whitening(table.limit(0)) is None
    assert whiten(table.limit(0), fit_whitening(table)).count() == 0
