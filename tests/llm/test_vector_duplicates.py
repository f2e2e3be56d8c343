"""Near-duplicate embeddings against all pairs in numpy. All vectors are made up, damaged ones too."""

from __future__ import annotations

import numpy as np
import pytest

from postpulse.llm.vector_duplicates import near_duplicate_vectors

ROWS = "vec_id long, embedding array<double>, node string, component int"


def _vectors() -> np.ndarray:
    random = np.random.default_rng(8)
    alone = random.normal(size=(600, 12))
    copies = random.normal(size=12) + 0.05 * random.normal(size=(500, 12))
    # a chain: neighbours are links, the ends are not
    turn = np.linspace(0, np.pi / 2, 40)
    chain = np.zeros((40, 12))
    chain[:, 0], chain[:, 1] = np.cos(turn), np.sin(turn)
    return np.concatenate([alone, copies, chain * 1e200, np.repeat(alone[:1], 300, 0)])


def _brute_force(values: np.ndarray) -> list[tuple[int, int]]:
    unit = values / np.abs(values).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    component = np.arange(len(values))
    a, b = np.nonzero(linked)
    for _ in range(len(values)):
        np.minimum.at(component, a, component[b])
    return list(zip(linked.sum(1).tolist(), component.tolist()))


@pytest.fixture(scope="module")
def table(spark):
    damaged = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows = [(k, v, "own column", 1) for k, v in enumerate([*_vectors().tolist(), *damaged])]
    return spark.createDataFrame(rows, ROWS).repartition(5)


@pytest.mark.parametrize("block", [2000, 100])
def test_matches_all_pairs(table, block):
    rows = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table, block=block).collect()}
    want = _brute_force(_vectors())
    assert len(rows) == table.count()
    for k in rows:
        n_links, component = want[k] if k < len(want) else (0, k)
        assert rows[k] == (n_links, component, k == component)


def test_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.1]), (5, [1.0, 0.1]), (None, [0.0, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found), key=str) == [(5, 2, 5, True), (5, 2, 5, True), (None, 0, None, True), (None, 2, 5, False)]


def test_empty_table(table):
    assert near_duplicate_vectors(table.limit(0)).count() == 0
