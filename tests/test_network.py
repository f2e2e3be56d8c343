"""Account network jobs against dense solutions. All posts and handles are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postpulse.operators.network import influence, mention_links

LINKS = "source string, target string"


def _dense(links: list[tuple[str, str]], damping: float = 0.85) -> dict[str, float]:
    names = sorted({name for link in links for name in link})
    place = {name: k for k, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for source, target in links:
        passed[place[target], place[source]] = 1
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / len(names))
    solved = np.linalg.solve(np.eye(len(names)) - damping * passed, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, solved))


def _random_links(accounts: int, count: int) -> list[tuple[str, str]]:
    own = random.Random(accounts)
    found = {(f"a{own.randrange(accounts)}", f"a{int(accounts * own.random() ** 3)}") for _ in range(count)}
    return sorted(link for link in found if link[0] != link[1])


@pytest.mark.parametrize(
    "links",
    [
        _random_links(80, 300),
        [(f"fan{k}", "star") for k in range(200)] + [("star", "fan0")],
        [(f"n{k}", f"n{(k + 1) % 30}") for k in range(30)] + [("n0", "n7")],
        [("a", "b")],
    ],
    ids=["random", "star", "ring", "pair"],
)
def test_influence_matches_a_dense_solution(spark, links):
    found = {r["account"]: r for r in influence(spark.createDataFrame(links, LINKS)).collect()}
    want = _dense(links)
    assert set(found) == set(want) and sum(r["influence"] for r in found.values()) == pytest.approx(1)
    for name, value in want.items():
        assert found[name]["influence"] == pytest.approx(value, rel=1e-3)
        assert found[name]["mentioned_by"] == sum(target == name for _, target in links)


def test_no_links(spark):
    assert influence(spark.createDataFrame([], LINKS)).count() == 0


def test_mention_links(spark):
    posts = [
        ("Anna", "RT @Ben: hello @carl, @BEN and @anna"), ("anna", "@ben again"), ("ben", "mail me at x@y_z"),
        ("carl", None), (None, "@anna"), ("", "@anna"), ("dora", "no one @ all"),
    ]
    links = mention_links(spark.createDataFrame(posts, "username string, text string")).collect()
    assert sorted(map(tuple, links)) == [("anna", "ben"), ("anna", "carl"), ("ben", "y_z")]
