"""The tree search against the inner products of all pairs."""

import math

import numpy as np
import pytest

from marquee.llm import metric_tree
from marquee.llm.metric_tree import highest_products

SCHEMA = "vec_id long, embedding array<double>, page string, score string"


def brute_force(rows: list[tuple], every: int, k: int) -> list[tuple]:
    usable = [(i, key, [math.floor(64 * x) for x in v]) for i, (key, v) in enumerate(rows) if key is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for i, key, query in usable:
        if key % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v, strict=False)), other) for j, other, v in usable if j != i)[:k]
            result += [(key, rank, other, -score) for rank, (score, other) in enumerate(scores, 1)]
    return sorted(result)


def searched(spark, rows: list[tuple], every: int, k: int) -> list[tuple]:
    vectors = spark.createDataFrame([(key, v, "x", "x") for key, v in rows], SCHEMA)
    return sorted(tuple(r) for r in highest_products(vectors, every, k).collect())


@pytest.fixture
def small_pages(monkeypatch):
    for name, value in {"N_ROUTING": 6, "PAGE_ROWS": 16, "TASK_ROWS": 100, "QUERY_BLOCK": 40, "AT_ONCE": 13}.items():
        monkeypatch.setattr(metric_tree, name, value)


def test_equals_all_pairs(spark, small_pages):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(7, 8))
    rows = [(i, (centres[i % 7] * (1 + i % 3) + rng.normal(size=8) * 0.05).tolist()) for i in range(500)]
    rows += [(1000 + i, rows[3][1]) for i in range(150)]  # copies of one vector
    rows += [(2000, None), (2010, [None] * 8), (2020, [math.nan] * 8), (2030, [math.inf] * 8), (None, [1.0] * 8), (2040, []), (2050, [1.0, 2.0]), (2060, [1e5] * 8), (2070, [-1e5] * 8), (2080, [0.0] * 8)]
    assert searched(spark, rows, 10, 5) == brute_force(rows, 10, 5)


def test_fewer_rows_than_asked_for(spark):
    rows = [(20, [0.5, -0.5]), (20, [0.25, 1.0]), (3, [1.0, 1.0])]
    assert searched(spark, rows, 20, 20) == brute_force(rows, 20, 20)
    assert searched(spark, rows[:1], 20, 20) == searched(spark, [], 20, 20) == []


def test_far_pages_are_left_out():
    """With vectors in distant groups, a query's bounds rule out all pages but its own."""
    groups = [np.random.default_rng(g).integers(-3, 4, (20, 4)) + 1000 * np.eye(4, dtype=int)[g] for g in range(4)]
    routing = np.stack([g[0] for g in groups])
    built = [metric_tree.Page.build(g, routing[g], np.arange(20) + 100 * g, vectors) for g, vectors in enumerate(groups)]
    pages = [metric_tree.Page.read({"page": g, **row}) for g, row in enumerate(built)]
    for page in pages[1:]:
        page.vectors = None  # reading it would fail
    query = metric_tree.Queries(np.array([9]), np.array([0]), np.array([5]), np.array([metric_tree.NONE]), groups[0][:1])
    which, score, ids = metric_tree.search(pages, routing, query, 5)
    assert len(which) == 5 and ids.max() < 20 and score.min() > 900_000
