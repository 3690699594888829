"""Fighter scores solve their equations, whatever side a result was stored from."""

from __future__ import annotations

import numpy as np
import pytest

from ringside.plans.results import rank_fighters

# Made-up results: a cycle, a rematch, a win stored from both sides, a draw and an unknown result.
EDGES = [
    ("f1", "a", "b", "win"), ("f1", "b", "a", "loss"), ("f2", "b", "c", "win"), ("f3", "c", "a", "win"),
    ("f4", "a", "b", "win"), ("f5", "d", "a", "win"), ("f6", "e", "d", "draw"), ("f7", "e", "a", None),
]
SCHEMA = "fight string, fighter string, opponent string, result string"


def _solved(edges):
    wins = {(f, a, b) if r == "win" else (f, b, a) for f, a, b, r in edges if r in ("win", "loss")}
    ids = sorted({i for e in edges for i in e[1:3]})
    n, losses = len(ids), [sum(b == i for _, _, b in wins) for i in ids]
    passed = np.zeros((n, n))
    for _, a, b in wins:
        passed[ids.index(a), ids.index(b)] += 1 / losses[ids.index(b)]
    unbeaten = np.outer(np.ones(n), [count == 0 for count in losses]) / n
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * (passed + unbeaten), np.full(n, 0.15 / n))))


def test_scores_equal_the_solved_equations(spark):
    rows = {r["id"]: r for r in rank_fighters(spark.createDataFrame(EDGES, SCHEMA)).collect()}
    assert {i: r["score"] for i, r in rows.items()} == pytest.approx(_solved(EDGES), rel=1e-9)
    assert sum(r["score"] for r in rows.values()) == pytest.approx(1)
    assert (rows["a"]["wins"], rows["a"]["losses"]) == (2, 2) and (rows["e"]["wins"], rows["e"]["losses"]) == (0, 0)


def test_no_results_give_equal_scores_and_no_edges_no_rows(spark):
    draws = spark.createDataFrame([("f", "a", "b", "draw")], SCHEMA)
    assert [r["score"] for r in rank_fighters(draws).collect()] == pytest.approx([0.5, 0.5])
    assert rank_fighters(spark.createDataFrame([], SCHEMA)).count() == 0
