"""What pages say of a fight is compared as a plain loop over all their rows compares it."""

from __future__ import annotations

import os

import pytest

from ringside.operators import entities as E
from ringside.plans.cross_check import compare_fights, fight_cross_check

MIRROR = {"win": "loss", "loss": "win"}


def plain_comparison(cards, details, histories):
    found = []
    for fight in {r["fight"] for r in cards} | {r["id"] for r in details} | {r["fight"] for r in histories}:
        if fight is None:
            continue
        pages = [r for r in details if r["id"] == fight]
        good = [r for r in pages if r["error"] is None]
        told = [r for r in histories if r["fight"] == fight]
        page = "good" if good else "bad" if pages else "missing"
        named = {r[c] for r in good for c in ("red_id", "blue_id")} - {None}
        listed = {r[c] for r in told for c in ("fighter", "opponent")} - {None}
        results = {(r["fighter"], r["result"]) for r in told} | {(r["opponent"], MIRROR.get(r["result"], r["result"])) for r in told}
        results = [who for who, result in results if who is not None and result is not None]
        found.append((
            fight, len({r["event"] for r in cards if r["fight"] == fight}), page, len({r["fighter"] for r in told}),
            named == listed if good and told else None, len(results) == len(set(results)) if told else None,
        ))
    return sorted(found)


def test_invented_contradictions_are_found(spark):
    # Made-up fights: f1 agrees, f2 names another fighter, f3 has two winners, f4 has a bad page, f5 is on two cards only.
    cards = spark.createDataFrame([("e1", "f1"), ("e1", "f1"), ("e1", "f5"), ("e2", "f5"), ("e3", None)], "event string, fight string")
    details = spark.createDataFrame(
        [("f1", "a", "b", None), ("f2", "a", "c", None), ("f3", "a", "b", None), ("f4", None, None, "no title"), ("f6", "a", None, None)],
        "id string, red_id string, blue_id string, error string",
    )
    histories = spark.createDataFrame(
        [("f1", "a", "b", "win"), ("f1", "b", "a", "loss"), ("f1", "b", "a", "loss"), ("f2", "a", "b", "draw"), ("f3", "a", "b", "win"),
         ("f3", "b", "a", "win"), ("f4", "a", "b", "nc")],
        "fight string, fighter string, opponent string, result string",
    )
    rows = sorted(map(tuple, compare_fights(cards, details, histories).collect()))
    assert rows == [
        ("f1", 1, "good", 2, True, True), ("f2", 0, "good", 1, False, True), ("f3", 0, "good", 2, True, False),
        ("f4", 0, "bad", 1, None, True), ("f5", 2, "missing", 0, None, None), ("f6", 0, "good", 0, None, None),
    ]
    assert rows == plain_comparison(cards.collect(), details.collect(), histories.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_pages_are_compared_like_a_plain_loop(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no tables in {folder}")
    pages = spark.read.parquet(os.path.join(root, "site_pages.parquet"))
    parts = [make(pages).collect() for make in (E.event_card, E.fight_details, E.fighter_history)]
    assert sorted(map(tuple, fight_cross_check(spark, root).collect())) == plain_comparison(*parts)
