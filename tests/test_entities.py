"""Round trips: pages rendered from known rows are extracted back to those rows."""

from __future__ import annotations

import sitepages as P
from pyspark.sql import functions as F

from ringside.operators import entities as E
from ringside.operators.extract import parse_pages


def rows_of(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_event_details_and_card(spark):
    pages = P.pages_frame(spark, [
        (P.event_url("e1"), "event", 200, P.event_page("Night One", "July 04, 2025", "Oslo,  Norway", [("f1", "Lightweight"), ("f2", " Heavy weight "), ("f1", "Lightweight")])),
        (P.event_url("e2"), "event", 200, P.event_page("Empty Card", "May 01, 2024", "Rome", [])),
        (P.event_url("e3"), "event", 200, P.event_page("X", "May 02, 2024", "Paris", [("f9", "Flyweight")]).replace(
            '<h2 class="b-content__title">', '<h2 class="other">')),
        (P.event_url("e4"), "event", 200, P.event_page("", "May 03, 2024", "Bern", [("f8", "Flyweight")])),
    ])
    details = rows_of(E.event_details(pages), ["id"])
    assert details[0] == ("e1", "Night One", "July 04, 2025", "Oslo, Norway", None)
    assert details[1] == ("e2", "Empty Card", "May 01, 2024", "Rome", None)
    assert details[2][0] == "e3" and details[2][1:4] == (None, None, None) and "title" in details[2][4]
    # White space is text: the title cleans to '' without an error.
    assert details[3] == ("e4", "", "May 03, 2024", "Bern", None)

    card = rows_of(E.event_card(pages), ["event", "pos"])
    assert card[:3] == [
        ("e1", 0, "f1", "Lightweight", None),
        ("e1", 1, "f2", "Heavy weight", None),
        ("e1", 2, "f1", "Lightweight", None),
    ]
    assert card[3] == ("e2", None, None, None, "empty card")
    assert card[4] == ("e3", 0, "f9", "Flyweight", None)
    assert card[5] == ("e4", 0, "f8", "Flyweight", None)


def test_fight_details(spark):
    items = [("Round:", "2"), ("Time:", "0:22"), ("Time format:", "3 Rnd")]
    pages = P.pages_frame(spark, [
        (P.fight_url("f1"), "fight", 200, P.fight_page("e1", ["r1", "b1"], "Welterweight Bout", "Submission", items)),
        (P.fight_url("f2"), "fight", 200, P.fight_page("e1", ["r2"], "Bout", "Other", items)),
        (P.fight_url("f3"), "fight", 200, P.fight_page("e1", ["r3", "m3", "b3"], "Bout", "KO", [("Time:", "1"), ("Round:", "3"), ("Round:", "4")])),
        (P.fight_url("f4"), "fight", 200, P.fight_page("e1", ["r4", "b4"], "Bout", None, items)),
        (P.fight_url("f5"), "fight", 200, P.fight_page("e1", ["r5", None], "Bout", "KO", items)),
        (P.fight_url("f6"), "fight", 200, P.fight_page("e1", ["r6", "b6"], "Bout", "KO", [("Referee:", "x")])),
        (P.fight_url("f7"), "fight", 200, P.fight_page("e1", ["r7", "b7"], "Bout", "KO", [(None, "x"), ("Round:", "1"), ("Time:", "2")])),
    ])
    got = {r["id"]: tuple(r)[1:] for r in E.fight_details(pages).collect()}
    assert got["f1"] == ("Welterweight Bout", "Submission", "r1", "b1", "2", "0:22", None)
    assert got["f2"] == ("Bout", "DRAW", "r2", None, "2", "0:22", None)
    assert got["f3"] == ("Bout", "KO", "r3", "b3", "4", "1", None)
    assert got["f6"] == ("Bout", "KO", "r6", "b6", "", "", None)
    for bad in ("f4", "f5", "f7"):
        assert got[bad][:6] == (None,) * 6 and got[bad][6] is not None


def test_fighter_profile_and_history(spark):
    items = [
        ("Height:", "5' 11\""), ("Weight:", "155 lbs."), ("Reach:", "72\""), ("STANCE:", ""),
        ("DOB:", "Jan 08, 1990"), ("SLpM:", "3.45"), ("Str. Acc.:", "47%"), (" ", ""),
        ("Reach:", "--"), ("Nickname:", "ignored"),
    ]
    history = [("f1", "win", "o1"), ("f2", "loss", "o2"), ("f3", "nc", "o1")]
    pages = P.pages_frame(spark, [
        (P.fighter_url("a1"), "fighter", 200, P.fighter_page("Ana  Lima", "Record: 6-1-0 (1 NC)", items, history)),
        (P.fighter_url("a2"), "fighter", 200, P.fighter_page("Bo", "Record: 1-0-0", [("Height:", "6'")], [("f4", "win", "o4"), ("f5", "win", None)])),
        (P.fighter_url("a3"), "fighter", 200, P.fighter_page("Cy", "Record: 1-0", [("Height:", "6'")], history)),
        (P.fighter_url("a4"), "fighter", 200, P.fighter_page("Di", "Record: 1-0-0", [], history)),
    ])
    profiles = {r["id"]: r.asDict() for r in E.fighter_profile(pages).collect()}
    a1 = profiles["a1"]
    assert (a1["name"], a1["win"], a1["loss"], a1["draw"], a1["no_contest"]) == ("Ana Lima", "6", "1", "0", "1")
    assert a1["height"] == "5' 11" and a1["weight"] == "155 lbs." and a1["reach"] == "--"
    assert a1["stance"] == "" and a1["str_acc"] == "47%" and a1["td_avg"] is None and a1["error"] is None
    assert profiles["a2"]["error"] is None
    assert profiles["a3"]["error"] is not None and profiles["a3"]["name"] is None
    # A page needs at least one profile item.
    assert profiles["a4"]["error"] == "no profile item"

    records = E.fighter_records_from(
        __import__("ringside.operators.extract", fromlist=["parse_pages"]).parse_pages(
            E.pages_of(pages, E.FIGHTER), E.FIGHTER_PICKS, keep=("url",)
        ),
        keep=("url",),
    )
    edges = rows_of(E.fighter_history_from(records), ["fighter", "pos"])
    assert edges == [
        ("f1", "a1", "o1", "win", 0),
        ("f2", "a1", "o2", "loss", 1),
        ("f3", "a1", "o1", "nc", 2),
    ]
    voided = [r[0] for r in E.voided_histories_from(records).select(F.col("fighter")).collect()]
    assert voided == ["a2"]


def test_listings(spark):
    pages = P.pages_frame(spark, [
        (P.event_listing_url(1), "event_listing", 200, P.listing_page([P.event_url("e2"), P.event_url("e1"), P.event_url("e2")])),
        (P.event_listing_url(2), "event_listing", 200, P.listing_page([P.event_url("e3"), None])),
        (P.event_listing_url(3), "event_listing", 200, P.listing_page([])),
        (P.fighter_listing_url("a", 1), "fighter_listing", 200, P.fighter_listing_page(["x1", "x2", "x1"])),
        (P.fighter_listing_url("a", 1) + "", "fighter_listing", 503, None),
    ])
    listed = rows_of(E.event_listing(pages), ["page", "pos"])
    assert listed == [
        (1, P.event_listing_url(1), 0, "e2", None),
        (1, P.event_listing_url(1), 1, "e1", None),
        (1, P.event_listing_url(1), 2, "e2", None),
        (2, P.event_listing_url(2), None, None, "bad link"),
        (3, P.event_listing_url(3), None, None, None),
    ]
    fighters = rows_of(E.fighter_listing(pages), ["pos"])
    assert [(r[0], r[1], r[3], r[4]) for r in fighters] == [("a", 1, 0, "x1"), ("a", 1, 1, "x2")]


def test_record_agrees_with_history(spark):
    from ringside.plans import ingest as I

    history = [("f1", "win", "o1"), ("f2", "loss", "o2"), ("f3", "nc", "o1")]
    pages = P.pages_frame(spark, [
        (P.fighter_url("a1"), "fighter", 200, P.fighter_page("Ana", "Record: 1-1-0 (1 NC)", [("Height:", "6'")], history)),
        (P.fighter_url("a2"), "fighter", 200, P.fighter_page("Bo", "Record: 2-1-0", [("Height:", "6'")], history)),
        (P.fighter_url("a3"), "fighter", 200, P.fighter_page("Cy", "Record: x-1-0 (1 NC)", [("Height:", "6'")], history)),
        (P.fighter_url("a4"), "fighter", 200, P.fighter_page("Di", "Record: 0-0-0", [("Height:", "6'")], [])),
        (P.fighter_url("a5"), "fighter", 200, P.fighter_page("Ed", "Record: 1-0-0", [("Height:", "6'")], [("f9", "win", None)])),
    ])
    got = {r["id"]: r for r in I.record_check(I.all_fighter_records(pages)).collect()}
    assert set(got) == {"a1", "a2", "a3", "a4"}  # a5's history was voided by its bad row
    assert got["a1"]["agrees"] and got["a4"]["agrees"]
    assert not got["a2"]["agrees"] and not got["a3"]["agrees"]
    assert tuple(got["a2"])[5:9] == (1, 1, 0, 1)


def test_a_weight_cell_without_text_is_no_missing_one(spark):
    body = P.event_page("Night", "May 02, 2026", "Here", [("f1", "Lightweight"), ("f2", "")])
    rows = E.event_card(P.pages_frame(spark, [(P.event_url("e1"), "event", 200, body)])).orderBy("pos").collect()
    assert [(r["fight"], r["weight"], r["error"]) for r in rows] == [("f1", "Lightweight", None), ("f2", "", None)]


def test_shared_values_of_a_page_are_worked_out_once(spark):
    """Each column reads the cleaned items; none cleans them again."""
    pages = spark.createDataFrame([("u/1", "<p></p>")], "url string, html string")
    for picks, records, items in ((E.FIGHTER_PICKS, E.fighter_records_from, "transform(items"), (E.FIGHT_PICKS, E.fight_details_from, "transform(slice(items")):
        found = records(parse_pages(pages, picks)).filter("error IS NULL")
        assert found._jdf.queryExecution().optimizedPlan().toString().count(items) == 1
