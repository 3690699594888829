"""Whole runs over a small made-up site: order of rows, replaced rows, and runs that follow each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sitepages import (
    event_listing_url, event_page, event_url, fight_page, fight_url, fighter_listing_page, fighter_listing_url,
    fighter_page, fighter_url, listing_page, pages_frame,
)

from ringside.operators import entities as E
from ringside.plans import captures as C
from ringside.plans import crawl as CR
from ringside.sources.tables import written_files

EVENT_DATE = "May 02, 2026"
ROUND = [("Round:", "1"), ("Time:", "1:00")]
STORES = {
    "card_store": (E.EVENT_COLUMNS, [("old", "Old Night", "May 01, 2020", "There"), ("e2", "Stale", EVENT_DATE, "Here")]),
    "fight_store": (E.FIGHT_COLUMNS, [("f0", "old", "t", "m", "a1", "b1", "1", "1:00", "w")]),
    "fighter_store": (E.FIGHTER_COLUMNS, []),
    "bout_store": (E.EDGE_COLUMNS, [("f0", "a1", "b1", "win"), ("f0", "zz", "a1", "loss")]),
}


def _profile(name, history):
    return fighter_page(name, "Record: 1-0-0", [("Height:", "6' 0\"")], history)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Events e1, e2 on page 1 and e3 on page 2; fighters a1 and b1, of whom a1 has no history any more."""
    captures = [
        (event_listing_url(1), "event_listing", 200, listing_page([event_url("e1"), event_url("e2"), event_url("e1")])),
        (event_listing_url(2), "event_listing", 200, listing_page([event_url("e3")])),
        (fighter_listing_url("a", 1), "fighter_listing", 200, fighter_listing_page(["a1"])),
        (fighter_listing_url("b", 1), "fighter_listing", 200, fighter_listing_page(["b1"])),
        (fighter_url("a1"), "fighter", 200, _profile("Ann", [])),
        (fighter_url("b1"), "fighter", 200, _profile("Bea", [("f1", "win", "a1"), ("f2", "loss", "a1")])),
    ]
    for event, card in {"e1": ["f1", "f2"], "e2": ["f3"], "e3": ["f4", "gone"]}.items():
        body = event_page(event, EVENT_DATE, "Here", [(f, "Lightweight") for f in card])
        captures.append((event_url(event), "event", 200, body))
        captures += [(fight_url(f), "fight", 200, fight_page(event, ["a1", "b1"], f, "KO", ROUND)) for f in card if f != "gone"]
    captures.append((fight_url("gone"), "fight", 500, ""))
    root = str(tmp_path_factory.mktemp("site"))
    pages_frame(spark, captures).write.parquet(f"{root}/site_pages.parquet")
    kinds = [(k, f"{k}-details/{{id}}", k, "http://stats.example/") for k in ("event", "fight", "fighter")]
    spark.createDataFrame(kinds, "kind string, path string, target string, base_url string").write.parquet(f"{root}/page_kinds.parquet")
    for name, (columns, rows) in STORES.items():
        schema = ", ".join(f"{c} string" for c in columns) + ", line_no bigint"
        padded = [(*row, i) for i, row in enumerate(rows)]
        spark.createDataFrame(padded, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_prepended_rows_stand_before_all_others_in_reverse(spark, site):
    rows = CR.prepend_run(spark, site).orderBy("table_name", "position").collect()
    found = {}
    for row in rows:
        found.setdefault(row["table_name"], []).append((row["id"], row["owner"], row["is_new"]))
    assert found["events"] == [("e3", None, True), ("e1", None, True), ("old", None, False), ("e2", None, False)]
    # Taken event by event down the finished table: f4 of e3, f1 and f2 of e1, f3 of e2.
    assert found["fights"] == [("f3", "e2", True), ("f2", "e1", True), ("f1", "e1", True), ("f4", "e3", True), ("f0", "old", False)]
    assert [r[0] for r in found["fighters"]] == ["b1", "a1"]
    assert found["fighter_fights"] == [("f2", "b1", True), ("f1", "b1", True), ("f0", "a1", False), ("f0", "zz", False)]


def test_refreshing_replaces_all_rows_of_an_id(spark, site):
    changes = {(r["table_name"], r["id"]): (r["change"], r["n_rows"]) for r in CR.refresh_all(spark, site).collect()}
    assert changes == {
        ("events", "old"): ("kept", 1), ("events", "e1"): ("added", 1), ("events", "e2"): ("changed", 1), ("events", "e3"): ("added", 1),
        ("fights", "f0"): ("kept", 1), **{("fights", f): ("added", 1) for f in ("f1", "f2", "f3", "f4")},
        ("fighters", "a1"): ("added", 1), ("fighters", "b1"): ("added", 1),
        ("fighter_fights", "a1"): ("removed", 0), ("fighter_fights", "b1"): ("added", 2), ("fighter_fights", "zz"): ("kept", 1),
    }


def test_recent_events_are_taken_until_a_condition_is_met(spark, site):
    found = lambda stop: {(r["table_name"], r["id"]): (r["change"], r["n_rows"]) for r in CR.refresh_recent(spark, site, stop).collect()}
    # Page 1 lists e1, e2, e1 and page 2 lists e3; only e2 is stored, with a date of 2026.
    kept = {("events", "old"): ("kept", 1), ("fights", "f0"): ("kept", 1)}
    assert found(F.col("title") == "Stale") == kept | {
        ("events", "e1"): ("added", 1), ("events", "e2"): ("kept", 1), ("events", "e3"): ("added", 1),
        **{("fights", f): ("added", 1) for f in ("f1", "f2", "f4")},
    }
    every = found(None)
    assert every["events", "e2"] == ("changed", 1) and every["fights", "f3"] == ("added", 1)
    assert {i: x for i, x in every.items() if i[0] == "events"} == {
        (r["table_name"], r["id"]): (r["change"], r["n_rows"]) for r in CR.refresh_all(spark, site).collect() if r["table_name"] == "events"
    }


def test_a_run_on_published_tables_adds_nothing_and_keeps_their_order(spark, site, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    added = {r["table_name"]: r["added"] for r in CR.run_ingest(spark, site, first, stored=str(tmp_path / "none")).collect()}
    assert added == {"events": 3, "fights": 4, "fighters": 2, "fighter_fights": 2}
    again = CR.run_ingest(spark, site, second, stored=first).collect()
    assert all(r["added"] == 0 and r["total"] == added[r["table_name"]] for r in again)
    for name in added:
        tables = [CR.published_table(spark, folder, name).orderBy("line_no").collect() for folder in (first, second)]
        assert tables[0] == tables[1]


def test_successive_runs_tell_which_run_added_a_row(spark, site):
    # Captures land hourly from 1 September 2026, 00:05; the first six are listings and fighters.
    times = ("2026-09-01 04:00:00", "2026-09-01 06:00:00", None)
    rows = {(r["table_name"], r["id"]): (r["run"], r["n_rows"]) for r in CR.successive_runs(spark, site, times).collect()}
    assert rows["fighters", "b1"] == (2, 1) and rows["fighter_fights", "b1"] == (2, 2)
    assert rows["events", "e1"] == (3, 1) and rows["fights", "f4"] == (3, 1)
    assert len(rows) == 3 + 4 + 2 + 1


def test_a_half_published_folder_is_no_table(spark, tmp_path):
    (tmp_path / "events").mkdir()
    with pytest.raises(RuntimeError, match="not completely published"):
        CR.published_rows(spark, str(tmp_path), "events")


def test_missing_pages_that_others_link_to(spark, site):
    found = {(r["kind"], r["id"]): (r["state"], r["n_links"]) for r in C.fetch_backlog(spark, site).collect()}
    assert found == {("fight", "gone"): ("unavailable", 1)}


def test_profile_versions_follow_changes_not_captures(spark, tmp_path):
    url = fighter_url("a1")
    names = {0: "Ann", 1: "Ann", 30: "Ann", 31: None, 50: "Anna", 80: "Ann", 81: "Ann"}
    captures = [(url, "fighter", 200, "<p>broken</p>" if name is None else _profile(name, []), hour) for hour, name in names.items()]
    pages_frame(spark, captures[::-1]).write.parquet(str(tmp_path / "site_pages.parquet"))
    rows = C.fighter_versions(spark, str(tmp_path)).orderBy("version").collect()
    assert [(r["version"], r["name"], r["n_captures"]) for r in rows] == [(0, "Ann", 3), (1, "Anna", 1), (2, "Ann", 2)]
    assert [r["valid_to"] for r in rows] == [rows[1]["valid_from"], rows[2]["valid_from"], None]


@pytest.mark.parametrize("stage", ["events", "fights"])
def test_a_run_goes_on_after_the_stage_where_it_broke_off(spark, site, stage, tmp_path):
    # The last page, a failed capture of a fight on the newest card, lands after the first start.
    rows = CR.resumed_run(spark, site, stage, "2026-09-01 15:00:00").collect()
    at = 1 if stage == "fights" else 2
    assert {(r["table_name"], r["id"]): (r["n_rows"], r["attempt"]) for r in rows} == {
        ("events", "old"): (1, None), ("events", "e1"): (1, 1), ("events", "e2"): (1, None), ("events", "e3"): (1, 1),
        ("fights", "f0"): (1, None), **{("fights", f): (1, at) for f in ("f1", "f2", "f3", "f4")},
        ("fighters", "a1"): (1, 2), ("fighters", "b1"): (1, 2),
        ("fighter_fights", "a1"): (1, None), ("fighter_fights", "zz"): (1, None), ("fighter_fights", "b1"): (2, 2),
    }


def test_a_broken_step_is_done_again_and_a_finished_run_is_left_alone(spark, site, tmp_path, monkeypatch):
    folder = str(tmp_path / "run")

    def broken(*args, **kwargs):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(CR.I, "new_fighters", broken)
        with pytest.raises(OSError, match="made up"):
            CR.continue_run(spark, site, folder)
    assert not (tmp_path / "run" / "published").exists()
    with monkeypatch.context() as patched:
        patched.setattr(CR.I, "new_events", broken)
        patched.setattr(CR.I, "new_fights", broken)
        published = CR.continue_run(spark, site, folder)
    assert {r["table_name"]: r["added"] for r in spark.read.parquet(f"{published}/{CR.REPORT}").collect()} == {
        "events": 2, "fights": 4, "fighters": 2, "fighter_fights": 2,
    }
    monkeypatch.setattr(CR, "build_run", broken)
    assert CR.continue_run(spark, site, folder) == published


def test_published_rows_follow_the_order_of_files_in_the_report(spark, tmp_path):
    # Invented events in files whose names sort the other way round.
    names = ["part-99999-z-c000.csv", "part-100000-b-c000.csv", "part-100000-a-c001.csv"]
    (tmp_path / "events").mkdir()
    for i, name in enumerate(names):
        (tmp_path / "events" / name).write_text("id,title,date,location\n" + "".join(f"e{2 * i + k},t,d,l\n" for k in range(2)))
    assert written_files(spark, str(tmp_path / "events")) == names
    for order in (names, names[::-1]):
        out = tmp_path / order[0]
        out.mkdir()
        (out / "events").symlink_to(tmp_path / "events")
        spark.createDataFrame([("events", 0, 6, 0, 6, order)], f"{CR.COUNTS}, files array<string>").write.parquet(str(out / CR.REPORT))
        ids = [r["id"] for r in CR.published_table(spark, str(out), "events").orderBy("line_no").collect()]
        assert ids == [f"e{2 * names.index(name) + k}" for name in order for k in range(2)]


def test_publishing_counts_rows_while_it_writes_them(spark, tmp_path, monkeypatch):
    stored = spark.createDataFrame([("e1", "t", "d", "l", 0)], "id string, title string, date string, location string, line_no long")
    new = spark.createDataFrame([(f"n{i}", "t", "d", "l") for i in range(50)], "id string, title string, date string, location string")
    table = CR.appended(stored, new, CR.TABLE_COLUMNS["events"], ["id"])
    run = CR.Run({"events": stored, "fights": stored.limit(0)}, {"events": table, "fights": stored.limit(0).selectExpr("line_no", *[f"id AS {c}" for c in CR.TABLE_COLUMNS["fights"]])}.get, {"events": new}, {"events": 3})
    monkeypatch.setattr(type(stored), "count", lambda df: pytest.fail("a table was read to count it"))
    report = CR.publish(spark, run, str(tmp_path / "out"))
    assert sorted(map(tuple, report.collect())) == [("events", 1, 50, 3, 51), ("fights", 0, 0, 0, 0)]
