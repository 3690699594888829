"""Choosing the capture to use, and the listing pages and ids a crawl visits."""

from __future__ import annotations

import sitepages as P
from pyspark.sql import functions as F

from ringside.operators import captures as C
from ringside.operators import frontier as FR


def test_latest_good_capture_wins_whatever_the_landing_order(spark):
    u = P.fight_url("f1")
    pages = P.pages_frame(spark, [
        (u, "fight", 200, "<p>old</p>", 1),
        (u, "fight", 200, "<p>new</p>", 5),
        (u, "fight", 503, None, 9),
        (u, "fight", 200, "", 10),
        (u + "/", "fight", 200, "<p>slash</p>", 2),
        (P.fight_url("f2"), "fight", 500, "<p>error</p>", 3),
        (P.fight_url("f2"), "fight", 404, "", 4),
    ])
    # The newest capture lands first: landing order must not matter.
    pages = pages.withColumn("landed_at", F.when(F.col("page_id") == 2, F.col("landed_at") - F.expr("INTERVAL 30 DAYS")).otherwise(F.col("landed_at")))
    latest = {r["url"]: (r["html"], r["n_captures"]) for r in C.latest_capture(pages).collect()}
    assert latest == {u: ("<p>new</p>", 4), u + "/": ("<p>slash</p>", 1)}
    failed = [tuple(r) for r in C.capture_failures(pages).collect()]
    assert [(f[0], f[2], f[3]) for f in failed] == [(P.fight_url("f2"), 2, 404)]


def test_ties_in_fetch_time_go_to_the_greater_page_id(spark):
    u = P.event_url("e1")
    pages = P.pages_frame(spark, [(u, "event", 200, "<p>a</p>", 1), (u, "event", 200, "<p>b</p>", 1)])
    assert C.latest_capture(pages).first()["html"] == "<p>b</p>"


def test_page_lookup_reports_unavailable_and_absent(spark):
    pages = P.pages_frame(spark, [
        (P.fight_url("ok"), "fight", 200, "<p>x</p>"),
        (P.fight_url("bad"), "fight", 503, None),
    ])
    requests = spark.createDataFrame([(P.fight_url(i),) for i in ("ok", "bad", "none", "ok")], "url string")
    got = {r["url"]: r["error"] for r in C.page_lookup(requests, pages).collect()}
    assert got == {P.fight_url("ok"): None, P.fight_url("bad"): "unavailable", P.fight_url("none"): "absent"}


def listing(spark, rows):
    return spark.createDataFrame(rows, "listing string, page bigint, n_ids bigint, failed boolean")


def test_stop_at_empty_page_per_run(spark):
    rows = [
        ("events", 1, 25, False), ("events", 2, 0, True), ("events", 3, 25, False), ("events", 4, 0, False),
        ("events", 5, 25, False),
        # A second run of consecutive pages starts at 20.
        ("events", 20, 3, False), ("events", 21, 0, False),
        ("a", 1, 0, False), ("b", 3, 4, False),
    ]
    kept = sorted((r[0], r[1]) for r in FR.stop_at_empty_page(listing(spark, rows)).collect())
    assert kept == [("b", 3), ("events", 1), ("events", 2), ("events", 3), ("events", 20)]


def _visited_by_loop(rows):
    """The crawl's own loop: walk each run of consecutive pages until an empty, not failed, page."""
    by_listing = {}
    for name, page, n_ids, failed in rows:
        by_listing.setdefault(name, {})[page] = (n_ids, failed)
    kept = []
    for name, pages in by_listing.items():
        stopped_run = None
        for page in sorted(pages):
            run_start = page if page - 1 not in pages else run_start
            if stopped_run == run_start:
                continue
            n_ids, failed = pages[page]
            if n_ids == 0 and not failed:
                stopped_run = run_start
                continue
            kept.append((name, page))
    return sorted(kept)


def test_stop_at_empty_page_equals_the_loop_across_blocks(spark):
    import random

    rnd = random.Random(7)
    rows = []
    # Runs that cross the block edges of the ranking, gaps, failed and empty pages.
    for name, start, length in (("events", 1, 9000), ("events", 12000, 300), ("a", 4090, 20), ("b", 8190, 5)):
        for page in range(start, start + length):
            if rnd.random() < 0.02:
                continue
            empty = rnd.random() < (0.001 if name == "events" else 0.1)
            rows.append((name, page, 0 if empty else 25, rnd.random() < 0.01))
    got = sorted((r[0], r[1]) for r in FR.stop_at_empty_page(listing(spark, rows)).collect())
    assert got == _visited_by_loop(rows)


def ids(spark, rows):
    return spark.createDataFrame(rows, "url string, pos bigint, id string")


def test_skip_mark_and_take_until_known(spark):
    listed = ids(spark, [("p1", 0, "n1"), ("p1", 1, "k1"), ("p1", 2, "n2"), ("p2", 0, "n3"), ("p2", 1, "N1")])
    stored = spark.createDataFrame([("k1",), ("k1",), ("n1 ",)], "id string")
    skipped = sorted(r["id"] for r in FR.skip_known(listed, stored).collect())
    assert skipped == ["N1", "n1", "n2", "n3"]
    until = sorted(r["id"] for r in FR.take_until_known(listed, stored, ["url"]).collect())
    assert until == ["N1", "n1", "n3"]
    marked = {r["id"]: r["known"] for r in FR.mark_known(listed, stored).collect()}
    assert marked["k1"] and not marked["n1"]
    assert not any(r["known"] for r in FR.mark_known(listed, stored, update=True).collect())


def test_frontiers(spark):
    kinds = spark.createDataFrame(
        [
            ("event_listing", "statistics/events/completed?page={page}", "fight_events", P.ROOT),
            ("fighter_listing", "statistics/fighters?char={letter}&page={page}", "fighters", P.ROOT),
        ],
        "kind string, path string, target string, base_url string",
    )
    pages = P.pages_frame(spark, [
        (P.event_listing_url(1), "event_listing", 200, "<p>x</p>"),
        (P.event_listing_url(3), "event_listing", 503, None),
        (P.fighter_listing_url("b", 2), "fighter_listing", 200, "<p>x</p>"),
    ])
    events = sorted(tuple(r) for r in FR.event_page_frontier(pages, kinds).collect())
    assert events == [(1, P.event_listing_url(1), True), (2, P.event_listing_url(2), False), (3, P.event_listing_url(3), False)]
    fighters = FR.fighter_page_frontier(pages, kinds)
    per_letter = {r["letter"]: r["n"] for r in fighters.groupBy("letter").agg(F.count("*").alias("n")).collect()}
    assert len(per_letter) == 26 and per_letter["b"] == 2 and per_letter["a"] == 1
    captured = [(r["letter"], r["page"]) for r in fighters.filter("captured").collect()]
    assert captured == [("b", 2)]


def test_a_huge_page_number_forms_no_long_array(spark):
    pages = P.pages_frame(spark, [(P.event_listing_url(n), "event_listing", 200, "<p>x</p>") for n in (2, 3_000_000_000)])
    kinds = spark.createDataFrame([("event_listing", "statistics/events/completed?page={page}", "http://stats.example/")], "kind string, path string, base_url string")
    rows = FR.event_page_frontier(pages, kinds).take(3)
    assert len(rows) == 3 and all(r["url"].endswith(f"page={r['page']}") for r in rows)
