"""Page sources: parsing raw captures on demand and reading a merged state give the same records."""

from __future__ import annotations

import sitepages as P
from pyspark.sql import functions as F

from ringside.operators import entities as E
from ringside.operators.pages import CapturedPages, ParsedCaptures, lookup
from ringside.streaming.incremental import merged_latest, merged_status


def _fight(title):
    return P.fight_page("e1", [("r1", "W"), ("b1", "L")], title, "KO", [("Round:", "1"), ("Time:", "0:30"), ("Format:", "3")])


def _captures():
    return [
        (P.fight_url("f1"), "fight", 200, _fight("old"), 1),
        (P.fight_url("f1"), "fight", 503, None, 9),
        (P.fight_url("f1"), "fight", 200, _fight("new"), 5),
        (P.fight_url("f1"), "fight", 200, "", 10),
        (P.fight_url("f2"), "fight", 500, "<p>error</p>", 3),
        (P.fight_url("f2"), "fight", 404, "", 4),
        (P.fight_url("f3"), "fight", 200, _fight("only"), 2),
        (P.event_url("e1"), "event", 200, "<p>other kind</p>", 2),
    ]


def _state(spark, pages):
    """The streaming state after two batches: the later captures arrive first."""
    late, early = pages.filter(F.col("page_id") > 4), pages.filter(F.col("page_id") <= 4)
    status = merged_status(None, late)
    status = merged_status(status, early)
    picks = E.PICKS_OF[E.FIGHT]
    latest = merged_latest(None, CapturedPages(late).parsed_captures(E.FIGHT, picks))
    latest = merged_latest(latest, CapturedPages(early).parsed_captures(E.FIGHT, picks))
    return ParsedCaptures(status, {E.FIGHT: latest})


def _looked_up(spark, source):
    urls = spark.createDataFrame([(i, P.fight_url(i)) for i in ("f1", "f2", "f3", "f4")], "id string, url string")
    found = E.fight_details_from(lookup(urls, source, E.FIGHT, E.PICKS_OF[E.FIGHT]), keep=("lookup_error",))
    return {r["id"]: (r["lookup_error"], r["title"]) for r in found.collect()}


def test_both_sources_give_the_latest_good_record_and_the_same_errors(spark):
    pages = P.pages_frame(spark, _captures())
    raw = _looked_up(spark, CapturedPages(pages))
    assert raw == {
        "f1": (None, "new"),
        "f2": ("unavailable", None),
        "f3": (None, "only"),
        "f4": ("absent", None),
    }
    assert _looked_up(spark, _state(spark, pages)) == raw


def test_state_counts_every_capture_once_per_url(spark):
    pages = P.pages_frame(spark, _captures())
    state = _state(spark, pages)
    got = {r["url"]: (r["n_captures"], r["good"]) for r in state.statuses(E.FIGHT).collect()}
    assert got == {P.fight_url("f1"): (4, True), P.fight_url("f2"): (2, False), P.fight_url("f3"): (1, True)}


def _metric(plan, node: str, name: str) -> int:
    """The sum of a metric over all nodes of that name in the plan that ran."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _metric(plan.executedPlan(), node, name)
    if plan.nodeName().endswith("QueryStage"):
        return _metric(plan.plan(), node, name)
    own = plan.metrics().apply(name).value() if plan.nodeName() == node else 0
    children = plan.children()
    return own + sum(_metric(children.apply(i), node, name) for i in range(children.size()))


def test_only_the_chosen_capture_of_each_requested_url_is_parsed(spark):
    captures = [(P.fight_url(f"f{i % 40}"), "fight", 200, _fight(f"title {i}"), i) for i in range(200)]
    pages = P.pages_frame(spark, captures)
    urls = spark.createDataFrame([(P.fight_url(f"f{i}"),) for i in range(7)], "url string")
    found = CapturedPages(pages).latest(E.FIGHT, E.PICKS_OF[E.FIGHT], urls)
    assert sorted(r["title"]["text"].strip() for r in found.collect()) == sorted(f"title {160 + i}" for i in range(7))
    assert _metric(found._jdf.queryExecution().executedPlan(), "MapInArrow", "pythonNumRowsReceived") == 7


def test_parsed_values_of_requested_pages_are_never_joined(spark):
    pages = P.pages_frame(spark, _captures())
    urls = spark.createDataFrame([("f1", P.fight_url("f1")), ("f2", P.fight_url("f2")), ("again", P.fight_url("f1"))], "id string, url string")
    found = lookup(urls, pages, E.FIGHT, E.PICKS_OF[E.FIGHT])
    rows = {r["id"]: (r["lookup_error"], r["persons"] and len(r["persons"])) for r in found.collect()}
    assert rows == {"f1": (None, 2), "f2": ("unavailable", None), "again": (None, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Join" not in plan[:plan.index("MapInArrow")]
    assert "ShuffledHashJoin [page_id" in (physical := found._jdf.queryExecution().executedPlan().toString()) and "RightOuter, BuildRight" in physical
