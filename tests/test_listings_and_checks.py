"""Listings that are hard to read, strict page checks, empty patches, and the selector jobs' errors."""

from __future__ import annotations

import pytest
import sitepages as P

from ringside.functions import markup
from ringside.operators import entities as E
from ringside.operators import extract as X
from ringside.plans import crawl, ingest, jobs

LINK = P.fighter_url("0123456789abcdef")


@pytest.fixture
def listings(spark):
    good, empty = P.listing_page([LINK]), P.listing_page([])
    return P.pages_frame(spark, [
        (P.fighter_listing_url("A", 1), "fighter_listing", 200, good),
        (P.fighter_listing_url("b", 1), "fighter_listing", 200, empty),
        (P.fighter_listing_url("b", 1) + "&view=all", "fighter_listing", 200, good),
        (P.fighter_listing_url("b", 2), "fighter_listing", 200, good),
        (P.fighter_listing_url("b", 3), "fighter_listing", 200, good),
    ])


def test_listings_keep_their_letter_and_equal_page_numbers_one_run(listings):
    rows = ingest.visited(ingest.fighter_listing_rows(listings)).select("listing", "page").collect()
    assert sorted(map(tuple, rows)) == [("A", 1)]
    assert ingest.listed_fighters(listings).count() == 0


def test_unknown_marked_sections_are_skipped(spark):
    body = P.listing_page([LINK]).replace("<footer>", "<![foo[x]]><footer>")
    row = E.event_listing(P.pages_frame(spark, [(P.event_listing_url(1), "event_listing", 200, body)])).first()
    assert (row["id"], row["error"]) == ("0123456789abcdef", None)


def test_an_unreadable_listing_fails_and_does_not_end_its_run(spark, monkeypatch):
    read = markup.parse_html

    def strict(html):
        if "made-up damage" in html:
            raise ValueError("damaged")
        return read(html)

    monkeypatch.setattr(markup, "parse_html", strict)
    picks = tuple(p.compiled() for p in E.EVENT_LINKS)
    import pyarrow as pa
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = [T.StructField("url", T.StringType()), *(T.StructField(p.name, X.pick_type(p)) for p in picks), T.StructField("parse_error", T.StringType())]
    bodies = [P.listing_page([LINK]), "made-up damage", P.listing_page([LINK]), P.listing_page([]), P.listing_page([LINK])]
    batch = pa.RecordBatch.from_pydict({"url": [P.event_listing_url(i) for i in range(1, 6)], "html": bodies})
    (parsed,) = markup.extract_batches([batch], "html", ("url",), picks, to_arrow_schema(T.StructType(fields)))
    frame = spark.createDataFrame(parsed.to_pylist(), T.StructType(fields))
    listed = E._listing_pages(frame).selectExpr("'events' AS listing", "page", "ids", "cast(size(ids) AS bigint) AS n_ids", "error IS NOT NULL AS failed")
    kept = ingest.visited(listed).select("page", "n_ids", "failed").collect()
    assert sorted(map(tuple, kept)) == [(1, 1, False), (2, 0, True), (3, 1, False)]


def test_strict_checks_fail_before_any_row_is_returned(spark, sf_tiny, tmp_path):
    damaged = P.pages_frame(spark, [(P.fight_url("00000000000000ff"), "fight", 200, "<p>made-up page without a fight</p>")])
    damaged.write.parquet(str(tmp_path / "site_pages.parquet"))
    with pytest.raises(RuntimeError, match="bad fight page 00000000000000ff"):
        crawl.checked_fight_pages(spark, str(tmp_path), mode="fail")
    checked = crawl.checked_fight_pages(spark, sf_tiny)
    details = {r["id"]: r["error"] for r in jobs.fight_details(spark, sf_tiny).collect()}
    assert {r["id"]: (r["outcome"], r["reason"]) for r in checked.collect()} == {i: ("good" if e is None else "rejected", e) for i, e in details.items()}


def test_selector_jobs_return_matches_in_order_and_name_what_is_missing(spark):
    body = '<p class="a"> one <b>two</b></p><p class="a" id="x"></p><div>no</div>'
    pages = spark.createDataFrame([("u", body), ("v", "<div></div>")], "url string, html string")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(X.extract_all(pages, "p.a")) == [("u", 0, " one two", None), ("u", 1, "", None), ("v", None, None, "no match")]
    assert rows(X.extract_first(pages, "p")) == [("u", " one two", None), ("v", None, "no match")]
    assert rows(X.extract_attribute(pages, "p", "id")) == [("u", 0, None, "no attribute"), ("u", 1, "x", None)]
    assert rows(X.extract_text(pages, "div")) == [("u", "no", None), ("v", None, "empty")]


def test_stance_summary_counts_each_passing_fighter_once(spark, sf_tiny):
    expected = {}
    for r in ingest.all_fighter_records(jobs._pages(spark, sf_tiny)).filter("error IS NULL").select("stance", "history").collect():
        total = expected.setdefault(r["stance"] or "", [0, 0, 0])
        results = [x["result"] for x in r["history"] or []]
        total[0] += 1
        total[1] += len(results)
        total[2] += results.count("win")
    assert expected and {r["stance"]: [r["fighters"], r["bouts"], r["wins"]] for r in jobs.stance_bout_summary(spark, sf_tiny).collect()} == expected


def test_page_counts_agree_with_the_event_stage(spark, sf_tiny):
    counts = crawl.listing_page_counts(spark, sf_tiny).collect()
    listed = ingest.listed_ids(ingest.visited(ingest.event_listing_rows(jobs._pages(spark, sf_tiny))), "page").collect()
    assert {r["page"]: r["n_ids"] for r in counts if r["n_ids"]} == {p: sum(x["page"] == p for x in listed) for p in {x["page"] for x in listed}}
    assert all(r["n_loaded"] <= r["n_new"] <= r["n_ids"] for r in counts)
