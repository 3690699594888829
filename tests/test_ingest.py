"""Laws of the ingest stages over the small test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ringside.operators import entities as E
from ringside.plans import crawl as CR
from ringside.plans import ingest as I
from ringside.sources.tables import read_pages, read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _inputs(spark, root):
    return read_pages(spark, root), read_table(spark, root, "page_kinds")


def test_second_event_run_adds_nothing(spark, root):
    pages, kinds = _inputs(spark, root)
    stored = read_table(spark, root, "card_store")
    first = I.new_events(pages, stored, kinds)
    rows = first.rows.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    grown = stored.select(*E.EVENT_COLUMNS).unionByName(first.rows.select(*E.EVENT_COLUMNS))
    assert I.new_events(pages, grown, kinds).rows.count() == 0


def test_second_fight_and_fighter_runs_add_nothing(spark, root):
    pages, kinds = _inputs(spark, root)
    records = I.event_records(pages).cache()
    fights = read_table(spark, root, "fight_store")
    first = I.new_fights(pages, fights, kinds, records)
    grown = fights.select(*E.FIGHT_COLUMNS).unionByName(first.rows.select(*E.FIGHT_COLUMNS))
    assert first.rows.count() > 0
    assert I.new_fights(pages, grown, kinds, records).rows.count() == 0

    fighters = read_table(spark, root, "fighter_store")
    once = I.new_fighters(pages, fighters, kinds)
    assert once.rows.count() > 0
    grown = fighters.select(*E.FIGHTER_COLUMNS).unionByName(once.rows.select(*E.FIGHTER_COLUMNS))
    assert I.new_fighters(pages, grown, kinds).rows.count() == 0


def test_loaded_plus_rejected_equals_candidates(spark, root):
    pages, kinds = _inputs(spark, root)
    stored = read_table(spark, root, "fighter_store")
    result = I.new_fighters(pages, stored, kinds)
    wanted = I.candidates(I.listed_fighters(pages), stored, "skip", ["url"]).select("id").distinct()
    loaded = result.rows.select("id")
    rejected = result.rejects.select("id")
    assert loaded.intersect(rejected).count() == 0
    assert loaded.union(rejected).distinct().count() == wanted.count()
    assert result.rejects.filter(F.col("reason").isNull()).count() == 0


def test_stop_mode_is_a_subset_of_skip_mode(spark, root):
    pages, kinds = _inputs(spark, root)
    stored = read_table(spark, root, "card_store")
    skip = {r["id"] for r in I.new_events(pages, stored, kinds, "skip").rows.collect()}
    stop = {r["id"] for r in I.new_events(pages, stored, kinds, "stop").rows.collect()}
    assert stop <= skip


def test_results_do_not_depend_on_partitioning(spark, root):
    pages, _ = _inputs(spark, root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in E.fighter_profile(pages.repartition(2)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in E.fighter_profile(pages.repartition(7)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_ingest_all_reports_and_publishes(spark, root, tmp_path):
    out = str(tmp_path / "published")
    report = {r["table_name"]: r for r in CR.run_ingest(spark, root, out=out).collect()}
    assert set(report) == {"events", "fights", "fighters", "fighter_fights"}
    for name, row in report.items():
        assert row["total"] == row["stored"] + row["added"]
        published = spark.read.option("header", "true").csv(f"{out}/{name}")
        assert published.count() == row["total"]
    header = spark.read.option("header", "true").csv(f"{out}/fighters").columns
    assert header[:6] == ["id", "name", "win", "loss", "draw", "no contest"]


def test_fail_mode_publishes_nothing(spark, root, tmp_path):
    out = str(tmp_path / "never")
    with pytest.raises(RuntimeError, match="rejected"):
        CR.run_ingest(spark, root, out=out, stages=("fighters",), on_error="fail")
    assert not os.path.exists(out)


def test_fight_report_adds_up(spark, root):
    pages, kinds = _inputs(spark, root)
    records = I.event_records(pages).cache()
    stored = read_table(spark, root, "fight_store")
    result = I.new_fights(pages, stored, kinds, records)
    report = I.fight_stage_report(records, result, stored).collect()
    assert report and all(r["card_entries"] == r["stored"] + r["candidates"] for r in report)
    assert all(r["candidates"] == r["loaded"] + r["rejected"] for r in report)
    assert all(sum(r["reasons"].values()) == r["rejected"] for r in report)
    # Every event with a loaded place has its fights among the stage's new rows.
    loaded_events = {r["event"] for r in report if r["loaded"]}
    assert loaded_events == {r["event"] for r in result.rows.select("event").distinct().collect()}
    passing = records.filter(F.col("card_error").isNull()).select("id").distinct().count()
    assert len(report) == passing
