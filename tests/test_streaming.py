"""The stream job adds what a batch run adds, once, whatever the arrival order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from sitepages import fighter_listing_page, fighter_listing_url, fighter_page, fighter_url, pages_frame

from ringside.operators import entities as E
from ringside.sources.tables import read_pages, read_table
from ringside.streaming import incremental as S

STORES = ("card_store", "fight_store", "fighter_store", "bout_store")


def _write_drops(pages, folder, n):
    """Pages split into ``n`` files by ``landed_at``, so they arrive in that order."""
    ranked = pages.withColumn("_drop", F.ntile(n).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("landed_at", "page_id")))
    for i in range(1, n + 1):
        ranked.filter(F.col("_drop") == i).drop("_drop").coalesce(1).write.parquet(f"{folder}/drop-{i:03d}")


def test_stream_equals_batch_and_restart_adds_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    pages = read_pages(spark, root)
    stores = {name: read_table(spark, root, name) for name in STORES}
    kinds = read_table(spark, root, "page_kinds")
    drops = str(tmp_path / "drops")
    _write_drops(pages, drops, 3)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    streamed = S.run_incremental(spark, f"{drops}/*", stores, kinds, out, checkpoint)
    got = sorted(tuple(r) for r in streamed.collect())
    want = sorted(tuple(r) for r in S.entities_to_add(pages, stores, kinds).collect())
    assert got == want
    assert len(got) == len(set(got))

    again = S.run_incremental(spark, f"{drops}/*", stores, kinds, out, checkpoint)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_replayed_batch_keeps_its_committed_output(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    pages = read_pages(spark, root)
    stores = {name: read_table(spark, root, name) for name in STORES}
    kinds = read_table(spark, root, "page_kinds")
    out = str(tmp_path / "out")
    S.process_batch(spark, pages, 0, out, stores, kinds)
    first = sorted(tuple(r) for r in spark.read.parquet(f"{out}/added").collect())
    S.process_batch(spark, pages, 0, out, stores, kinds)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/added").collect()) == first
    S.process_batch(spark, pages, 1, out, stores, kinds)
    assert spark.read.parquet(f"{out}/added").filter("batch = 1").count() == 0


def test_state_holds_one_row_per_url_whatever_the_order(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    pages = read_pages(spark, root)
    stores = {name: read_table(spark, root, name) for name in STORES}
    kinds = read_table(spark, root, "page_kinds")
    out = str(tmp_path / "out")
    # Newest landings first: fight pages before their events, later captures before earlier ones.
    halves = pages.withColumn("_late", F.col("landed_at") >= pages.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0])
    S.process_batch(spark, halves.filter("_late").drop("_late"), 0, out, stores, kinds)
    S.process_batch(spark, halves.filter("not _late").drop("_late"), 1, out, stores, kinds)
    status = spark.read.parquet(f"{out}/status/batch=1")
    assert status.count() == pages.select("url").distinct().count()
    assert status.agg(F.sum("n_captures")).first()[0] == pages.count()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/added").drop("batch").collect())
    assert got == sorted(tuple(r) for r in S.entities_to_add(pages, stores, kinds).collect())


def test_later_pages_withdraw_what_no_longer_holds(spark, tmp_path):
    def profile(name):
        return fighter_page(name, "Record: 1-0-0", [("Height:", "6' 0\"")], [("f1", "win", "zz")])

    first = [(fighter_listing_url("a", n), "fighter_listing", 200, fighter_listing_page([f"a{n}"])) for n in (1, 2, 3)]
    first += [(fighter_url(f"a{n}"), "fighter", 200, profile(f"Ann {n}")) for n in (1, 2, 3)]
    later = [
        (fighter_url("a1"), "fighter", 200, "<p>broken</p>", 50),
        (fighter_listing_url("a", 3), "fighter_listing", 200, fighter_listing_page([]), 51),
    ]
    kinds = [(k, f"{k}-details/{{id}}", "http://stats.example/") for k in ("event", "fight", "fighter")]
    kinds = spark.createDataFrame(kinds, "kind string, path string, base_url string")
    columns = dict(zip(STORES, (E.EVENT_COLUMNS, E.FIGHT_COLUMNS, E.FIGHTER_COLUMNS, E.EDGE_COLUMNS)))
    stores = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in cs)) for name, cs in columns.items()}
    out = str(tmp_path / "out")
    for number, captures in enumerate((first, later)):
        S.process_batch(spark, pages_frame(spark, captures), number, out, stores, kinds)
    assert {r["id"] for r in spark.read.parquet(f"{out}/added").collect()} == {"a1", "a2", "a3"}
    assert [r["id"] for r in S._standing(spark, out, 2).collect()] == ["a2"]
    whole = S.entities_to_add(pages_frame(spark, first + later), stores, kinds)
    assert [r["id"] for r in whole.collect()] == ["a2"]

    tables = S.current_tables(spark, out, stores)
    assert [r["name"] for r in tables["fighter_store"].collect()] == ["Ann 2"]
    assert [tuple(r) for r in tables["bout_store"].collect()] == [("f1", "a2", "zz", "win")]
    assert [tuple(r) for r in tables["rejected"].collect()] == [("a1", "no name")]


def test_a_left_over_folder_is_kept_and_stops_the_batch(spark, tmp_path):
    out = str(tmp_path / "out")
    left = tmp_path / "out" / "added" / "batch=0"
    left.mkdir(parents=True)
    (left / "part-0.parquet").write_text("half written")  # made up: the remains of a crashed attempt
    df = spark.createDataFrame([("event", "e1", None)], S.ADDED_SCHEMA)
    try:
        S._write_once(df, spark, str(left), out)
        raised = False
    except RuntimeError:
        raised = True
    assert raised and (left / "part-0.parquet").read_text() == "half written"
