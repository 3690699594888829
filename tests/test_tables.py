"""Stored-table operations: projections, keyed updates, patches, appends and CSV."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from ringside.operators import tables as T
from ringside.sources.csv import read_csv, write_csv
from ringside.sources.tables import scan_or_empty


@pytest.fixture()
def fighters(spark):
    return spark.createDataFrame(
        [("a", "Ann", "Orthodox", "70", 0), ("b", "Bob", None, "--", 1), ("a", "Ann", "Orthodox", "71", 2)],
        "id string, name string, stance string, reach string, line_no bigint",
    )


def test_select_and_drop_check_names(spark, fighters):
    assert T.select_columns(fighters, ["line_no", "id"]).columns == ["line_no", "id"]
    assert T.drop_columns(fighters, ["reach"]).columns == ["id", "name", "stance", "line_no"]
    with pytest.raises(ValueError, match="nope"):
        T.select_columns(fighters, ["id", "nope"])
    with pytest.raises(ValueError, match="Name"):
        T.drop_columns(fighters, ["Name"])
    dotted = spark.createDataFrame([(1, 2)], "`str. acc.` int, `no contest` int")
    assert T.select_columns(dotted, ["no contest", "str. acc."]).first() == (2, 1)


def test_update_by_key_changes_every_copy(spark, fighters):
    out = T.update_by_key(fighters, "a", {"stance": "Switch"})
    assert sorted((r["line_no"], r["stance"]) for r in out.collect()) == [(0, "Switch"), (1, None), (2, "Switch")]
    for bad in ({"id": "x"}, {"nope": "x"}):
        with pytest.raises(ValueError):
            T.update_by_key(fighters, "a", bad)
    with pytest.raises(ValueError):
        T.update_by_key(fighters, "zz", {"stance": "x"})


def test_patches_validated_then_last_change_wins(spark, fighters):
    patches = spark.createDataFrame(
        [
            (1, "a", 1, {"reach": "72", "stance": "Southpaw"}),
            (2, "a", 2, {"stance": None}),
            (3, "a", 2, {"reach": "73"}),
            (4, "zz", 1, {"reach": "1"}),
            (5, "b", 1, {"id": "x"}),
            (6, "b", 1, {"nickname": "x", "reach": "9"}),
        ],
        "patch_id bigint, fighter_id string, seq bigint, changes map<string,string>",
    )
    checked = T.validate_patches(patches, fighters)
    reasons = {r["patch_id"]: r["reason"] for r in checked.collect()}
    assert reasons[1] is None and reasons[2] is None and reasons[3] is None
    assert reasons[4] and reasons[5] and reasons[6]
    out = T.apply_patches(fighters, checked.filter(F.col("reason").isNull()))
    got = sorted((r["line_no"], r["stance"], r["reach"]) for r in out.collect())
    assert got == [(0, None, "73"), (1, None, "--"), (2, None, "73")]


def test_first_per_key_and_replace(spark, fighters):
    first = T.first_per_key(fighters, "id", "line_no", count="copies")
    assert sorted((r["id"], r["reach"], r["copies"]) for r in first.collect()) == [("a", "70", 2), ("b", "--", 1)]
    fresh = spark.createDataFrame([("a", "Ann B", "Switch", "75")], "id string, name string, stance string, reach string")
    upserted = T.replace_by_key(fighters, fresh)
    assert sorted((r["id"], r["source"]) for r in upserted.collect()) == [("a", "fresh"), ("b", "stored")]


def test_appends_and_prepends_leave_the_saved_order(spark):
    def batch(values, b, prepended):
        df = spark.createDataFrame([(v,) for v in values], "v string").withColumn("o", F.monotonically_increasing_id())
        return T.positioned(df, [F.col("o")], b).withColumn("prepended", F.lit(prepended))

    rows = batch(["x"], 0, False).unionByName(batch(["a", "b", "c"], 1, True)).unionByName(batch(["d"], 2, False))
    final = [r["v"] for r in T.final_positions(rows).orderBy("position").collect()]
    assert final == ["c", "b", "a", "x", "d"]


def test_union_widening(spark):
    left = spark.createDataFrame([("1", "t")], "id string, title string")
    right = spark.createDataFrame([("L", "2")], "location string, id string")
    out = T.union_widening(left, right)
    assert out.columns == ["id", "title", "location"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "t", None), ("2", None, "L")]
    empty = spark.createDataFrame([], "id string")
    assert T.union_widening(empty, right).columns == ["location", "id"]


def test_staged_append_keeps_order_and_publishes_only_at_the_end(spark, tmp_path):
    stored = T.positioned(spark.createDataFrame([("a", 1)], "id string, line_no bigint"), ["line_no"], 0)
    batches = [spark.createDataFrame(rows, "id string, line_no bigint") for rows in ([("c", 3), ("b", 2)], [("b", 2)])]
    final = str(tmp_path / "final")
    out = T.staged_append(stored, batches, ["line_no"], final)
    want = [("a", 1, 0, 0), ("b", 2, 1, 0), ("b", 2, 2, 0), ("c", 3, 1, 1)]
    assert sorted(tuple(r) for r in out.select("id", "line_no", "seq_batch", "seq_pos").collect()) == want

    broken = batches[1].withColumn("id", F.raise_error(F.lit("made up for this test")).cast("string"))
    for target in (final, str(tmp_path / "other")):
        with pytest.raises(Exception, match="made up for this test"):
            T.staged_append(stored, [batches[0], broken], ["line_no"], target)
    assert not (tmp_path / "other").exists()
    assert spark.read.parquet(final).count() == 4


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up values that stress quoting and number-like text.
    rows = [("0012", 'say "hi", ok', " pad ", "3.00"), ("x", "two\nlines", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = str(tmp_path / "csv")
    write_csv(df.coalesce(1), path, header=("a", "b b", "c.c", "d"))
    back = read_csv(spark, path)
    assert back.columns == ["a", "b b", "c.c", "d"]
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("0012", 'say "hi", ok', " pad ", "3.00"), ("x", "two\nlines", None, None)]


def test_scan_or_empty(spark, tmp_path):
    from pyspark.sql import types as ST

    schema = ST.StructType([ST.StructField("id", ST.StringType()), ST.StructField("title", ST.StringType())])
    assert scan_or_empty(spark, str(tmp_path / "missing"), schema).count() == 0
    bad = tmp_path / "broken"
    bad.mkdir()
    (bad / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        scan_or_empty(spark, str(bad), schema).collect()


def test_a_csv_table_opens_without_its_header_as_a_row(spark, tmp_path):
    path = str(tmp_path / "table")
    write_csv(spark.createDataFrame([("0012", "two\nlines")], "id string, title string"), path)
    assert [tuple(r) for r in scan_or_empty(spark, path, StructType.fromDDL("id string, title string"), fmt="csv").collect()] == [("0012", "two\nlines")]


def test_net_changes_keep_the_last_value_per_column(spark):
    patches = spark.createDataFrame(
        [
            (1, "a", 1, {"reach": "72", "stance": "Southpaw"}),
            (2, "a", 2, {"stance": None}),
            (3, "a", 2, {"reach": "73"}),
            (4, "b", 5, {"reach": "70"}),
            (5, "b", 5, {"reach": "71"}),
        ],
        "patch_id bigint, fighter_id string, seq bigint, changes map<string,string>",
    )
    got = sorted(tuple(r) for r in T.net_changes(patches).collect())
    # Equal seq falls back to patch_id; a NULL value is a change too.
    assert got == [("a", "reach", "73", 2), ("a", "stance", None, 2), ("b", "reach", "71", 2)]


def test_export_writes_saved_order_with_the_crawl_header(spark, tmp_path):
    import glob

    from ringside.plans.crawl import export_table

    # Made-up edges; line numbers out of order and text that needs quoting.
    rows = [(f"f{i}", "a", f"o,{i}", "win" if i % 2 else "", (i * 7) % 40) for i in range(40)]
    edges = spark.createDataFrame(rows, "fight string, fighter string, opponent string, result string, line_no bigint")
    path = str(tmp_path / "edges")
    export_table(edges.repartition(4), "fighter_fights", path)
    parts = sorted(glob.glob(f"{path}/part-*.csv"))
    back = [r for part in parts for r in read_csv(spark, part).collect()]
    expected = [(f, fr, o, r or None) for f, fr, o, r, _ in sorted(rows, key=lambda r: r[4])]
    assert [tuple(r) for r in back] == expected
    assert list(back[0].asDict()) == ["fight", "fighter", "opponent", "result"]


def test_edge_integrity_flags_dangling_and_disagreeing_edges(spark):
    # Made-up edges: a mirrored pair that agrees, one that disagrees, a dangling
    # opponent, a repeated row, an unknown result and an edge with two mirrors.
    edges = spark.createDataFrame(
        [
            ("f1", "a", "b", "win", 0), ("f1", "b", "a", "loss", 1), ("f1", "b", "a", "loss", 2),
            ("f2", "a", "c", "draw", 3), ("f2", "c", "a", "win", 4),
            ("f3", "a", "zz", "nc", 5),
            ("f4", "b", "c", "odd", 6), ("f4", "c", "b", "odd", 7),
            ("f5", "a", "b", "win", 8), ("f5", "b", "a", "loss", 9), ("f5", "b", "a", "win", 10),
        ],
        "fight string, fighter string, opponent string, result string, line_no bigint",
    )
    fighters = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    got = {(r["fight"], r["fighter"], r["result"]): (r["opponent_stored"], r["mirrored"], r["mirror_agrees"])
           for r in T.edge_integrity(edges, fighters).collect()}
    assert got[("f1", "a", "win")] == (True, True, True)
    assert got[("f1", "b", "loss")] == (True, True, True)
    assert got[("f2", "a", "draw")] == (True, True, False)
    assert got[("f3", "a", "nc")] == (False, False, None)
    assert got[("f4", "b", "odd")] == (True, True, False)
    assert got[("f5", "a", "win")] == (True, True, False)
    assert got[("f5", "b", "loss")] == (True, True, True)
    assert len(got) == 10
