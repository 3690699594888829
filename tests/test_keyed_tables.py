"""A change to a keyed table writes the parts of its keys and leaves all other files alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ringside.sources.keyed_tables import change_keyed_table, create_keyed_table, read_keyed_table


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_only_the_parts_of_changed_keys_are_written(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(2000).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("name"))
    odd = spark.createDataFrame([(None, "none"), ("7", "again")], "id string, name string")
    create_keyed_table(rows.unionByName(odd), table, n_parts=50)
    before = files(tmp_path)
    keys = spark.createDataFrame([(str(i),) for i in range(5)] + [("new",)], "id string")
    wanted = [str(i) for i in range(5)]
    fresh = spark.createDataFrame([("new", "added")], "id string, name string")
    change_keyed_table(spark, table, keys, lambda part: part.withColumn("name", F.when(F.col("id").isin(wanted), "patched").otherwise(F.col("name"))).unionByName(fresh))
    after = files(tmp_path)
    assert before.items() <= after.items()
    written = {p.split("key_part=")[1].split("/")[0] for p in after.keys() - before.keys() if "key_part=" in p}
    assert 1 <= len(written) <= 6
    found = sorted(map(tuple, read_keyed_table(spark, table).collect()), key=repr)
    expected = [(str(i), "patched" if i < 5 else "old") for i in range(2000)] + [(None, "none"), ("7", "again"), ("new", "added")]
    assert found == sorted(expected, key=repr)


def test_broken_changes_and_emptied_parts(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "id string, n int")
    create_keyed_table(rows, table, n_parts=1)
    with pytest.raises(ValueError, match="already holds"):
        create_keyed_table(rows, table)
    with pytest.raises(Exception, match="made to fail"):
        change_keyed_table(spark, table, rows.select("id"), lambda part: part.withColumn("n", F.raise_error(F.lit("made to fail")).cast("int")))
    assert read_keyed_table(spark, table).count() == 2
    change_keyed_table(spark, table, rows.select("id").limit(0), lambda part: pytest.fail("nothing to change"))
    change_keyed_table(spark, table, rows.select("id"), lambda part: part.filter("n > 5"))
    assert read_keyed_table(spark, table).collect() == [] and read_keyed_table(spark, table).schema == rows.schema
    with pytest.raises(ValueError, match="no table"):
        read_keyed_table(spark, str(tmp_path / "missing"))
