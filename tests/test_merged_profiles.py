"""Stored fighters merged with their last correction."""

from __future__ import annotations

import datetime as dt

from ringside.plans import jobs as J


def test_merged_profiles_hold_every_stored_column_but_missing_ones(spark, tmp_path):
    # Made-up fighters: a1 is stored twice, and its last patch tries to change the id and clears a value.
    stored = [("a1", "Ann", None, "3", 4), ("a1", "Ann", "x", "9", 7), ("b1", "Bea", "y", None, 5)]
    spark.createDataFrame(stored, "id string, name string, stance string, win string, line_no bigint").write.parquet(str(tmp_path / "fighter_store"))
    time = dt.datetime(2026, 1, 1)
    patches = [(1, "a1", 1, {"win": "5"}, time), (3, "a1", 2, {"id": "zz", "name": None, "nickname": "A"}, time), (2, "a1", 2, {"win": "6"}, time)]
    spark.createDataFrame(patches, "patch_id bigint, fighter_id string, seq bigint, changes map<string,string>, submitted_at timestamp_ntz").write.parquet(str(tmp_path / "profile_patches"))
    assert {r["id"]: r["merged"] for r in J.merged_profiles(spark, str(tmp_path)).collect()} == {
        "a1": {"id": "a1", "name": None, "win": "3", "line_no": "4", "nickname": "A"},
        "b1": {"id": "b1", "name": "Bea", "stance": "y", "line_no": "5"},
    }
