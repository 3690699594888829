"""Tables kept in parts by a hash of their key, so that a change writes only the parts it touches.

A version of a table is a short list that names, for each part with rows, the
folder that holds them. A change writes its parts to a new folder and then a
new list; the files of all other parts stay as they are, and so do earlier
versions. A change that breaks off leaves the last list valid. One writer may
change a table at a time; readers need not wait.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside.sources.tables import finished_folders, folder_names

PART = "key_part"
# The list's first row has no part; it holds what all parts share.
LIST = "part int, folder string, key string, n_parts int, columns string"


def _part(key: str | Column, n_parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_parts)).cast("int")


def _latest(spark: SparkSession, table: str) -> tuple:
    """The newest list: what all parts share, and each part's folder. It has one row per part at most."""
    versions = finished_folders(spark, f"{table}/versions")
    if not versions:
        raise ValueError(f"no table under {table}")
    rows = spark.read.schema(LIST).parquet(versions[-1]).collect()
    return next(r for r in rows if r["part"] is None), {r["part"]: r["folder"] for r in rows if r["part"] is not None}


def _rows(spark: SparkSession, shared, folders: dict) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(shared["columns"]))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{PART}={part}" for part, folder in sorted(folders.items())])


def _commit(rows: DataFrame, table: str, key: str, n_parts: int, columns: str, untouched: dict) -> None:
    spark, folder = rows.sparkSession, f"{table}/rows/{uuid4().hex}"
    # Rebalancing gives each part few files, yet splits a part that one key fills.
    rows.withColumn(PART, _part(key, n_parts)).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
    written = {int(name.partition("=")[2]): folder for name in folder_names(spark, folder) if name.startswith(f"{PART}=")}
    entries = [(None, None, key, n_parts, columns), *[(part, place, None, None, None) for part, place in (untouched | written).items()]]
    number = len(finished_folders(spark, f"{table}/versions"))
    spark.createDataFrame(entries, LIST).coalesce(1).write.parquet(f"{table}/versions/{number:012d}-{uuid4().hex}")


def create_keyed_table(rows: DataFrame, table: str, key: str = "id", n_parts: int = 64) -> None:
    """Write ``rows`` as the first version of a table under the new folder ``table``.

    Choose ``n_parts`` so that a part is a few files; it stays fixed.
    """
    if finished_folders(rows.sparkSession, f"{table}/versions"):
        raise ValueError(f"{table} already holds a table")
    _commit(rows, table, key, n_parts, rows.schema.json(), {})


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the newest version."""
    return _rows(spark, *_latest(spark, table))


def change_keyed_table(spark: SparkSession, table: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows of all parts that hold any of ``keys`` by what ``change`` makes of them.

    ``keys`` has one column. ``change`` gets whole parts, so also rows of other
    keys, and returns all rows that are to stay; it may add rows, of ``keys`` only.
    """
    shared, folders = _latest(spark, table)
    touched = {r[0] for r in keys.select(_part(F.col(keys.columns[0]), shared["n_parts"])).distinct().collect()}
    if not touched:
        return
    rows = _rows(spark, shared, {part: folder for part, folder in folders.items() if part in touched})
    untouched = {part: folder for part, folder in folders.items() if part not in touched}
    _commit(change(rows).select(*rows.columns), table, shared["key"], shared["n_parts"], shared["columns"], untouched)
