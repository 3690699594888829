"""Reading the stored tables and the page table, and choosing work folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ringside.sources.csv import READ_OPTIONS

# Names of the tables a crawl root holds, as Parquet files or folders.
PAGE_TABLE = "site_pages"
STORED_TABLES = ("card_store", "fight_store", "fighter_store", "bout_store")


def table_path(root: str, name: str) -> str:
    """Path of a table under ``root``: ``<root>/<name>.parquet``, or a folder ``<root>/<name>``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAGE_TABLE)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all files and folders directly under ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [status.getPath().getName() for status in jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jvm_path)]


def finished_folders(spark: SparkSession, path: str, part: str = "") -> list[str]:
    """Folders directly under ``path`` that were written completely, or whose ``part`` was, by name."""
    if not path_exists(spark, path):
        return []
    return [folder for folder in sorted(f"{path}/{name}" for name in folder_names(spark, path)) if path_exists(spark, "/".join(filter(None, (folder, part, "_SUCCESS"))))]


def written_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files that Spark wrote under ``path``, in the order of the rows in them.

    A name holds the number of its task and of the file within that task; both
    grow beyond their leading zeros, so they are compared as numbers.
    """
    numbered = [(re.match(r"part-(\d+)-.*?(?:-c(\d+))?\.", name), name) for name in folder_names(spark, path)]
    return [name for *_, name in sorted((int(found[1]), int(found[2] or 0), name) for found, name in numbered if found)]


def scan_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Open a table that may not exist yet.

    A missing path gives an empty table with ``schema``; a path that exists
    but cannot be read raises, as any other read error does. CSV is read as
    the exchange format of ``ringside.sources.csv``; its header must name the
    columns of ``schema``.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    options = READ_OPTIONS | {"enforceSchema": "false"} if fmt == "csv" else {}
    return spark.read.format(fmt).options(**options).schema(schema).load(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged and checkpointed data: ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private temporary folder,
    which is then also set as its checkpoint folder (the setting itself is
    fixed once the session runs).
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="ringside-")
    sc.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/ringside/{purpose}-{uuid.uuid4().hex}"
