"""Saved intermediate tables, and files that tasks write to shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame

from ringside.sources.tables import fresh_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage: what was computed outlives the executors that did it.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` (a URI or a local path) and the folder's path on it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


@contextmanager
def committed_file(store: fs.FileSystem, path: str) -> Iterator:
    """Write a file under a name of its own and give it its final name once it is complete.

    Attempts of one task never share a temporary name, and each leaves the same
    content, so a repeated attempt just puts an equal file in place.
    """
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/_{name}.{uuid4().hex}"
    with store.open_output_stream(hidden, compression=None) as out:
        yield out
    store.move(hidden, path)
