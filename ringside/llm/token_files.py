"""Token ids of a corpus in binary shards, with constant-time access by document id.

A shard is two files. ``<name>.ids`` holds the ids of its documents in a row, as
little-endian unsigned numbers of two or four bytes, and nothing else, so a
trainer can map it into memory. ``<name>.idx`` is a numpy archive: where each
document starts (``starts``, with the end last), how many of the first
documents have no id (``unnamed``), the sorted distinct ids (``keys``), and
a minimal perfect hash from an id to its first document and their number.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.storage import committed_file, open_store, saved
from ringside.llm.token_index import KeyIndex
from ringside.llm.tokens import BLOCK_CHARS, encoder, text_blocks
from ringside.llm.words import whole_text
from ringside.sources.tables import fresh_folder

SHARDS = "shard long, name string, documents long, tokens long, id_bytes int"
READ_BYTES = 32 << 20


class Shard:
    """One shard of the files in ``folder``, opened for reading."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        self.store, path = open_store(folder)
        with self.store.open_input_file(f"{path}/{name}.idx") as file:
            parts = np.load(io.BytesIO(file.read()))
        self.starts, self.keys, self.unnamed = parts["starts"], parts["keys"], int(parts["unnamed"])
        self.index = KeyIndex(parts["levels"], parts["bits"], parts["marks"], parts["values"])
        self.ids, self.id_bytes = self.store.open_input_file(f"{path}/{name}.ids"), id_bytes

    def ids_between(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` of the shard, as 32-bit numbers."""
        self.ids.seek(first * self.id_bytes)
        return np.frombuffer(self.ids.read((last - first) * self.id_bytes), f"<u{self.id_bytes}").astype("<u4")

    def documents(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every document named ``doc_id``; an unknown one has none."""
        ((first, count),), (known,) = self.index.find(np.array([doc_id]))
        return [self.ids_between(*self.starts[i : i + 2]) for i in range(first, first + count)] if known else []


def write_token_files(docs: DataFrame, spec: str, folder: str) -> DataFrame:
    """Write ``docs`` as shards in ascending ``doc_id`` order; returns a row per shard.

    Documents without an id come first, and documents that share one stand side
    by side. A NULL text is an empty one: its end token alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = encoder(shared.value), TaskContext.get().partitionId()
        id_bytes = 2 if coder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, keys, lengths, unnamed = f"shard-{task:06d}", [], [], 0
        with committed_file(store, f"{path}/{name}.ids") as out:
            for batch in batches:
                for first, last in text_blocks(pc.utf8_length(batch["text"]).to_pylist(), BLOCK_CHARS):
                    encoded = coder.encode(batch["text"].slice(first, last - first))
                    out.write(np.concatenate(encoded).astype(f"<u{id_bytes}").tobytes())
                    lengths.append(np.fromiter(map(len, encoded), np.int64))
                own = batch["doc_id"].drop_null()
                unnamed += batch.num_rows - len(own)
                keys.append(own.to_numpy())
        if not lengths:
            store.delete_file(f"{path}/{name}.ids")
            return
        starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        distinct, firsts, counts = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        index = KeyIndex.build(distinct, np.stack([firsts + unnamed, counts], axis=1).astype("<i8"))
        parts = {"starts": starts, "keys": distinct, "unnamed": unnamed, "levels": index.levels, "bits": index.bits}
        with committed_file(store, f"{path}/{name}.idx") as out:
            np.savez(held := io.BytesIO(), **parts, marks=index.marks, values=index.values)
            out.write(held.getbuffer())
        row = {"shard": [task], "name": [name], "documents": [len(starts) - 1], "tokens": [int(starts[-1])], "id_bytes": [id_bytes]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int64()), ("name", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64()), ("id_bytes", pa.int32())]))

    slim = docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(run, SHARDS), "token-shards")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Every document of the shards, found by its id: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it in all shards; ``ids``
    are 32-bit little-endian numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(folder, row["name"], row["id_bytes"])
            found, known = shard.index.find(shard.keys)
            if not known.all():
                raise ValueError(f"{row['name']}: the index misses {int((~known).sum())} of its documents")
            order = np.concatenate([np.arange(shard.unnamed), *map(np.arange, found[:, 0], found.sum(axis=1))]).astype(np.int64)
            names = [None] * shard.unnamed + np.repeat(shard.keys, found[:, 1]).tolist()
            for first, last in text_blocks(np.diff(shard.starts)[order].tolist(), READ_BYTES // 4):
                ids = [shard.ids_between(*shard.starts[i : i + 2]).tobytes() for i in order[first:last]]
                yield pa.RecordBatch.from_arrays([pa.array(names[first:last], pa.int64()), pa.array(shard.starts[order[first:last]] + row["before"]), pa.array(ids, pa.binary())], schema=schema)

    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = shards.withColumn("before", before)  # a row per shard, so one task numbers them all
    return placed.repartition(max(1, shards.count())).mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """``docs`` written to new shards in the shared work folder and read back from them."""
    folder = fresh_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, spec, folder), folder)
