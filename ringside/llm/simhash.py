"""Near-duplicate groups of documents by SimHash fingerprints.

Every pair of fingerprints within two bits is found by covering masks: each bit
position gets a non-zero 3-bit label, and each of the seven non-zero 3-bit
vectors gives a mask that keeps the positions whose label has an odd product
with it. Two positions never span all three dimensions, so for any two differing
bits some mask drops both, and the pair agrees under it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ringside.llm.components import connected_components
from ringside.llm.storage import saved
from ringside.llm.words import folded_words

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
HASH_BLOCK = 1 << 20


def covering_masks() -> dict[int, list[int]]:
    """For each mask, the bit positions that it drops."""
    label = [position % 7 + 1 for position in range(BITS)]
    return {v: [i for i in range(BITS) if (label[i] & v).bit_count() % 2 == 0] for v in range(1, 8)}


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: str | None) -> int:
    """SimHash of the text's 3-word shingles, repeats included, as a signed 64-bit number.

    A text of fewer words is one shingle; a text without words gives zero.
    """
    words = folded_words(text)
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < SHINGLE_WORDS else map(b" ".join, zip(words, words[1:], words[2:], strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        block = hashes[start : start + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: its id, a 64-bit hash of its text, and its SimHash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array((fingerprint(x.as_py()) for x in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], marks], ["doc_id", "text_hash", "mark"])

    slim = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return slim.mapInArrow(run, "doc_id long, text_hash long, mark long")


def links(marks: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints within two bits of each other.

    ``marks`` holds distinct fingerprints. Those that agree under a mask share a
    bucket and differ in dropped bits only. Two members are within two bits if
    and only if both are at most one flip from a common value, and all members
    around one such value are within two bits. So each member lists the values
    around it, and each value links its members to the smallest: work and edges
    grow with the bucket's size, never with its square.
    """
    dropped = covering_masks()
    keep = {v: signed(~sum(1 << i for i in bits) & (1 << BITS) - 1) for v, bits in dropped.items()}
    buckets = F.array(*[F.struct(F.lit(v).alias("mask"), F.col("mark").bitwiseAND(F.lit(keep[v])).alias("kept")) for v in keep])
    members = marks.select("mark", F.explode(buckets).alias("bucket")).select("mark", "bucket.*")
    shared = members.groupBy("mask", "kept").agg(F.count("*").alias("size")).where("size > 1").drop("size")
    flips = F.create_map(*[x for v, bits in dropped.items() for x in (F.lit(v), F.array(F.lit(0), *[F.lit(signed(1 << i)) for i in bits]))])
    around = saved(
        members.join(shared, ["mask", "kept"]).select("mark", F.explode(flips[F.col("mask")]).alias("flip"))
        .select("mark", F.col("mark").bitwiseXOR(F.col("flip")).alias("centre")).distinct(),
        "simhash-around",
    )
    centres = around.groupBy("centre").agg(F.min("mark").alias("first"), F.count("*").alias("size")).where("size > 1")
    return around.join(centres, "centre").where("mark != first").select(F.col("mark").alias("a"), F.col("first").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group: ``doc_id, text_hash, mark, root, component_id``.

    Documents belong together if fingerprints within two bits lead from one to
    the other; ``root`` is the group's smallest fingerprint. ``component_id`` is the group's smallest ``doc_id`` (missing ids
    aside; NULL if the group has none). Texts that are NULL or without words all
    have fingerprint zero. Repeated rows stay rows of their own.
    """
    found = saved(fingerprints(docs), "simhash-marks")
    marks = saved(found.groupBy("mark").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(links(marks.select("mark")))
    rooted = marks.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_mark = saved(rooted.join(groups, "root").select("mark", "root", "component_id"), "simhash-groups")
    return found.join(by_mark, "mark")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    A group without ids keeps one of its documents. Columns stay as they are.
    """
    found = near_duplicate_groups(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept")
    kept = found.groupBy("root").agg(first).select("kept.doc_id", "kept.text_hash")
    # The join and the removal of copies use the same plain keys, so the texts are shuffled once for both.
    keys = {"__missing": F.col("doc_id").isNull(), "__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0))}
    keyed = docs.withColumns(keys | {"__hash": F.xxhash64("text")})
    kept = kept.select(*[column.alias(name) for name, column in keys.items()], F.col("text_hash").alias("__hash"))
    names = ["__missing", "__id", "__hash"]
    return keyed.join(kept, names, "left_semi").dropDuplicates(names).select(*docs.columns)
