"""Web archives written as deterministic shards, and read back.

Records are sorted by page id over the whole archive and cut into shards where the
pages' sizes say, so equal pages give equal files, however they were stored and on
however many machines. A shard's files roll over at a compressed size, every
record a gzip member of its own, under a temporary name until the file is complete.
A manifest with a row per file then lists what belongs to the archive; files of
lost attempts are in no manifest.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from contextlib import ExitStack
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.storage import committed_file, open_store, saved
from ringside.llm.words import whole_text
from ringside.sources.tables import fresh_folder

FILE_BYTES = 256 << 20
# A shard takes one part in so many of all payloads, within these bounds in bytes.
SHARDS = 256
SHARD_BYTES = 4 << 20, 1 << 30
# Page ids that always share a shard.
BLOCK_IDS = 1024
# Shorter payloads are always written in full.
REVISIT_BYTES = 100
DATE = "2000-01-01T00:00:00Z"
RECORD_ID = "urn:pages:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as it stands in an archive; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        # White space and control characters in a URL would end the header.
        f"WARC-Target-URI: {quote(url or '', safe=''.join(map(chr, range(33, 127))))}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{RECORD_ID}{'' if refers_to is None else refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _shard_starts(sizes: DataFrame) -> np.ndarray:
    """The first block of ids in each shard, from ``page_id, bytes`` of all pages with an id.

    Blocks are counted in a row each, and the driver gets a number per shard.
    """
    blocks = sizes.groupBy(F.floor(F.col("page_id") / BLOCK_IDS).alias("block")).agg(F.sum("bytes").alias("bytes"))
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    shard_bytes = min(max(total // SHARDS, SHARD_BYTES[0]), SHARD_BYTES[1])
    before = F.coalesce(F.sum("bytes").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = blocks.select("block", F.floor(before / shard_bytes).alias("shard")).groupBy("shard").agg(F.min("block").alias("block"))
    return np.sort(shards.toArrow()["block"].to_numpy())


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files in ``folder``; returns the manifest.

    Of pages with equal payloads of at least 100 bytes the one with the smallest
    id is kept in full, the others refer to it; if that page is repeated, so does
    each further row of it, by URL. A missing body is an empty payload; pages without
    an id come first, by their digests, and yield to any page with one.
    """
    payload = whole_text(F.col("html").cast("string"))
    rows = pages.select(F.col("page_id").cast("long"), F.sha2(payload.cast("binary"), 256).alias("digest"), F.col("url").cast("string"), payload.cast("binary").alias("payload"))
    slim = rows.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    firsts = slim.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    # A note about each repeated payload sorts right before its pages, so payloads are moved only once.
    notes = slim.join(firsts, "digest").select("page_id", "digest", "refers_to").distinct()
    records = rows.withColumn("note", F.lit(False)).unionByName(notes.withColumn("note", F.lit(True)), allowMissingColumns=True)
    names = [name for name, _ in (x.rsplit(" ", 1) for x in MANIFEST.split(", "))]
    starts = _shard_starts(pages.where("page_id is not null").select(F.col("page_id").cast("long"), (F.octet_length(payload) + 1000).alias("bytes")))

    @F.pandas_udf("long")
    def shard_of(block: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, block.to_numpy(), side="right") + 255)

    # Pages without an id have shards of their own, by the first byte of their digests.
    by_digest = F.conv(F.substring("digest", 1, 2), 16, 10).cast("long")
    shard = F.when(F.col("page_id").isNull(), by_digest).otherwise(shard_of(F.coalesce(F.floor(F.col("page_id") / BLOCK_IDS), F.lit(0))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        shard, made, noted, refers_to, full, files = None, 0, None, None, False, ExitStack()
        out, name, count, size, sha = None, "", 0, 0, hashlib.sha256()

        def closed() -> pa.RecordBatch:
            files.close()
            return pa.RecordBatch.from_pydict(dict(zip(names, ([name], [count], [size], [sha.hexdigest()]), strict=True)))

        with files:
            for row in (row for batch in batches for small in _slices(batch) for row in small.to_pylist()):
                if row["shard"] != shard:
                    if out:
                        yield closed()
                    out, shard, made = None, row["shard"], 0
                key = (row["page_id"], row["digest"])
                if row["note"]:
                    noted, refers_to, full = key, row["refers_to"], row["page_id"] == row["refers_to"]
                    continue
                revisit = key == noted and not full
                full = False
                raw = record(row["page_id"], row["url"], row["payload"], row["digest"], refers_to, revisit, date)
                member = gzip.compress(raw, 6, mtime=0)
                if out and size + len(member) > file_bytes:
                    yield closed()
                    out = None
                if not out:
                    name, count, size, sha, made = f"pages-{shard:06d}-{made:06d}.warc.gz", 0, 0, hashlib.sha256(), made + 1
                    out = files.enter_context(committed_file(store, f"{path}/{name}"))
                out.write(member)
                sha.update(member)
                count, size = count + 1, size + len(member)
            if out:
                yield closed()

    ordered = records.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard", "page_id", "digest", F.desc("note"), "url")
    return saved(ordered.mapInArrow(run, MANIFEST), "archive-manifest")


def _slices(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _headers(lines: list[bytes]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.decode().partition(":") for line in lines)}


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an archive file, opened as bytes."""
    until_blank = lambda: list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
    with gzip.GzipFile(fileobj=stream) as stream:
        while lines := until_blank():
            head = _headers(lines[1:])
            block = stream.read(int(head["content-length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            yield head, _headers(http.split(b"\r\n")[1:]), payload


def read_archive(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the manifest's files; ``payload`` is NULL for revisits, or throughout if not asked for.

    Payloads in full are checked against their digest and length.
    """
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = [x.split()[0] for x in RECORDS.split(", ")]
    number = lambda uri: int(text) if (text := uri.strip("<>").removeprefix(RECORD_ID)) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for file in (x.as_py() for batch in batches for x in batch["file"]):
            rows, held = [], 0
            with store.open_input_file(f"{path}/{file}") as stream:
                for head, http, payload in read_records(stream):
                    kind, digest, size = head["warc-type"], head["warc-payload-digest"].removeprefix("sha256:"), int(http["content-length"])
                    if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
                        raise ValueError(f"{file}: the payload of {head['warc-record-id']} is damaged")
                    refers = number(head["warc-refers-to"]) if kind == "revisit" else None
                    kept = payload if payloads and kind == "response" else None
                    rows.append((number(head["warc-record-id"]), size, digest, kind, refers, head["warc-target-uri"], kept))
                    held += len(kept or b"")
                    if len(rows) == 10_000 or held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(run, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """``pages`` archived in a new folder of the shared work folder, and the records read back without payloads."""
    folder = fresh_folder(pages.sparkSession, "archive")
    return read_archive(write_archive(pages, folder), folder, payloads=False).drop("payload")
