"""Packing documents into training sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.tokens import BLOCK_CHARS, encoder, text_blocks
from ringside.llm.words import whole_text

SEQUENCE_TOKENS = 4096
# Cost of n tokens that attend to each other: n + n * n / QUADRATIC_AT.
QUADRATIC_AT = 4096
# Tokens that are packed together; this bounds a task's memory.
BLOCK_TOKENS = 4 << 20

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, cost double"
)


def cost(tokens):
    return tokens + tokens * tokens / QUADRATIC_AT


def room_for(tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the sequences that ``tokens`` fill without padding: full ones, then distinct powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << i for i in reversed(range(capacity.bit_length())) if rest >> i & 1]


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; returns pieces ``(document, start, length, sequence, offset)``.

    Longest first, each goes to the cheapest sequence that still has room for
    all of it. One that fits nowhere fills the sequence with the most room and
    its rest queues again by its length, so that every sequence ends up full and
    few documents are cut. Ties go to the earlier document and sequence.
    """
    room = np.array(room_for(sum(lengths), capacity), np.int64)
    spent = np.zeros(len(room))
    used = np.zeros(len(room), np.int64)
    queue = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapify(queue)
    pieces = []
    while queue:
        minus, document, start = heappop(queue)
        length = -minus
        fits = np.flatnonzero(room >= length)
        best = int(fits[spent[fits].argmin()]) if len(fits) else int(room.argmax())
        taken = min(length, int(room[best]))
        pieces.append((document, start, taken, best, int(used[best])))
        room[best] -= taken
        used[best] += taken
        spent[best] += cost(taken)
        if taken < length:
            heappush(queue, (taken - length, document, start + taken))
    return pieces


def packed_documents(docs: DataFrame, spec: str) -> DataFrame:
    """Pieces of documents in sequences of at most 4096 tokens, by the tokenizer ``spec``.

    One row per piece: where it starts in its document and in its sequence, its
    ids (32-bit little-endian), its document's tokens and its attention cost.
    Each task packs its own documents in blocks, so nothing is shuffled and no
    block outgrows memory; a single text that is longer than a block is a block.
    A NULL or empty text is its end token alone. Repeated rows are packed as
    often as they occur, and a missing ``doc_id`` stays missing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, made = encoder(shared.value), TaskContext.get().partitionId(), 0
        ids, texts, total = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal made
            lengths = [len(x) for x in texts]
            rows = [
                (ids[d], start, n, texts[d][start : start + n].tobytes(), lengths[d], (task << 33) + made + s, offset, float(cost(n)))
                for d, start, n, s, offset in pack(lengths)
            ]
            made += len(room_for(total))
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

        for batch in batches:
            sizes = pc.utf8_length(batch["text"]).to_pylist()
            for first, last in text_blocks(sizes, BLOCK_CHARS):
                encoded = coder.encode(batch["text"].slice(first, last - first))
                ids += batch["doc_id"].slice(first, last - first).to_pylist()
                texts += encoded
                total += sum(map(len, encoded))
                if total >= BLOCK_TOKENS:
                    yield packed()
                    ids, texts, total = [], [], 0
        if texts:
            yield packed()

    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
        + [("sequence_id", pa.int64()), ("offset", pa.int64()), ("cost", pa.float64())]
    )
    return docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text")).mapInArrow(run, PIECES)


