"""A quality classifier that learns from trusted good documents and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.storage import saved
from ringside.llm.words import id_fold, whole_text

# Each measure of a text falls into one of LEVELS steps, the step k from 2**k / GRAIN on.
LEVELS = 12
GRAIN = 512
UPPER = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#*$%&|<>"
MEASURES = 9
WIDTH = MEASURES * LEVELS + 1
RIDGE = 1e-4
# The score at which a document with even odds stands, and how steeply scores rise with the decision value.
STEEPNESS = 4.0


def measures(text: str) -> list[float]:
    """Shares and lengths that tell prose from lists, shouting, symbols and repetition."""
    raw = text.encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n, size = max(len(words), 1), max(len(raw), 1)
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    return [
        len(words) / GRAIN, size / n / 16, count(SYMBOLS) / n, count(b"!?") / n, count(UPPER) / size, count(b"0123456789") / size,
        1 - len(set(lines)) / max(len(lines), 1), len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
    ]


def levels(text: str) -> bytes:
    """The step of each measure, a byte each."""
    steps = np.log2(np.maximum(np.array(measures(text)) * GRAIN, 0.5)).astype(np.int64) + 1
    return np.clip(steps, 0, LEVELS - 1).astype(np.uint8).tobytes()


def inputs(found: pa.Array) -> np.ndarray:
    """A 0/1 row for each text: which step each of its measures is on, and a constant 1."""
    steps = np.frombuffer(b"".join(found.to_pylist()), np.uint8).reshape(-1, MEASURES)
    rows = np.zeros((len(steps), WIDTH))
    rows[np.arange(len(steps))[:, None], steps + np.arange(MEASURES) * LEVELS] = 1
    rows[:, -1] = 1
    return rows


def moments(texts: DataFrame) -> np.ndarray:
    """The mean product of each two inputs over all of ``texts``; the last row holds the inputs' means."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WIDTH, WIDTH))
        for batch in batches:
            rows = inputs(batch["levels"])
            total += rows.T @ rows
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    total = np.zeros(WIDTH * WIDTH)
    for slot, value in texts.select("levels").mapInArrow(run, "slot long, total double").groupBy("slot").agg(F.sum("total")).collect():
        total[slot] = value
    return total.reshape(WIDTH, WIDTH) / max(total[-1], 1)


def least_risk(good: np.ndarray, web: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk of positive-unlabelled learning with squared loss.

    With loss (1 - margin)**2 / 4, each part of the risk is a quadratic form in
    the moments of trusted (``good``) and unlabelled (``web``) texts. The risk
    whose negative part is kept from falling below zero is the larger of two
    convex ones: that of the positives alone, and the unbiased risk. Its minimum
    is that of the unbiased risk, or of the mixture at which both are equal.
    """
    ridge = RIDGE * np.eye(WIDTH)

    def weights(share: float) -> np.ndarray:
        matrix = share * prior * good + (1 - share) * web + ridge
        return np.linalg.solve(matrix, share * prior * good[-1] + (1 - share) * (2 * prior * good[-1] - web[-1]))

    def negative_risk(w: np.ndarray) -> float:
        of = lambda m: (1 + 2 * w @ m[-1] + w @ m @ w) / 4
        return of(web) - prior * of(good)

    if negative_risk(weights(0)) >= 0:
        return weights(0)
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if negative_risk(weights(middle)) < 0 else (low, middle)
    return weights(high)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, cutoff: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, from its text alone.

    Trusted positives are the documents that ``labels`` marks 1 and never 0,
    outside the held-out fold; all documents serve as unlabelled text. The class
    prior is the share of 1 among those labels. Empty and NULL texts are scored
    like any other; a missing id has no label. Repeated documents count and are
    scored each. Without positives every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((levels(text.as_py()) for text in batch["text"]), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "levels"])

    texts = saved(docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text")).mapInArrow(run, "doc_id long, levels binary"), "quality-levels")
    learnt = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & (id_fold(F.col("doc_id"), folds) != held_out))
    marked = learnt.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    prior = marked.agg(F.avg("quality")).first()[0] or 0.0
    good = moments(texts.join(marked.where("quality = 1"), "doc_id", "left_semi"))
    model = least_risk(good, moments(texts), prior) if good[-1, -1] else np.zeros(WIDTH)
    # A decision value of v stands for a probability of (1 + v) / 2, so the cutoff lies at 2 * cutoff - 1.
    shift = np.log(cutoff / (1 - cutoff)) - STEEPNESS * (2 * cutoff - 1) if good[-1, -1] else 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = 1 / (1 + np.exp(-STEEPNESS * (inputs(batch["levels"]) @ model) - shift))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(value)], ["doc_id", "score"])

    scored = texts.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", (id_fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score", (F.col("score") >= cutoff).cast("int").alias("predicted"))
