"""A hidden Markov language model of a corpus, trained and applied on Spark.

States emit symbols: the end of a text, each common word, or the ending of a
rarer word. A rarer word then has its share of its ending's count over the whole
corpus. So the model that tasks hold has a fixed size, while the word counts,
which grow with the corpus, stay a distributed table that the texts' rarer words
are joined with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ringside.llm.storage import saved
from ringside.llm.tokens import text_blocks
from ringside.llm.words import folded_words, id_fold, whole_text

STATES = 8
COMMON_WORDS = 1 << 15
# A common word makes up at least this share of all tokens, so a million words at most are compared.
COMMON_SHARE = 1 / (1 << 20)
ENDINGS = 1 << 10
SYMBOLS = 1 + COMMON_WORDS + ENDINGS
END = 0
# Passes of Baum-Welch, each over all training texts; later ones hardly change the model.
PASSES = 5
# How likely a state stays at the next token when training starts: states then settle on stretches of text.
STAY = 0.995
# Training reads long texts in stretches; scoring never cuts one.
STRETCH = 512
BLOCK_TOKENS = 1 << 20
# Weight, in tokens, of the corpus-wide distribution in each state's.
PRIOR_TOKENS = 50.0


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # a row for each symbol


def ending(word: bytes) -> int:
    return int.from_bytes(word[-2:], "little") % ENDINGS


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes stand for words: among a billion words, two are expected to share one in 1 of 37 corpora."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, ending, n``: how often each distinct word occurs in all of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_blocks(pc.utf8_length(batch["text"]).to_pylist()):
                words = [w for text in batch["text"].slice(first, last - first) for w in folded_words(text.as_py())]
                found, at, n = np.unique(word_hashes(words), return_index=True, return_counts=True)
                endings = np.fromiter((ending(words[i]) for i in at.tolist()), np.int32, len(at))
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(endings), pa.array(n)], ["word", "ending", "n"])

    return texts.mapInArrow(run, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many of them have a token at each step."""
    order = np.argsort(-lengths, kind="stable")
    rising = np.sort(lengths)
    return order, len(lengths) - np.searchsorted(rising, np.arange(lengths.max(initial=0)), side="right")


def log10_likelihoods(symbols: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """Exact log10 probability of each sequence, by the forward recursion, scaled at every step."""
    order, active = layout(lengths)
    at = (np.cumsum(lengths) - lengths)[order]
    total, belief = np.zeros(len(lengths)), np.tile(model.start, (len(lengths), 1))
    for step, n in enumerate(active.tolist()):
        prior = belief[:n] @ model.move if step else belief[:n]
        belief = prior * model.emit[symbols[at[:n] + step]]
        scale = belief.sum(axis=1)
        belief /= scale[:, None]
        total[:n] += np.log10(scale)
    result = np.empty(len(lengths))
    result[order] = total
    return result


def expected_counts(symbols: np.ndarray, lengths: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of first states, moves between states, and emitted symbols."""
    order, active = layout(lengths)
    at = (np.cumsum(lengths) - lengths)[order]
    sizes = active.tolist()
    first = np.concatenate([[0], np.cumsum(active)]).tolist()
    seen = np.concatenate([symbols[at[:n] + step] for step, n in enumerate(sizes)])
    ahead, scales = np.empty((len(seen), STATES)), np.empty(len(seen))
    for step, n in enumerate(sizes):
        prior = ahead[first[step - 1] : first[step - 1] + n] @ model.move if step else model.start
        here = prior * model.emit[seen[first[step] : first[step + 1]]]
        scales[first[step] : first[step + 1]] = scale = here.sum(axis=1)
        ahead[first[step] : first[step + 1]] = here / scale[:, None]
    moves, behind = np.zeros((STATES, STATES)), np.ones((0, STATES))
    for step in range(len(sizes) - 1, -1, -1):
        own = slice(first[step], first[step + 1])
        now = np.ones((sizes[step], STATES))
        if len(behind):
            now[: len(behind)] = behind @ model.move.T
            moves += ahead[own][: len(behind)].T @ behind * model.move
        behind = now * model.emit[seen[own]] / scales[own, None]
        ahead[own] *= now
    emitted = np.stack([np.bincount(seen, ahead[:, k], SYMBOLS) for k in range(STATES)], axis=1)
    return ahead[: sizes[0]].sum(axis=0), moves, emitted


def stretches(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the stretches that training cuts sequences of ``lengths`` into."""
    parts = -(-lengths // STRETCH)
    cut = np.full(parts.sum(), STRETCH)
    cut[np.cumsum(parts) - 1] = lengths - (parts - 1) * STRETCH
    return cut


def refit(start: np.ndarray, moves: np.ndarray, emitted: np.ndarray, usual: np.ndarray, once_more: np.ndarray) -> Model:
    """The model that Baum-Welch counts give.

    Every word counts once more than it occurs, spread over the states by their
    size (``once_more``, per token), and ``usual`` is the whole corpus's distribution.
    """
    share = lambda x: (x + 1) / (x + 1).sum(axis=-1, keepdims=True)
    emit = emitted + emitted.sum(axis=0) * once_more[:, None] + PRIOR_TOKENS * usual[:, None]
    return Model(share(start), share(moves), emit / emit.sum(axis=0))


def first_model(usual: np.ndarray) -> Model:
    """Where training starts: states slightly apart (always in the same way) around the whole corpus's distribution."""
    apart = np.random.default_rng(0).gamma(1.5, 1 / 1.5, (SYMBOLS, STATES)) * usual[:, None]
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), (1 - STAY) / (STATES - 1)), apart / apart.sum(axis=0))
    np.fill_diagonal(model.move, STAY)
    return model


def encoded(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Each document as symbols, with the hashes of its rarer words beside them.

    ``common`` has the hashes of the common words; a word's place in it is its symbol.
    """
    by_hash = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_hash], by_hash))
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("fold", pa.int32()), ("symbols", pa.binary()), ("rare", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, places), row = shared.value, TaskContext.get().partitionId() << 33

        def symbols_of(text: str) -> tuple[bytes, np.ndarray]:
            words = folded_words(text)
            hashes = word_hashes(words)
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                rare = known[at] != hashes
                symbols = places[at] + 1
            else:
                rare, symbols = np.ones(len(words), bool), np.zeros(len(words), np.int64)
            symbols[rare] = [1 + COMMON_WORDS + ending(words[i]) for i in np.flatnonzero(rare).tolist()]
            return np.append(symbols, END).astype("<u2").tobytes(), hashes[rare]

        for batch in batches:
            for first, last in text_blocks(pc.utf8_length(batch["text"]).to_pylist()):
                part = batch.slice(first, last - first)
                symbols, rare = zip(*(symbols_of(text.as_py()) for text in part["text"]), strict=True)
                ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))
                rows = pa.array(np.arange(row, row + len(part)))
                yield pa.RecordBatch.from_arrays([rows, part["doc_id"], part["fold"], pa.array(symbols, pa.binary()), lists], schema=schema)
                row += len(part)

    return docs.mapInArrow(run, "row long, doc_id long, fold int, symbols binary, rare array<long>")


def symbol_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of some ``size`` tokens together, with all their symbols and each row's length."""
    for batch in batches:
        lengths = pc.binary_length(batch["symbols"]).to_numpy(zero_copy_only=False) // 2
        for first, last in text_blocks(lengths.tolist(), size):
            part = batch.slice(first, last - first)
            yield part, np.frombuffer(b"".join(part["symbols"].to_pylist()), "<u2"), lengths[first:last].astype(np.int64)


def counts_over(texts: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts over all of ``texts``: each task sums its own, Spark adds the tasks' sums by symbol."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    states = [f"s{k}" for k in range(STATES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + STATES + SYMBOLS, STATES))
        for _, symbols, lengths in symbol_blocks(batches, BLOCK_TOKENS):
            total += np.concatenate([np.atleast_2d(x) for x in expected_counts(symbols, stretches(lengths), shared.value)])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *map(pa.array, total[rows].astype(np.float32).T)], ["slot", *states])

    parts = texts.select("symbols").mapInArrow(run, "slot int, " + ", ".join(f"{s} float" for s in states))
    total = np.zeros((1 + STATES + SYMBOLS, STATES))
    for slot, *sums in parts.groupBy("slot").agg(*[F.sum(s) for s in states]).collect():  # a row per symbol at most
        total[slot] = sums
    return total[0], total[1 : 1 + STATES], total[1 + STATES :]


def scores(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """The log10 probability of every whole text, by a model that learns from the other folds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. ``base_score`` is that of single words, each counted once more than
    it occurs. A text's end is a token; a NULL text has only that. Documents
    without an id are used for training. Repeated rows count and are scored each.
    An unseen word has the probability of a word with no occurrences, in either
    score.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text")).withColumn("fold", id_fold(F.col("doc_id"), folds))
    training = F.col("fold") != held_out
    counts = saved(word_counts(slim.where(training).select("text")), "word-counts")
    least = COMMON_SHARE * (counts.agg(F.sum("n")).first()[0] or 0)
    common = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    texts = saved(encoded(slim, np.array([x["word"] for x in common], np.int64)), "symbols")
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()  # 1024 rows at most
    ends = texts.where(training).count()

    # Occurrences of each symbol; how many words share it.
    n, kinds = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    n[END], kinds[END] = ends, ends > 0
    n[1 : 1 + len(common)], kinds[1 : 1 + len(common)] = [x["n"] for x in common], 1
    for x in endings:
        n[1 + COMMON_WORDS + x["ending"]], kinds[1 + COMMON_WORDS + x["ending"]] = x["n"], x["words"]
    for x in common:
        n[1 + COMMON_WORDS + x["ending"]] -= x["n"]
        kinds[1 + COMMON_WORDS + x["ending"]] -= 1
    tokens, distinct = n.sum(), kinds.sum()

    rare = np.arange(SYMBOLS) > COMMON_WORDS
    more = np.where(rare, kinds + 1, kinds)  # each ending also stands for a word not seen yet
    usual, once_more = (n + more) / (n + more).sum(), more / max(tokens, 1)
    model = first_model(usual)
    for _ in range(PASSES):
        model = refit(*counts_over(texts.where(training), model), usual, once_more)

    within = np.where(rare, -np.log10(n + kinds + 1), 0)
    alone = np.where(rare, 0, np.log10(n + 1)) - np.log10(tokens + distinct + 1)
    shared = spark.sparkContext.broadcast((model, within, alone, ~rare & (n > 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, within, alone, known = shared.value
        for part, symbols, lengths in symbol_blocks(batches, 8 * BLOCK_TOKENS):
            first = np.cumsum(lengths) - lengths
            likely = log10_likelihoods(symbols, lengths, model) + np.add.reduceat(within[symbols], first)
            sums = [lengths, np.add.reduceat(known[symbols], first, dtype=np.int64), np.add.reduceat(alone[symbols], first), likely]
            yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["fold"], *map(pa.array, sums)], ["row", "doc_id", "fold", "n_tokens", "known", "base", "likely"])

    scored = texts.select("row", "doc_id", "fold", "symbols").mapInArrow(run, "row long, doc_id long, fold int, n_tokens long, known long, base double, likely double")
    of_rare = (
        texts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
        .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    logs, seen = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    return scored.join(of_rare, "row", "left").select(
        "doc_id", (F.col("fold") == held_out).alias("held_out"), "n_tokens", (F.col("known") + seen).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), (F.col("base") + logs).alias("base_score"), (F.col("likely") + logs).alias("score"),
    )
