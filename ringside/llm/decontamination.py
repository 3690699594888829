"""Finding benchmark passages in training documents, also where a few words were replaced."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.tokens import text_blocks
from ringside.llm.words import folded_words, whole_text

# Word positions that a seed looks at in items of 13 words or more. In any 13 words of
# which two were replaced, one of these masks fits somewhere beside the replaced words.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8))
SPAN = 1 + max(mask[-1] for mask in MASKS)
# A passage counts if 13 words in a row, or a whole shorter item, agree in at least four fifths.
PASSAGE_WORDS = 13
SIMILARITY = 0.8
# Benchmark text that is searched for at once; a larger benchmark takes more passes.
BLOCK_CHARS = 16 << 20
# Pairs of a word in a text and one in an item that are compared at once.
BLOCK_PAIRS = 2 << 20


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Word positions in an item of ``length`` words, fewer than 13, that seeds look at.

    The item is cut into two parts more than words may be replaced, and each mask
    is two of the parts. So one mask holds no replaced word, wherever they are.
    """
    parts = length - math.ceil(SIMILARITY * length) + 2
    return [tuple(i for i in range(length) if i * parts // length in kept) for kept in combinations(range(parts), 2)]


@dataclass
class Seeds:
    """A block of benchmark texts: their words as numbers from 1, and sorted hashes of masked words.

    Long items have a hash of every mask at every place. Short ones have one of
    each of their own masks; ``short`` holds these by the mask's shape, each with
    its item and the mask's first position in it.
    """

    numbers: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    short: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list[list[int | None]]

    @classmethod
    def of(cls, texts: list[tuple[str, list[int | None]]]) -> Seeds:
        split = [folded_words(text) for text, _ in texts]
        numbers = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words), 1)}
        gap = [0] * SPAN
        words = np.array([n for own in split for n in [*map(numbers.get, own), *gap]], np.int64)
        lengths = np.array([len(own) for own in split], np.int64)
        starts = np.cumsum([0, *(lengths + SPAN)])
        long = np.where(np.repeat(lengths, lengths + SPAN) >= PASSAGE_WORDS, words, 0)
        hashes, places = zip(*(_hashes(long, mask) for mask in MASKS), strict=True)
        order = [np.argsort(h, kind="stable") for h in hashes]
        found = defaultdict(list)
        for length in range(1, PASSAGE_WORDS):
            own = np.flatnonzero(lengths == length)
            for mask in short_masks(length) if len(own) else []:
                shape = tuple(i - mask[0] for i in mask)
                found[shape].append((_hash(words, starts[own] + mask[0], shape), own, np.full(len(own), mask[0])))
        short = {}
        for shape, parts in found.items():
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
            by_hash = np.argsort(columns[0], kind="stable")
            short[shape] = tuple(column[by_hash] for column in columns)
        return cls(numbers, words, starts, [h[o] for h, o in zip(hashes, order, strict=True)], [p[o] for p, o in zip(places, order, strict=True)], short, [i for _, i in texts])

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct pairs (place in ``words``, item) where long items may begin to align."""
        found = [np.empty(0, np.int64)]
        for mask, known, places in zip(MASKS, self.hashes, self.places, strict=True):
            hashes, at = _hashes(words, mask)
            for hit, same in _equal(hashes, known):
                item = np.searchsorted(self.starts, places[same], side="right") - 1
                # All hits on one diagonal of one item are one alignment. It may begin before the first word.
                begin = at[hit] - (places[same] - self.starts[item]) + len(self.words)
                found.append(np.unique(begin * len(self.items) + item))
        begin, item = np.divmod(np.unique(np.concatenate(found)), len(self.items))
        return np.stack([begin - len(self.words), item], axis=1)

    def long_passages(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Passages of long items in the texts that begin at ``starts`` in ``words``, one for each alignment."""
        at, item = self.hits(words).T
        # An alignment may begin before its document's first word, but covers a seed inside it.
        low, high = np.maximum(at, 0), np.minimum(at + np.diff(self.starts)[item] - SPAN, len(words))
        row_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        for first, last in _blocks(high - low):
            n = (high - low)[first:last]
            hit = np.repeat(np.arange(first, last), n)
            own = np.arange(n.sum()) + np.repeat(low[first:last] - np.cumsum(n) + n, n)
            inside = own < starts[row_of[own] + 1] - SPAN
            hit, own = hit[inside], own[inside]
            row = row_of[own]
            equal = (words[own] == self.words[own - at[hit] + self.starts[item[hit]]]) & (words[own] > 0)
            total = np.concatenate([[0], np.cumsum(equal)])
            if len(own) < PASSAGE_WORDS:
                continue
            tail = PASSAGE_WORDS - 1
            together = (hit[tail:] == hit[:-tail]) & (row[tail:] == row[:-tail])
            full = np.flatnonzero(together & (total[PASSAGE_WORDS:] - total[:-PASSAGE_WORDS] >= SIMILARITY * PASSAGE_WORDS))
            edge = np.flatnonzero((np.diff(hit[full], prepend=-1) != 0) | (np.diff(row[full], prepend=-1) != 0))
            begin, end = full[edge], full[np.append(edge[1:], len(full))[: len(edge)] - 1] + PASSAGE_WORDS
            yield np.stack([row[begin], item[hit[begin]], own[begin] - starts[row[begin]], end - begin, total[end] - total[begin]])

    def short_passages(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Passages of whole short items in the texts that begin at ``starts`` in ``words``."""
        found = [np.empty(0, np.int64)]
        for shape, (known, items, shifts) in self.short.items():
            hashes, at = _hashes(words, shape)
            for hit, same in _equal(hashes, known):
                place = at[hit] - shifts[same]
                found.append(np.unique((place * len(self.items) + items[same])[place >= 0]))
        place, item = np.divmod(np.unique(np.concatenate(found)), len(self.items))
        row = np.searchsorted(starts, place, side="right") - 1
        length = self.starts[item + 1] - self.starts[item] - SPAN
        inside = place + length <= starts[row + 1] - SPAN
        place, item, row, length = place[inside], item[inside], row[inside], length[inside]
        equal = np.zeros(len(place), np.int64)
        for i in range(PASSAGE_WORDS - 1):
            own = np.flatnonzero(length > i)
            equal[own] += words[place[own] + i] == self.words[self.starts[item[own]] + i]
        good = equal >= SIMILARITY * length
        return np.stack([row, item, place - starts[row], length, equal])[:, good]


def _blocks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of ``sizes`` that add up to ``BLOCK_PAIRS`` each, or to one size more."""
    total = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        last = int(np.searchsorted(total, total[first] - sizes[first] + BLOCK_PAIRS, side="right"))
        last = max(last, first + 1)
        yield first, last
        first = last


def _equal(hashes: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``hashes`` and in the sorted ``known`` of all pairs of equal hashes, block by block."""
    low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
    hits = np.flatnonzero(high > low)
    for first, last in _blocks((high - low)[hits]):
        hit = hits[first:last]
        n = (high - low)[hit]
        yield np.repeat(hit, n), np.repeat(low[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())


def _hash(words: np.ndarray, at: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hashes of ``words`` at the mask's positions from each place in ``at``."""
    result = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for i in mask:
            result = (result ^ words[at + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            result ^= result >> np.uint64(29)
    return result


def _hashes(words: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``words`` at the mask's positions, and where; places with a word of number 0 have none."""
    n = max(0, len(words) - mask[-1])
    at = np.flatnonzero(words[:n])
    for i in mask[1:]:
        at = at[words[at + i] > 0]
    return _hash(words, at, mask), at


def passages(texts: pa.Array, seeds: Seeds) -> Iterator[tuple[int, int, int, int, int]]:
    """``(row, item, first word, words, equal words)`` of each benchmark passage in ``texts``.

    Finds of one item that overlap or touch are one passage; its equal words are
    those of the find with most of them.
    """
    split = [folded_words(text.as_py()) for text in texts]
    starts = np.cumsum([0, *(len(words) + SPAN for words in split)])
    gap = [0] * SPAN
    words = np.array([n for own in split for n in [*(seeds.numbers.get(w, 0) for w in own), *gap]], np.int64)
    found = np.concatenate([seeds.short_passages(words, starts), *seeds.long_passages(words, starts)], axis=1)
    row, item, first, length, equal = found[:, np.lexsort(found[2::-1])]
    if not len(row):
        return
    # Texts and items lie one after the other on a common line, so that one running maximum tells where a passage ends.
    base = (row * len(seeds.items) + item) * (len(words) + 1)
    reach = np.maximum.accumulate(base + first + length)
    apart = np.append(True, (base[1:] != base[:-1]) | (base[1:] + first[1:] > reach[:-1]))
    begin = np.flatnonzero(apart)
    end = np.append(begin[1:], len(row)) - 1
    merged = row[begin], item[begin], first[begin], reach[end] - base[begin] - first[begin], np.maximum.reduceat(equal, begin)
    yield from zip(*(x.tolist() for x in merged), strict=True)


def shared_passages(found: Iterator[tuple[int, int, int, int, int]], items: list[list[int | None]]) -> Iterator[tuple]:
    """``(row, item ids, first word, words, equal words)``: items found in the same words of a text, together."""
    together = defaultdict(list)
    for row, item, *stretch in found:
        together[row, *stretch] += items[item]
    for (row, *stretch), ids in together.items():
        yield row, sorted(ids, key=lambda x: (x is not None, x or 0)), *stretch


def blocks(benchmark: DataFrame) -> Iterator[Seeds]:
    """The benchmark's distinct texts in blocks of bounded size, for all documents to be searched for in turn.

    Only texts without a word are left out. An item of one word is found wherever that word stands.
    """
    texts = benchmark.select(F.col("item_id").cast("long"), whole_text("text").alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    count = int(-(-chars // BLOCK_CHARS))
    for i in range(count):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i).groupBy("text").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
        if kept := [(text, items) for text, items in own.collect() if folded_words(text)]:
            yield Seeds.of(sorted(kept))


def _text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first, last in text_blocks(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()):
        yield batch.slice(first, last - first)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark passage in ``docs``: ``doc_id, item_ids, first_word, n_words, n_equal``.

    ``item_ids`` are all items found in just these words, such as those that share
    an opening. Finds of one item that overlap are one passage, and ``n_equal``
    is the most words that agree in one of them. Documents without a passage
    have no row; missing and empty texts have none. Repeated documents are
    reported each. Letter case is ignored for A-Z. A benchmark of over 16 M
    characters is searched in blocks, each with rows of its own.
    """
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for seeds in blocks(benchmark):
        found = found.union(_leaks(docs, seeds))
    return found


LEAKS = "doc_id long, item_ids array<long>, first_word long, n_words long, n_equal long"


def _leaks(docs: DataFrame, seeds: Seeds) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)
    types = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _text_slices(batch)):
            found = shared_passages(passages(part["text"], shared.value), shared.value.items)
            rows = [(part["doc_id"][row].as_py(), *rest) for row, *rest in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "item_ids", "first_word", "n_words", "n_equal"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, LEAKS)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; all columns stay as they are."""
    for seeds in blocks(benchmark):
        docs = _clean(docs, seeds)
    return docs


def _clean(docs: DataFrame, seeds: Seeds) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _text_slices(batch)):
            clean = np.ones(part.num_rows, bool)
            clean[[row for row, *_ in passages(part["text"], shared.value)]] = False
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
