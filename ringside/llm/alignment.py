"""Which tokens of two tokenizers stand for the same bytes of a text.

Both token sequences of a text are rows of sparse matrices with a column per
byte. Their product tells how many bytes each two tokens share. Where two
tokens that share bytes also end together, a group of tokens is complete; a
second product, over the groups, links the tokens that complete one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.sentence_pieces import SentencePieces, sentence_pieces
from ringside.llm.tokens import BLOCK_CHARS, TextEncoder, encoder, joined, spread, text_blocks
from ringside.llm.words import whole_text

# Bytes of text whose matrices are multiplied at once.
WINDOW_BYTES = 1 << 16
# Characters of the texts that are aligned at once, after larger blocks were encoded.
ALIGNED_CHARS = 1 << 20
# Words that each of the two encoders remembers, fewer than one encoder alone may.
REMEMBERED_WORDS = 200_000
ALIGNED = "doc_id long, n_a long, n_b long, n_overlaps long, n_groups long, groups string, links binary"


@dataclass
class Incidence:
    """A matrix of zeros and ones in compressed rows: row ``i`` has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_ranges(cls, lengths: np.ndarray) -> Incidence:
        """Rows that each take the next ``lengths[i]`` columns."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]))

    def transposed(self, width: int) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=width)
        return Incidence(np.concatenate([[0], np.cumsum(counts)]), rows[np.argsort(self.columns, kind="stable")])

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries of the product that are not zero, by row and column: rows, columns and values.

        Each one in a row brings in a whole row of ``other``, and equal columns of a row are added up.
        """
        lengths = np.diff(other.starts)[self.columns]
        columns = other.columns[spread(other.starts[self.columns], lengths)]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), lengths)
        width = int(columns.max(initial=0)) + 1
        keys = np.sort(rows * width + columns, kind="stable")
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        return *np.divmod(keys[firsts], width), np.diff(firsts, append=len(keys))


def windows(ends_a: np.ndarray, ends_b: np.ndarray, size: int = WINDOW_BYTES) -> Iterator[tuple[slice, slice]]:
    """Stretches of both token sequences, cut only where a token of each ends; just a long group exceeds ``size``."""
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    start_a = start_b = begin = 0
    while begin < (common[-1] if len(common) else 0):
        after = np.searchsorted(common, begin + size, side="right")
        end = common[max(after - 1, np.searchsorted(common, begin, side="right"))]
        stop_a, stop_b = np.searchsorted(ends_a, end, side="right"), np.searchsorted(ends_b, end, side="right")
        yield slice(start_a, stop_a), slice(start_b, stop_b)
        start_a, start_b, begin = stop_a, stop_b, end


def aligned(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align two token sequences of the same bytes by their tokens' lengths.

    Returns the links, as tokens of both sequences whose bytes end together, and
    for each token of the first how many of the second it shares bytes with.
    """
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    links_a, links_b, overlaps = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.zeros(len(lengths_a), np.int64)
    for own_a, own_b in windows(ends_a, ends_b):
        bytes_a, bytes_b = Incidence.of_ranges(lengths_a[own_a]), Incidence.of_ranges(lengths_b[own_b])
        row, column, _ = bytes_a.times(bytes_b.transposed(len(bytes_b.columns)))
        overlaps[own_a] = np.bincount(row, minlength=len(lengths_a[own_a]))
        together = ends_a[own_a][row] == ends_b[own_b][column]
        # Tokens belong to the group that they complete. With all tokens of a group the
        # product would hold each pair of them, the square of a long group.
        last_a, last_b = row[together], column[together]
        groups_a, groups_b = (
            Incidence(np.searchsorted(last, np.arange(n + 1)), np.arange(len(last)))
            for last, n in ((last_a, len(lengths_a[own_a])), (last_b, len(lengths_b[own_b])))
        )
        row, column, _ = groups_a.times(groups_b.transposed(len(last_b)))
        links_a.append(row + own_a.start)
        links_b.append(column + own_b.start)
    return np.concatenate(links_a), np.concatenate(links_b), overlaps


class TokenPairs:
    """Numbers for the pairs of tokens that can end together.

    The shorter of two such tokens is the end of the longer one, so the longer one
    and the shorter one's length name the pair. There are thus no more pairs than
    the two vocabularies have bytes, whatever the corpus.
    """

    def __init__(self, coder: TextEncoder, pieces: SentencePieces):
        self.coder, self.pieces = coder, pieces
        table = {char: i for i, char in enumerate(_byte_spelling())}
        vocabulary = coder.tokenizer.get_vocab()
        spelled: list[bytes] = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = bytes(table[char] for char in token)
        self.spelled_a, self.spelled_b = pa.array(spelled, pa.binary()), pieces.spelled
        self.lengths_a, self.lengths_b = (pc.binary_length(x).to_numpy().astype(np.int64) for x in (self.spelled_a, self.spelled_b))
        self.is_byte = np.zeros(len(self.lengths_b), bool)
        self.is_byte[pieces.byte_ids] = True
        sizes = np.concatenate([self.lengths_a + 1, self.lengths_b])
        self.first_a, self.first_b = np.split(np.cumsum(sizes) - sizes, [len(self.lengths_a)])
        self.size = int(sizes.sum())
        self.ids_b = {bytes(x): i for i, x in enumerate(self.spelled_b.to_pylist()) if not self.is_byte[i]}
        self.byte_ids = pieces.byte_ids
        self.names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.lengths_a), len(self.lengths_b)))])

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A 32-bit number for each pair of ids; a byte and a letter of the same spelling differ."""
        length_a, length_b = self.lengths_a[a], self.lengths_b[b]
        ends_a = self.first_a[a] + np.where(self.is_byte[b], 0, length_b)
        return np.where(length_b <= length_a, ends_a, self.first_b[b] + length_a).astype("<i4")

    def seconds(self, numbers: np.ndarray) -> np.ndarray:
        """The B id of each pair."""
        result = np.searchsorted(self.first_b, numbers, side="right") - 1
        for i in np.flatnonzero(numbers < self.first_b[0]).tolist():
            a = int(np.searchsorted(self.first_a, numbers[i], side="right")) - 1
            token, length = self.spelled_a[a].as_py(), int(numbers[i] - self.first_a[a])
            result[i] = self.ids_b[token[-length:]] if length else self.byte_ids[token[-1]]
        return result


def _byte_spelling() -> list[str]:
    """The characters by which byte-level tokenizers spell the bytes 0 to 255: printable ones as they are, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


_PAIRS: dict[tuple[int, int], TokenPairs] = {}


def _pairs(spec: str, model: bytes) -> TokenPairs:
    key = hash(spec), hash(model)
    if key not in _PAIRS:
        _PAIRS[key] = TokenPairs(encoder(spec, REMEMBERED_WORDS), sentence_pieces(model, REMEMBERED_WORDS))
    return _PAIRS[key]


def _spelled_groups(pairs: TokenPairs, a: np.ndarray, b: np.ndarray, links_a: np.ndarray, links_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    size = len(pairs.names) // 3
    # A group's tokens of the first kind stand before its tokens of the second.
    group_a, group_b = np.searchsorted(links_a, np.arange(len(a))), np.searchsorted(links_b, np.arange(len(b)))
    before_b = np.concatenate([[0], links_b + 1])
    names = np.empty(len(a) + len(b), np.int64)
    a, b = a.astype(np.int64), b.astype(np.int64)
    a[links_a] += size
    b[links_b] += 2 * size
    names[np.arange(len(a)) + before_b[group_a]] = a
    names[np.arange(len(b)) + links_a[group_b] + 1] = b
    return pc.utf8_rtrim(joined(pairs.names, names, ends_a + ends_b), ";")


def _own(ids: np.ndarray, ends: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts ``start`` to ``stop``, and where each text's end among them."""
    before = ends[start - 1] if start else 0
    return ids[before : ends[stop - 1]], ends[start:stop] - before


def _aligned_texts(pairs: TokenPairs, texts: pa.Array, tokens_a: tuple[np.ndarray, np.ndarray], tokens_b: tuple[np.ndarray, np.ndarray]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` but ``doc_id``, for texts that begin with the space before them."""
    good = pc.greater(pc.binary_length(texts), 1)
    for spelled, (ids, ends) in ((pairs.spelled_a, tokens_a), (pairs.spelled_b, tokens_b)):
        good = pc.and_(good, pc.equal(joined(spelled, ids, ends), texts.cast(pa.binary())))
    good = good.to_numpy(zero_copy_only=False)
    counts_a, counts_b = (np.diff(ends, prepend=0) for _, ends in (tokens_a, tokens_b))
    a, b = tokens_a[0][np.repeat(good, counts_a)], tokens_b[0][np.repeat(good, counts_b)]
    ends_a, ends_b = np.cumsum(counts_a * good), np.cumsum(counts_b * good)
    links_a, links_b, overlaps = aligned(pairs.lengths_a[a], pairs.lengths_b[b])
    groups = np.searchsorted(links_a, ends_a)
    overlaps = np.concatenate([[0], np.cumsum(overlaps)])[ends_a]
    offsets = np.concatenate([[0], 4 * groups]).astype(np.int32)
    links = pa.Array.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(pairs.numbers(a[links_a], b[links_b]).tobytes())])
    totals = [pa.array(np.diff(x, prepend=0)) for x in (ends_a, ends_b, overlaps, groups)]
    return [*totals, _spelled_groups(pairs, a, b, links_a, links_b, ends_a, ends_b), links]


def aligned_documents(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """The tokens of each document by a byte-level tokenizer (A) and a sentencepiece model (B), aligned by their bytes.

    ``spec`` is the JSON of A's file and ``model`` the bytes of B's. A gets a space
    before the text, as B puts one there itself. ``groups`` are the shortest runs
    of tokens with the same bytes, as ids: ``a1,a2|b1;a3|b2,b3``; ``links`` are the
    pairs of tokens that end together, numbered by ``TokenPairs``; ``n_overlaps``
    counts the pairs that share a byte. A missing or empty text has no tokens,
    nor has one whose tokens do not spell it: B takes its own sign for a space
    to be one. Repeated rows stay rows of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast((spec, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(*shared.value)
        for batch in batches:
            sizes = pc.utf8_length(batch["text"]).to_pylist()
            for first, last in text_blocks(sizes, BLOCK_CHARS):
                texts = pc.binary_join_element_wise(" ", batch["text"].slice(first, last - first), "")
                a, b = pairs.coder.ids(texts), pairs.pieces.encode(batch["text"].slice(first, last - first))
                for start, stop in text_blocks(sizes[first:last], ALIGNED_CHARS):
                    columns = _aligned_texts(pairs, texts.slice(start, stop - start), _own(*a, start, stop), _own(*b, start, stop))
                    ids = batch["doc_id"].slice(first + start, stop - start)
                    yield pa.RecordBatch.from_arrays([ids, *columns], [x.split()[0] for x in ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text")).mapInArrow(run, ALIGNED)


def with_link_counts(documents: DataFrame, spec: str, model: bytes) -> DataFrame:
    """``documents`` with ``n_links, n_best, count_sum`` in place of ``links``.

    A link counts as often as the whole table links its two ids; ``count_sum``
    adds this up, and ``n_best`` counts the links whose pair is the most frequent
    one of its B id. ``documents`` is read twice, so save it first. The counts of
    all pairs are broadcast: two numbers for each byte of the two vocabularies.
    """
    pairs, session = _pairs(spec, model), documents.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(pairs_size, np.int64)
        for batch in batches:
            counts += np.bincount(_numbers(batch["links"])[0], minlength=pairs_size)
        pair = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[pair])], ["pair", "n"])

    pairs_size = pairs.size
    found = documents.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair, n = found["pair"].to_numpy(), found["n"].to_numpy()
    second, most = pairs.seconds(pair), np.zeros(len(pairs.lengths_b), np.int64)
    np.maximum.at(most, second, n)
    counts, best = np.zeros(pairs_size, np.int64), np.zeros(pairs_size, bool)
    counts[pair], best[pair] = n, n == most[second]
    shared = session.sparkContext.broadcast((counts, best))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links, ends = _numbers(batch["links"])
            sums = [np.concatenate([[0], np.cumsum(x[links], dtype=np.int64)])[ends] for x in (best, counts)]
            columns = [pa.array(np.diff(x)) for x in (ends, *sums)]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *columns], [*kept, *added])

    kept, added = [name for name in documents.columns if name != "links"], ["n_links", "n_best", "count_sum"]
    schema = documents.drop("links").schema
    for name in added:
        schema = schema.add(name, "long")
    return documents.select(*kept, "links").mapInArrow(add, schema)


def _numbers(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a column of links, and where each row's begin, with the end last."""
    offsets = np.frombuffer(links.buffers()[1], np.int32)[links.offset : links.offset + len(links) + 1].astype(np.int64) // 4
    data = links.buffers()[2]
    return np.frombuffer(data or b"", "<i4")[offsets[0] : offsets[-1]], offsets - offsets[0]
