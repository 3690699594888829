"""SentencePiece token ids of whole texts, and the texts that they decode to.

The model's vocabulary is of the merge type: a text starts as single characters,
and of all neighbours whose union is in the vocabulary the pair with the best
score is merged first. An agenda holds these pairs in the order of their scores;
short words are merged together, each step taking the first pair of every agenda.
No piece runs from a word on into the space after it, so words are encoded once
each and remembered. The sentencepiece library encodes each new word too; if it
finds other ids, the job fails.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.tokens import BLOCK_CHARS, REMEMBERED_PIECES, PieceCodes, joined, spread, text_blocks
from ringside.llm.words import whole_text

SPACE = "▁"
# Longer words are merged one by one.
BATCHED_CHARS = 40
NEVER = (1 << 31) - 1
ENCODED = "doc_id long, n_tokens long, ids string, decoded string"
_MODELS: dict[int, "SentencePieces"] = {}
_RUNS = re.compile(r"\w+|\W+")


class SentencePieces:
    """Encoder for ``model``, the bytes of a merge-type sentencepiece model with byte fallback."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED_PIECES):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        every = range(self.library.get_piece_size())
        is_special = lambda i: self.library.is_control(i) or self.library.is_unknown(i)
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.ids = {self.library.id_to_piece(i): i for i in every if not self.library.is_byte(i) and not is_special(i)}
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        spelled = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()} | {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.spelled = pa.array([spelled.get(i, b"") for i in every], pa.binary())
        # Characters that stand side by side in some piece; elsewhere a word can be cut.
        self.neighbours = {piece[i : i + 2] for piece in self.costs for i in range(len(piece) - 1)}
        self.words, self.remembered = PieceCodes(self._checked, remembered), remembered
        # Pairs of symbols as numbers: pieces by their ids, then characters that only occur within pieces.
        characters = {char for piece in self.costs for char in piece}.difference(self.ids)
        numbers = self.ids | dict(zip(sorted(characters), range(len(every), len(every) + len(characters)), strict=True))
        self.count = len(every) + len(characters) + 1
        self.number_of = np.full(sys.maxunicode + 1, self.count - 1, np.int32)
        for char in filter(lambda symbol: len(symbol) == 1, numbers):
            self.number_of[ord(char)] = numbers[char]
        pairs = [(numbers[piece[:i]] * self.count + numbers[piece[i:]], cost, self.ids[piece]) for piece, cost in self.costs.items() for i in range(1, len(piece)) if piece[:i] in numbers and piece[i:] in numbers]
        keys, costs, unions = map(np.array, zip(*sorted(pairs), strict=True))
        self.pair_keys, self.pair_unions = keys, np.append(unions, 0).astype(np.int32)
        self.pair_ranks = np.append(np.unique(costs, return_inverse=True)[1], NEVER).astype(np.int32)
        plain = [i for i in self.ids.values() if i not in self.byte_ids]
        if self.library.decode(plain) != self.decode(np.array(plain), np.array([len(plain)]))[0].as_py():
            raise ValueError("the sentencepiece library spells the model's pieces otherwise")
        self.parts: dict[str, bytes] = {}

    def merged(self, text: str) -> list[int]:
        """Ids of ``text``, in which spaces are spelled as the model spells them."""
        symbols: list[str] = list(text)
        end, costs = len(symbols), self.costs
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(costs[pair], i, pair) for i in range(end - 1) if (pair := text[i : i + 2]) in costs]
        heapify(agenda)
        while agenda:
            _, left, union = heappop(agenda)
            right = following[left]
            # A pair is out of date once one of its two has been merged with another symbol.
            if right == end or symbols[left] + symbols[right] != union:
                continue
            symbols[left], symbols[right] = union, ""
            after, before = following[right], previous[left]
            following[left] = after
            if after < end:
                previous[after] = left
                if (pair := union + symbols[after]) in costs:
                    heappush(agenda, (costs[pair], left, pair))
            if before >= 0 and (pair := symbols[before] + union) in costs:
                heappush(agenda, (costs[pair], before, pair))
        result: list[int] = []
        for symbol in filter(None, symbols):
            found = self.ids.get(symbol)
            result += [self.byte_ids[byte] for byte in symbol.encode()] if found is None else [found]
        return result

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair of symbols stands among those that can merge; the last place is for all others."""
        keys = left.astype(np.int64) * self.count + right
        places = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[np.minimum(places, len(self.pair_keys) - 1)] == keys, places, len(self.pair_keys))

    def merged_words(self, words: list[str]) -> list[bytes]:
        """What ``merged`` gives for many words of one length, all at once.

        A row per word holds the ranks of its pairs, and each step merges the
        best pair of every row, the first of equals.
        """
        symbols = self.number_of[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")].reshape(len(words), -1)
        size = symbols.shape[1]
        # A last column that merges with nothing stands behind each word.
        symbols = np.concatenate([symbols, np.full((len(words), 1), self.count - 1, np.int32)], axis=1)
        following, previous = np.tile(np.arange(1, size + 2), (len(words), 1)), np.tile(np.arange(-1, size), (len(words), 1))
        places = self._pairs(symbols[:, :-1], symbols[:, 1:])
        ranks, alive, rows = self.pair_ranks[places], np.ones(symbols.shape, bool), np.arange(len(words))
        alive[:, -1] = False
        while len(rows):
            left = ranks[rows].argmin(axis=1)
            going = ranks[rows, left] != NEVER
            rows, left = rows[going], left[going]
            right = following[rows, left]
            after, before = following[rows, right], previous[rows, left]
            symbols[rows, left] = self.pair_unions[places[rows, left]]
            following[rows, left], previous[rows, after] = after, left
            alive[rows, right] = False
            ranks[rows, right] = NEVER
            places[rows, left] = self._pairs(symbols[rows, left], symbols[rows, after])
            ranks[rows, left] = self.pair_ranks[places[rows, left]]
            row, at = rows[before >= 0], before[before >= 0]
            places[row, at] = self._pairs(symbols[row, at], symbols[row, left[before >= 0]])
            ranks[row, at] = self.pair_ranks[places[row, at]]
        ids, ends = symbols[alive].astype("<u4").tobytes(), np.cumsum(alive.sum(axis=1) * 4).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def _split(self, word: str) -> list[str]:
        """Parts of a word after a space that no piece connects."""
        parts = [SPACE]
        for run in _RUNS.findall(word.replace(" ", SPACE)):
            if parts == [SPACE] or parts[-1][-1] + run[0] in self.neighbours:
                parts[-1] += run
            else:
                parts.append(run)
        return parts

    def _merge(self, parts: set[str]) -> None:
        """Remember the ids of new parts: short ones in batches, those with characters of no piece or of great length one by one."""
        by_length = defaultdict(list)
        for part in parts:
            by_length[len(part)].append(part)
        for length, own in by_length.items():
            if length <= BATCHED_CHARS:
                known = (self.number_of[np.frombuffer("".join(own).encode("utf-32-le"), "<u4")] < len(self.spelled)).reshape(-1, length).all(axis=1).tolist()
                batch = [part for part, good in zip(own, known, strict=True) if good]
                own = [part for part, good in zip(own, known, strict=True) if not good]
                if batch:
                    self.parts.update(zip(batch, self.merged_words(batch), strict=True))
            self.parts.update((part, array("I", self.merged(part)).tobytes()) for part in own)

    def _checked(self, words: list[str]) -> list[bytes]:
        """Ids of words, compared with those that the library gives to the same words in a row."""
        if len(self.parts) > self.remembered:
            self.parts = {}
        found = {}
        for start in range(0, len(words), 50_000):
            split = [self._split(word) for word in words[start : start + 50_000]]
            self._merge({part for own in split for part in own}.difference(self.parts))
            found.update(zip(words[start:], (b"".join(map(self.parts.__getitem__, own)) for own in split), strict=False))
        # Spaces at the end of a text would join those of a next word.
        ended = [word for word in words if word.strip(" ")]
        for own in [*(ended[i : i + 1000] for i in range(0, len(ended), 1000)), *([word] for word in words if word and not word.strip(" "))]:
            text, ids = " ".join(own), np.frombuffer(b"".join(map(found.__getitem__, own)), "<u4").tolist()
            if self.library.encode(text) != ids:
                raise ValueError(f"the sentencepiece library reads one of these words otherwise: {text[:1000]!r}")
        return list(found.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's end.

        The model puts a space before a text; an empty text has no ids.
        """
        texts = pc.replace_substring(texts, SPACE, " ")
        # A word keeps the spaces before it but one.
        several = pc.or_(pc.starts_with(texts, " "), pc.match_substring(texts, "  "))
        split = pc.split_pattern(texts, " ")
        if pc.any(several).as_py():
            own = pa.array([[word[1:] for word in re.findall(" +[^ ]*", " " + text)] for text in texts.filter(several).to_pylist()], pa.list_(pa.string()))
            order = np.argsort(several.to_numpy(zero_copy_only=False), kind="stable")
            split = pa.concat_arrays([split.filter(pc.invert(several)), own]).take(pa.array(np.argsort(order)))
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        places = self.words.places(split.flatten())
        # An empty text is split into one empty word, which would be the space before it.
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        lengths = np.where(np.repeat(empty, counts), 0, self.words.lengths[places])
        return self.words.codes[spread(self.words.starts[places], lengths)], np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts whose ids end at ``ends``, without the space that the model put before each."""
        return pc.replace_substring_regex(joined(self.spelled, ids, ends).view(pa.string()), r"\A ", "")


def sentence_pieces(model: bytes, remembered: int = REMEMBERED_PIECES) -> SentencePieces:
    """The worker's encoder for ``model``, kept from task to task with the words it knows."""
    key = hash((model, remembered))
    if key not in _MODELS:
        _MODELS[key] = SentencePieces(model, remembered)
    return _MODELS[key]


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of each document, and the text that they decode to: ``doc_id, n_tokens, ids, decoded``.

    ``ids`` are decimal numbers joined by commas. A NULL text counts as an empty
    one, which has no ids. Repeated rows stay rows of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = sentence_pieces(shared.value)
        for batch in batches:
            for first, last in text_blocks(pc.utf8_length(batch["text"]).to_pylist(), BLOCK_CHARS):
                ids, ends = coder.encode(batch["text"].slice(first, last - first))
                spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids).cast(pa.string())), ",")
                columns = [batch["doc_id"].slice(first, last - first), pa.array(np.diff(ends, prepend=0)), spelled, coder.decode(ids, ends)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text")).mapInArrow(run, ENCODED)
