"""Token ids of whole texts by a public tokenizer, encoded piece by piece.

Both supported kinds of tokenizer split a text into pieces that are encoded
alone, and a piece never runs on past a space. So a text is cut there, each
distinct piece is encoded once, and a text's ids are those of its pieces in a row.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 500_000
# Characters that are encoded at once: the more, the fewer pieces repeat between blocks.
BLOCK_CHARS = 8 << 20
END_ID = 2
_ENCODERS: dict[int, "TextEncoder"] = {}
# White space after a space, or a space at the end: such texts are cut only where a word follows a space.
_ODD_SPACES = r" [\s\x0B\x1C-\x1F\x{85}\p{Z}]| $"
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
# Pieces of common characters, without apostrophes and blank lines, fall apart at the edges of their words.
_PLAIN = re.compile(r"[\n!-&(-~¡-ÿ]+")
_PARTS = re.compile(r"[^\W_]+|[\W_]+")


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all members of the ranges that begin at ``starts``, range after range."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def joined(spelled: pa.Array, numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Texts put together from the entries of ``spelled`` that ``numbers`` name; text ``i`` takes those up to ``ends[i]``."""
    parts = spelled.take(pa.array(numbers))
    offsets = np.frombuffer(parts.buffers()[1], np.int32)[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(spelled.type, len(ends), [None, pa.py_buffer(offsets.tobytes()), parts.buffers()[2]])


class PieceCodes:
    """Codes of the distinct pieces met so far, in one flat array.

    ``encode`` gives the codes of new pieces as bytes of 32-bit numbers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int):
        self.encode, self.remembered = encode, remembered
        self.known: dict[str, int] = {}
        self.codes, self.starts, self.lengths = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def places(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, by which ``starts`` and ``lengths`` tell where its codes lie."""
        if len(self.known) > self.remembered:
            self.__init__(self.encode, self.remembered)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        numbers = list(map(self.known.get, distinct))
        if fresh := [i for i, number in enumerate(numbers) if number is None]:
            new = [distinct[i] for i in fresh]
            found = self.encode(new)
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
            for i, number in zip(fresh, range(len(self.starts), len(self.starts) + len(new)), strict=True):
                numbers[i] = self.known[distinct[i]] = number
            self.starts = np.concatenate([self.starts, len(self.codes) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.codes = np.concatenate([self.codes, np.frombuffer(b"".join(found), "<u4")])
        return np.array(numbers, np.int64)[coded.indices.to_numpy(zero_copy_only=False)]


class TextEncoder:
    """Encodes texts with the tokenizer that ``spec`` (the JSON of its file) describes."""

    def __init__(self, spec: str, remembered: int = REMEMBERED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # Byte-level pieces keep the space before them; otherwise white space only separates.
        self.keeps_space = self.tokenizer.normalizer is None
        # How the tokenizer spells the bytes of common letters.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spelled(chr(i))[0][0] for i in range(0xA1, 0x100)}
        self.space = " " if self.keeps_space else ""
        self.spelled_space = spelled(" ")[0][0] if self.keeps_space else ""
        # Pieces as they stand after a space, and at the start of a text.
        self.later, self.first, self.remembered = PieceCodes(self._after_space, remembered), PieceCodes(self._ids, remembered), remembered
        self.parts: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str, space: str) -> bytes:
        """Ids of a word of common letters, by the tokenizer's merges alone."""
        spelled = space + (word if self.keeps_space else word.lower())
        return array("I", [token.id for token in self.model.tokenize(spelled if word.isascii() else spelled.translate(self.spelling))]).tobytes()

    def _after_space(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that follow a space, put together from those of the words and marks in them."""
        if len(self.parts) > self.remembered:
            self.parts = {}
        parts, result = self.parts, [b""] * len(pieces)
        whole = [i for i, piece in enumerate(pieces) if not _PLAIN.fullmatch(piece) or "\n\n" in piece]
        for i, ids in zip(whole, self._ids([self.space + pieces[i] for i in whole]), strict=True):
            result[i] = ids
        for i, piece in enumerate(pieces):
            if result[i]:
                continue
            ids, space = b"", self.spelled_space
            for part in _PARTS.findall(piece):
                if (found := parts.get(space + part)) is None:
                    found = self._word(part, space) if part.isalpha() else self._ids([self.space + part if space else part])[0]
                    parts[space + part] = found
                ids, space = ids + found, ""
            result[i] = ids
        return result

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Parts of each text, each but the first without the space that it follows."""
        if not self.keeps_space:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        odd = pc.match_substring_regex(texts, _ODD_SPACES)
        if not pc.any(odd).as_py():
            return pc.split_pattern(texts, " ")
        split = [pc.split_pattern(texts.filter(pc.invert(odd)), " "), pa.array([_SPACE_BEFORE_WORD.split(x) for x in texts.filter(odd).to_pylist()], pa.list_(pa.string()))]
        order = np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays(split).take(pa.array(np.argsort(order)))

    def ids(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text's followed by ``end_id`` if there is one, and where each text's end."""
        split = self.pieces(texts)
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, flat = np.cumsum(counts), split.flatten()
        places = self.later.places(flat)
        starts, lengths, codes = self.later.starts[places], self.later.lengths[places], self.later.codes
        if self.keeps_space:
            own = self.first.places(flat.take(pa.array(ends - counts)))
            starts[ends - counts], lengths[ends - counts] = len(codes) + self.first.starts[own], self.first.lengths[own]
            codes = np.concatenate([codes, self.first.codes])
        if end_id is not None:
            # The end token is one more piece after the last of each text.
            starts, lengths, codes = np.insert(starts, ends, len(codes)), np.insert(lengths, ends, 1), np.append(codes, np.uint32(end_id))
            ends = ends + np.arange(1, len(ends) + 1)
        return codes[spread(starts, lengths)], np.concatenate([[0], np.cumsum(lengths)])[ends]

    def encode(self, texts: list[str | None] | pa.Array, end_id: int = END_ID) -> list[np.ndarray]:
        """Ids of each text, then ``end_id``; a missing text is an empty one."""
        texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
        ids, ends = self.ids(texts, end_id)
        return np.split(ids.astype("<u4", copy=False), ends[:-1]) if len(texts) else []


def encoder(spec: str, remembered: int = REMEMBERED_PIECES) -> TextEncoder:
    """The worker's encoder for ``spec``, kept from task to task with the pieces it knows."""
    key = hash((spec, remembered))
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(spec, remembered)
    return _ENCODERS[key]


def tokenizer_spec(path: str) -> str:
    """The tokenizer file's text, which jobs send to the executors (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def text_blocks(texts, size: int = 2 << 20):
    """Slices of a column of texts with at most ``size`` characters each, or one text."""
    start = total = 0
    for i, length in enumerate(texts):
        if i > start and total + length > size:
            yield start, i
            start, total = i, 0
        total += length
    if start < len(texts):
        yield start, len(texts)
