from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringside.llm.packing import cost, pack, room_for
from ringside.llm.token_index import KeyIndex


def whole(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("lengths", [[1], [4096], [5000, 1, 1], [700] * 40, [20_000, 3, 900, 900, 4095, 2], list(range(1, 300)), []])
def test_sequences_are_full_and_hold_every_token_once(lengths):
    pieces, room = pack(lengths), room_for(sum(lengths))
    spans, filled = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pieces:
        spans[document].append((start, start + length))
        filled[sequence].append((offset, offset + length))
    for document, length in enumerate(lengths):
        ends = sorted(spans[document])
        assert ends[0][0] == 0 and ends[-1][1] == length and all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False))
    assert [max(e for _, e in filled[s]) for s in range(len(room))] == room
    assert all(sorted(x)[0][0] == 0 and all(a[1] == b[0] for a, b in zip(sorted(x), sorted(x)[1:], strict=False)) for x in filled.values())


def test_sequences_cost_about_the_same():
    lengths = np.random.default_rng(1).integers(10, 1500, 3000).tolist()
    spent = defaultdict(float)
    for _, _, length, sequence, _ in pack(lengths):
        spent[sequence] += cost(length)
    full = [spent[i] for i, n in enumerate(room_for(sum(lengths))) if n == 4096]
    in_order = np.add.reduceat([cost(n) for n in lengths], np.arange(0, len(lengths), 5))
    assert np.std(full) / np.mean(full) < 0.5 * np.std(in_order) / np.mean(in_order)


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_each_key_has_a_number_of_its_own(n):
    keys = np.random.default_rng(n).permutation(np.arange(-5, 10 * n - 5, 10)).astype(np.int64)
    index = KeyIndex.build(keys, np.arange(len(keys)))
    values, known = index.find(keys)
    assert known.all() and values.tolist() == list(range(len(keys))) and sorted(index.values.tolist()) == list(range(len(keys)))
    assert not index.find(keys + 3)[1].any()
