from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from ringside.llm.alignment import Incidence, aligned
from ringside.llm.storage import saved

ODD = ["", " ", "  a", "a  b ", "▁", "a▁b", "a ▁ b", "\x00x", "<s> <0x41>", "www.a.b", "x\n\ny", "中文 😀", "   ", "a" * 300 + " " * 200 + "b"]


def test_product_of_sparse_matrices():
    rng = np.random.default_rng(3)
    a, b = rng.random((7, 9)) < 0.3, rng.random((5, 9)) < 0.3
    sparse = lambda x: Incidence(np.concatenate([[0], np.cumsum(x.sum(axis=1))]), np.nonzero(x)[1])
    rows, columns, values = sparse(a).times(sparse(b).transposed(9))
    product = np.zeros((7, 5), int)
    product[rows, columns] = values
    assert (product == a.astype(int) @ b.T.astype(int)).all()


def test_tokens_are_linked_where_they_end_together():
    a, b, overlaps = aligned(np.array([2, 1, 3, 1]), np.array([3, 1, 1, 1, 1]))
    assert (a.tolist(), b.tolist(), overlaps.tolist()) == ([1, 2, 3], [0, 3, 4], [1, 1, 3, 1])


def _byte_lengths(tokenizer, ids):
    # Byte-level tokens spell each byte as one character.
    return [len(tokenizer.id_to_token(i)) for i in ids]


def _piece_lengths(library, ids):
    return [1 if library.is_byte(i) else len(library.id_to_piece(i).replace("▁", " ").encode()) for i in ids]
