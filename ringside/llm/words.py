"""Words of a text, as Column expressions and as task-side functions.

A word is a run of characters other than space and the ASCII control characters
9 to 13. Letter case is folded for A-Z only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def folded_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text`` with A-Z in lower case; bytes split at exactly the characters above."""
    return text.encode().lower().split() if text else []


def whole_text(text: str | Column) -> Column:
    """The text, a missing one as an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``; a missing id is in no fold (-1)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")
