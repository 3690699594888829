"""Quality rules for documents, tried in the order that rejects most for the least work."""

from __future__ import annotations

import time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.storage import saved
from ringside.llm.words import SPACE, bound, whole_text, words_of

LEAST_WORDS = 20
WINDOW = 8
# Documents on which the rules' cost and selectivity are measured.
SAMPLE_ROWS = 500

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated window are
    looked at further: their windows are sorted by hash, and those with an equal
    neighbour cover the words up to the next such window, eight at most.
    """
    hashes = F.when(F.size(words) > WINDOW, F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = bound(ordered, lambda own: F.filter(own, lambda x, i: (x.hash == F.get(own, i - 1).hash) | (x.hash == F.get(own, i + 1).hash)))
        places = F.array_sort(F.transform(twice, lambda x: x["at"]))
        spans = bound(places, lambda at: F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(spans, F.lit(0), lambda total, n: total + n)

    return F.coalesce(bound(hashes, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found))), F.lit(0))


def worded_lines(text: Column) -> Column:
    """The lines of ``text`` that hold a word; blank ones only set passages apart."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the MEASURES of each whole text; a missing text has none of anything."""
    text = whole_text("text")
    return docs.withColumns({
        "n_words": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(SPACE)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": bound(worded_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": bound(words_of(text), repeated_words),
    }).withColumns({name: F.col(name).cast("long") for name in MEASURES})


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows; by the columns of ``measured``."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def text_rules() -> dict[str, Column]:
    """Rules that reject a text, each by the text alone."""
    text = whole_text("text")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    words = count(r"[^\x20\x09-\x0D]+")
    return {
        "symbols": 10 * count(r"[#*$%&|<>]") > words,
        "shouting": 10 * count(r"[!?]{2,}") > words,
        "capitals": 100 * count(r"[A-Z]") > 40 * F.length(text),
        "word length": ~(F.length(text) / F.greatest(words, F.lit(1))).between(3, 15),
        "stuttering": bound(words_of(text), lambda all_words: 5 * F.size(F.filter(all_words, lambda word, i: word == F.get(all_words, i - 1))) > F.size(all_words)),
        "repeated lines": bound(worded_lines(text), lambda lines: 2 * F.size(F.array_distinct(lines)) < F.size(lines)),
    }


def rule_order(docs: DataFrame, rules: dict[str, Column], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by rejection per cost, both measured on some ``rows`` random documents.

    A rule's cost is the time it takes over the sample beyond a plain count.
    Whatever the order, a document is rejected if any rule rejects it.
    """
    sample = saved(docs.select("text").sample(min(1.0, rows / max(1, docs.count())), seed=0), "cascade-sample")

    def run(rule: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - start, rejected

    idle = min(run(F.col("text").isNull())[0] for _ in range(2))
    found = {name: run(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][1] / max(found[name][0] - idle, 1e-3))


def rejected(rules: dict[str, Column], order: list[str]) -> Column:
    """Whether a rule rejects the text; later rules are not computed once one has."""
    return reduce(lambda later, name: F.when(F.coalesce(rules[name], F.lit(False)), True).otherwise(later), reversed(order), F.lit(False))


def judged_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with their measures, ``base_failed`` and ``kept``: no basic limit and no rule speaks against the text.

    NULL and empty texts have no words and fail. Repeated rows are judged each,
    and the other columns don't matter.
    """
    rules = text_rules()
    found = measured(docs).withColumn("base_failed", base_failed())
    return found.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected(rules, rule_order(docs, rules))))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, cheapest checks first; all columns stay as they are."""
    rules = text_rules()
    text = whole_text("text")
    short = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) < LEAST_WORDS
    repeats = bound(words_of(text), lambda words: 100 * repeated_words(words) > 30 * F.size(words))
    rules |= {"short": short, "repeated passages": repeats}
    return docs.where(~rejected(rules, rule_order(docs, rules)))
