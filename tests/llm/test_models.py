from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ringside.llm.decontamination import MASKS, PASSAGE_WORDS, Seeds, benchmark_leaks, passages
from ringside.llm.hidden_markov import STATES, SYMBOLS, Model, expected_counts, log10_likelihoods, scores
from ringside.llm.quality_learning import MEASURES, least_risk
from ringside.llm.url_model import ALPHABET, ORDER, SHORTER, UrlRule, judged_urls, likelihood_ratios, run_model


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture
def model():
    rng = np.random.default_rng(3)
    share = lambda *shape: (x := rng.random(shape)) / x.sum(axis=-1, keepdims=True)
    return Model(share(STATES), share(STATES, STATES), share(STATES, SYMBOLS).T)


def test_likelihood_and_counts_equal_a_sum_over_all_paths(model):
    texts = [[5, 7, 5], [0], [9, 0], [7, 7, 1]]
    symbols, lengths = np.array([s for t in texts for s in t]), np.array([len(t) for t in texts])
    start, moves, emitted = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((SYMBOLS, STATES))
    for text, found in zip(texts, log10_likelihoods(symbols, lengths, model), strict=True):
        paths = {}
        for path in product(range(STATES), repeat=len(text)):
            steps = math.prod(model.move[a, b] for a, b in zip(path, path[1:], strict=False))
            paths[path] = model.start[path[0]] * steps * math.prod(model.emit[s, k] for s, k in zip(text, path, strict=True))
        total = sum(paths.values())
        assert found == pytest.approx(math.log10(total))
        for path, p in paths.items():
            start[path[0]] += p / total
            for a, b in zip(path, path[1:], strict=False):
                moves[a, b] += p / total
            for s, k in zip(text, path, strict=True):
                emitted[s, k] += p / total
    for found, expected in zip(expected_counts(symbols, lengths, model), (start, moves, emitted), strict=True):
        np.testing.assert_allclose(found, expected, atol=1e-9)


def test_states_learn_what_single_words_do_not_tell(spark):
    """Two invented languages: each word is as frequent in the corpus as any other, but not in its text."""
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 200, 80))) for i in range(600)]
    found = scores(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    gained = [(r.score - r.base_score) / r.n_tokens for r in found]
    assert len(gained) > 50 and np.mean(gained) > 0.8 * math.log10(2)


def test_masks_find_any_passage_with_two_replaced_words():
    for replaced in combinations(range(PASSAGE_WORDS), 2):
        assert any(not {at + i for i in mask} & set(replaced) for mask in MASKS for at in range(PASSAGE_WORDS - mask[-1]))


def test_items_with_a_shared_opening_and_repeated_words_give_one_row_each(spark):
    opening = " ".join(f"o{i}" for i in range(16))
    items = [(i, f"{opening} " + " ".join(f"t{i}x{k}" for k in range(12))) for i in range(2000)] + [(5000, "la " * 20), (5001, "ho " * 6)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {1: opening, 2: "la " * 20_000, 3: "ho " * 20_000, 4: f"x {items[7][1]}", 5: f"{opening} - {opening}"}
    found = benchmark_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark).collect()
    rows = {i: sorted(r[1:] for r in found if r.doc_id == i) for i in texts}
    everyone = list(range(2000))
    assert rows[1] == [(everyone, 0, 16, 16)]
    assert rows[2] == [([5000], 0, 20_000, 20)] and rows[3] == [([5001], 0, 20_000, 6)]
    assert rows[4] == [([i for i in everyone if i != 7], 1, 18, 16), ([7], 1, 28, 28)]
    assert {i for ids, *_ in rows[5] for i in ids} == set(everyone) and len(rows[5]) <= 2


@pytest.mark.parametrize("length", range(1, PASSAGE_WORDS + 2))
def test_items_of_any_length_are_found_with_every_accepted_replacement(length):
    item = [f"w{i}" for i in range(length)]
    seeds = Seeds.of([(" ".join(item), [1]), ("w0 other words", [2]), (" ".join(f"v{i}" for i in range(20)), [3])])
    window = min(length, PASSAGE_WORDS)
    most = max(n for n in range(window) if window - n >= 0.8 * window)
    swapped = lambda at: [f"x{i}" if i in at else word for i, word in enumerate(item)]
    good = [swapped(at) for n in range(most + 1) for at in combinations(range(window), n)]
    bad = [swapped(at) for at in combinations(range(length), most + 1 + length - window)] if length <= PASSAGE_WORDS else []
    cut = [item[1:], item[:-1]] if length < PASSAGE_WORDS else []
    rows = [" ".join(["before", *own, "after"]) for own in good] + [" ".join(own) for own in bad + cut]
    found = [x for x in passages(pa.array(rows), seeds) if x[1] == 0]
    assert sorted({row for row, *_ in found}) == list(range(len(good)))
    if length <= PASSAGE_WORDS:
        assert sorted(found) == [(row, 0, 1, length, sum(a == b for a, b in zip(own, item, strict=True))) for row, own in enumerate(good)]


def test_the_negative_part_of_the_risk_stays_above_zero():
    rng = np.random.default_rng(0)
    from ringside.llm.quality_learning import WIDTH

    def moments(n):
        x = rng.random((n, WIDTH)) < 0.3
        x = x.astype(float)
        x[:, -1] = 1
        return x.T @ x / n

    good, web = moments(20), moments(4000)
    w = least_risk(good, web, 0.9)
    of = lambda m, sign: (1 - 2 * sign * w @ m[-1] + w @ m @ w) / 4
    assert of(web, -1) - 0.9 * of(good, -1) >= -1e-6 and MEASURES < WIDTH


RULES = [UrlRule("com/", True), UrlRule("example.com/en/", False), UrlRule("www.example.com/en/", True), UrlRule("net/es/", False)]


def plain_rule(url):
    _, cut, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest)[0] if cut else ""
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.place.split("/")[0]) and path.startswith(r.place[r.place.index("/") :])]
    return host, path, max(fits, key=lambda r: len(r.place), default=None)


def test_the_longest_rule_decides_and_patterns_judge_the_rest(spark):
    urls = [f"http://{h}.example.com/{p}/{i}" for i in range(60) for h, p in (("good", "de"), ("bad", "en"), ("www", "en"))]
    odd = [None, "", "no url", "http://", "HTTP://A.Com?x/y", "x://com", "x://com/", "http://a.net/es/1#f", "http://net/es", "a://b.org/en/\n1?q", "://evilcom/", "http://Éa.COM/ü", "http://a.b/c://d"]
    rest = ["http://good.example.org/de/7", "http://bad.example.org/en/7"]
    rows = [(i, url, "clash") for i, url in enumerate([*urls, *odd, *rest, *rest])]
    found = judged_urls(spark.createDataFrame(rows, "page_id long, url string, run string"), RULES).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    for i, url, _ in rows:
        host, path, rule = plain_rule(url)
        r = by_id[i]
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.place), url
        assert rule is None or r.verdict == ("allow" if rule.allow else "block")
    assert [by_id[len(rows) - 4 + i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    none = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judged_urls(none, RULES).collect()} == {"allow"} and judged_urls(none.limit(0), RULES).count() == 0


def test_rare_runs_count_in_url_scores(spark):
    rng = np.random.default_rng(5)
    taught = [("".join(rng.choice(list("abcdefgh/.é"), 60)), bool(i % 3)) for i in range(600)]
    counts, after, total = ({kind: Counter() for kind in (True, False)} for _ in range(3))
    for text, kind in taught:
        for at in range(1, len(text) + 1):
            total[kind][""] += 1
            for n in range(1, min(at, ORDER) + 1):
                counts[kind][text[at - n : at]] += 1
                after[kind][text[at - n : at - 1]] += n > 1

    def chance(run, kind):
        if len(run) == 1:
            return (counts[kind][run] + 1) / (total[kind][""] + ALPHABET)
        return (counts[kind][run] + SHORTER * chance(run[1:], kind)) / (after[kind][run[:-1]] + SHORTER)

    def score(text):
        runs = [text[max(0, at - ORDER) : at] for at in range(1, len(text) + 1)]
        return sum(math.log10(chance(run, True) / chance(run, False)) for run in runs) / max(1, len(runs))

    texts = ["", "a", *(text for text, _ in taught[:20]), *("".join(rng.choice(list("abcdefgh/.é"), 30)) for _ in range(20))]
    model = run_model(spark.createDataFrame(taught, "text string, accepted boolean"))
    found = likelihood_ratios(spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id long, text string"), model).collect()
    assert [r.score for r in sorted(found)] == pytest.approx([score(text) for text in texts])
