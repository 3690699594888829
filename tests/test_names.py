"""Linked names equal those that a comparison of all pairs finds."""

from __future__ import annotations

import random

from ringside.operators.names import letters_and_digits, linked_names

# Invented names; the last ones are odd on purpose.
STORED = [
    ("1", "José Álvarez"), ("2", "Jose Alvarez"), ("3", "Ann O'Neil"), ("4", "Anna Oneil"), ("4", "A. Oneil"), ("5", "Bo"), ("6", "Ba"), ("7", "B"),
    ("8", "Ли Вей"), ("9", "李小龍"), ("10", ""), ("11", None), ("12", "--"), (None, "Nobody"), ("13", "Bo"), ("14", "x" * 3000), ("5", "Bo"),
]
ASKED = ["JOSE ALVAREZ", "jose alvare", "ann oneil", "Ana Oneil", "bo", "b", "c", "", None, "...", "李小", "ли вэй", "nobody", "x" * 2999, "ab", "Jsoe Alvarez", "bo"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_link(name, stored):
    own = letters_and_digits(name)
    near = {}
    for i, other in stored:
        plain = letters_and_digits(other)
        if i is not None and own and plain and abs(len(own) - len(plain)) < 2 and (d := edits(own, plain)) < 2:
            near.setdefault(d, set()).add(i)
    ids = near[min(near)] if near else set()
    return min(near, default=None), len(ids), next(iter(ids)) if len(ids) == 1 else None


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    short = lambda: "".join(rng.choice("abcÁ -") for _ in range(rng.randrange(6)))
    stored = STORED + [(str(i), short()) for i in range(100, 180)]
    asked = list(enumerate(ASKED + [short() for _ in range(120)]))
    found = linked_names(spark.createDataFrame(asked, "line_no long, listed_name string"), spark.createDataFrame(stored, "id string, name string"))
    assert found.columns == ["line_no", "listed_name", "distance", "n_matches", "id"]
    assert sorted(map(tuple, found.collect())) == [(i, name, *plain_link(name, stored)) for i, name in asked]
