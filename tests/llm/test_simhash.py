from __future__ import annotations

import re
from itertools import combinations

import pytest
import xxhash

from ringside.llm.components import connected_components
from ringside.llm.simhash import covering_masks, links, signed


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, edges):
    """Smallest node reachable, by following edges until nothing changes."""
    root = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_any_two_bits_are_dropped_by_a_common_mask():
    dropped = [set(bits) for bits in covering_masks().values()]
    assert all(any({a, b} <= bits for bits in dropped) for a, b in combinations(range(64), 2))


def test_links_join_exactly_what_lies_within_two_bits(spark):
    base = 0x0123456789ABCDEF
    marks = {base ^ (1 << i) for i in range(0, 64, 5)} | {base ^ (7 << i) for i in range(0, 60, 7)} | {0, 1, 3, 7, 15, 31, (1 << 64) - 1, 1 << 63, base ^ 0xFF}
    edges = [(a, b) for a, b in combinations(sorted(marks), 2) if (a ^ b).bit_count() <= 2]
    found = links(spark.createDataFrame([(signed(m),) for m in marks], "mark long"))
    rows = [(a % (1 << 64), b % (1 << 64)) for a, b in found.collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in rows)
    assert roots(marks, rows) == roots(marks, edges)


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(9, 3), (3, 9), (9, 3), (5, 9), (-7, 8), (8, 20)], [(0, i) for i in range(1, 50)]])
def test_components_have_their_smallest_node_as_root(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [e for e in edges if e[0] != e[1]]
    assert sorted(map(tuple, found)) == sorted(roots({x for e in real for x in e}, real).items())
