"""The tree of all beginnings that conversations share.

Conversations are sorted by their turns over the whole table, so those with a
common beginning stand side by side. In each partition, neighbours are joined by
union-find, those that share the most turns first: the turns that two groups share
when they join are a node where the tree branches. The beginnings of a partition's
first and last conversation may go on in the partitions around it. Only these
nodes are merged across partitions, by a few sums each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.storage import saved
from ringside.llm.tokens import spread

NODES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
# A piece is a finished node (no ``key``), a partition's share of a node that others may
# share (with ``key``), or a block of the conversations that end at such a node (with ``ids``).
PIECES = (
    "part int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved_tokens long, ends_sha256 string, chars_before long, chars long, last_turns long, block long, ids string"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()
# Ids in a row of conversations that end at a shared node.
BLOCK_IDS = 10_000


def sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, path, chars``: each conversation's turns as 16-byte digests, and the code points of their texts.

    Digests stand for role and text, a missing one counting as an empty one.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.when(F.col("position").isNotNull(), F.struct("position", digest.alias("digest"), F.length(text).alias("chars")))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.chars").alias("chars"))


def shared_turns(digests: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; the first shares none."""
    lengths = np.diff(starts)
    least = np.minimum(lengths[:-1], lengths[1:])
    own, before = spread(starts[1:-1], least), spread(starts[:-2], least)
    other = np.flatnonzero((digests[own] != digests[before]).any(axis=1))
    pair = np.repeat(np.arange(len(least)), least)[other]
    # Written backwards, so that the first difference stays.
    least[pair[::-1]] = (own[other] - starts[1:-1][pair])[::-1]
    return np.concatenate([[0], least])


class Forest:
    """Branches of the tree over sorted conversations.

    Branch ``i`` holds the nodes at depths ``top[i]`` to ``bottom[i]`` below the branch
    ``above[i]``; its members are the conversations ``first[i]`` to ``last[i]``, with the
    smallest id ``least[i]``. The last branch is the root.
    """

    def __init__(self, ids: list[int], lengths: list[int], shared: np.ndarray):
        n = len(ids)
        self.first, self.last, self.least, self.top, self.bottom, self.children, self.above = ([] for _ in range(7))
        leader, first, last, least = list(range(n)), list(range(n)), list(range(n)), list(ids)
        # Of each group: the depth of its highest node so far, that node's children, and their branches.
        depth, children, below = list(lengths), [0] * n, [[] for _ in range(n)]

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = i = leader[leader[i]]
            return i

        def close(group: int, above: int) -> None:
            """End the group's branch just below depth ``above``, where it joins others."""
            branch = len(self.above)
            for child in below[group]:
                self.above[child] = branch
            for kept, value in zip((self.first, self.last, self.least, self.top, self.bottom, self.children, self.above), (first[group], last[group], least[group], above + 1, depth[group], children[group], -1), strict=True):
                kept.append(value)
            depth[group], children[group], below[group] = above, 1, [branch]

        edges = np.argsort(-shared[1:], kind="stable") + 1
        for i, common in zip(edges.tolist(), shared[edges].tolist(), strict=True):
            a, b = find(i - 1), find(i)
            for group in (a, b):
                if depth[group] > common:
                    close(group, common)
            first_member, last_member = first[a], last[b]
            if len(below[a]) < len(below[b]):
                a, b = b, a
            leader[b] = a
            first[a], last[a], least[a] = first_member, last_member, min(least[a], least[b])
            children[a] += children[b]
            below[a] += below[b]
        root = find(0)
        if depth[root]:
            close(root, 0)
        close(root, -1)


def _pieces(part: int, ids: np.ndarray, digests: np.ndarray, starts: np.ndarray, chars: np.ndarray) -> Iterator[dict[str, object]]:
    """The nodes of one partition's conversations, as columns of ``PIECES``."""
    n, lengths = len(ids), np.diff(starts)
    shared = shared_turns(digests, starts)
    forest = Forest(ids.tolist(), lengths.tolist(), shared)
    first, last, least, top, bottom, children, above = (np.array(x, np.int64) for x in (forest.first, forest.last, forest.least, forest.top, forest.bottom, forest.children, forest.above))
    total = np.concatenate([[0], np.cumsum(chars)])
    through = lambda row, depth: total[starts[row] + depth] - total[starts[row]]
    # What the conversations of a node save are the code points that neighbours share below it.
    common = np.concatenate([[0], np.cumsum(through(np.arange(n), shared))])
    saved_chars, members = common[last + 1] - common[first + 1], last - first + 1
    leaf = np.append(shared[1:] < lengths[:-1], True)
    leaves = np.concatenate([[0], np.cumsum(leaf)])
    leaves = leaves[last + 1] - leaves[first]
    # Conversations that end at a node stand first among its members, equal ones in a row.
    differs = np.append(np.flatnonzero((shared != lengths) | (np.append(0, lengths[:-1]) != lengths) | (np.arange(n) == 0)), n)
    after = differs[np.searchsorted(differs, first, side="right")]
    ends = np.where(lengths[first] == bottom, after - first, 0)
    is_open = (first == 0) | (last == n - 1)

    keys: dict[tuple[int, int], bytes] = {}
    for row in {0, n - 1}:
        state = hashlib.md5()
        for depth in range(int(lengths[row]) + 1):
            keys[row, depth] = state.digest()
            if depth < lengths[row]:
                state.update(digests[starts[row] + depth].tobytes())
    key_of = lambda branch, depth: keys[0 if first[branch] == 0 else n - 1, depth]

    done = np.flatnonzero(~is_open)
    sizes = bottom[done] - top[done] + 1
    branch, depth = np.repeat(done, sizes), spread(top[done], sizes)
    digest = np.full(len(branch), NO_ENDS, object)
    last_of_branch = np.cumsum(sizes) - 1
    for i in np.flatnonzero(ends[done]).tolist():
        own = done[i]
        digest[last_of_branch[i]] = hashlib.sha256(",".join(map(str, ids[first[own] : first[own] + ends[own]].tolist())).encode()).hexdigest()
    is_top, parent = depth == top[branch], above[branch]
    outside = is_top & is_open[parent]
    yield {
        "parent_key": [key_of(p, d - 1) if out else None for p, d, out in zip(parent.tolist(), depth.tolist(), outside.tolist(), strict=True)],
        "conv_id": least[branch], "depth": depth,
        "parent_conv_id": pa.array(np.where(is_top, least[parent], least[branch]), mask=outside),
        "n_convs": members[branch], "n_children": np.where(depth == bottom[branch], children[branch], 1), "n_leaves": leaves[branch],
        "saved_tokens": saved_chars[branch] - (members[branch] - 1) * through(first[branch], depth - 1), "ends_sha256": digest,
    }
    for own in np.flatnonzero(is_open).tolist():
        depth = np.arange(top[own], bottom[own] + 1)
        same = lambda values: np.full(len(depth), values[own])
        yield {
            "key": [key_of(own, d) for d in depth.tolist()], "parent_key": [key_of(own, d - 1) if d else None for d in depth.tolist()],
            "conv_id": same(least), "depth": depth, "n_convs": same(members), "n_children": np.where(depth == bottom[own], children[own], 1),
            "n_leaves": same(leaves), "saved_tokens": same(saved_chars), "chars_before": through(first[own], np.maximum(depth - 1, 0)),
            "chars": through(first[own], depth), "last_turns": np.full(len(depth), lengths[-1]),
        }
        for start in range(0, int(ends[own]), BLOCK_IDS):
            block = ids[first[own] + start : first[own] + min(start + BLOCK_IDS, int(ends[own]))]
            yield {"key": [key_of(own, int(bottom[own]))], "block": [start], "ids": [",".join(map(str, block.tolist()))]}


def _arrow(part: int, columns: dict[str, object], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    size = len(next(iter(columns.values())))
    full = {"part": np.full(size, part)} | columns
    batch = pa.RecordBatch.from_arrays([pa.array(full[f.name]).cast(f.type) if f.name in full else pa.nulls(size, f.type) for f in schema], schema=schema)
    yield from (batch.slice(i, 10_000) for i in range(0, size, 10_000))


def _hashed(blocks: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the digest of each node's ids. A task reads them block by block, however many a node has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        found = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["key"] != key:
                if key is not None:
                    yield found()
                key, state = row["key"], hashlib.sha256()
            else:
                state.update(b",")
            state.update(row["ids"].encode())
        if key is not None:
            yield found()

    ordered = blocks.select("key", "part", "block", "ids").repartition("key").sortWithinPartitions("key", "part", "block")
    return ordered.mapInArrow(run, "key binary, ends_sha256 string")


def _merged(shares: DataFrame) -> DataFrame:
    """The nodes that partitions share, each put together from its shares.

    Two shares of a node in a row meet between the last conversation of one
    partition and the first of the next; these two share turns down to the
    deepest node that both partitions have.
    """
    before = F.lag("last_turns").over(Window.partitionBy("key").orderBy("part"))
    met = shares.withColumn("met_turns", before)
    goes_on = F.col("met_turns").isNotNull()
    part = Window.partitionBy("part")
    met = met.withColumns({"common": F.max(F.when(goes_on, F.col("depth"))).over(part), "common_chars": F.max(F.when(goes_on, F.col("chars"))).over(part)})
    count = lambda condition: F.count(F.when(goes_on & condition, 1))
    return met.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        # The next partition's first conversation is in a child already counted, unless the two part here,
        (F.sum("n_children") - count(F.col("depth") < F.col("common"))).alias("n_children"),
        # and the last one of the partition before is no leaf if the next one goes on from it.
        (F.sum("n_leaves") - count(F.col("common") == F.col("met_turns"))).alias("n_leaves"),
        (F.sum("saved_tokens") + F.coalesce(F.sum(F.when(goes_on, F.col("common_chars"))), F.lit(0)) - (F.sum("n_convs") - 1) * F.max("chars_before")).alias("saved_tokens"),
    )


def prefix_tree(turns: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns``, from the empty one on.

    ``turns`` holds ``conv_id, position, role, text``. Rows without a position stand
    for conversations that may have no turns; rows without a ``conv_id`` belong to
    none. Equal positions are ordered by their turns' digests. Conversations that start with
    a node's turns are its members: ``conv_id`` is the smallest, ``n_convs`` their
    number. ``n_leaves`` counts the nodes without children in its subtree, itself
    included; ``saved_tokens`` adds up what storing each node of the subtree once
    saves, in code points; ``ends_sha256`` is the digest of the ids of members
    without further turns, in ascending order and joined by commas. No
    conversations give no rows. A task holds some 50 bytes for each turn of its
    partition, and a conversation's digests stand in one row.
    """
    schema = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind]) for name, kind in (x.split() for x in PIECES.split(","))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["conv_id"].to_numpy(), b["path"].value_lengths().to_numpy(), b"".join(b["path"].flatten().to_pylist()), b["chars"].flatten().to_numpy()) for b in batches if b.num_rows]
        if held:
            ids, lengths, digests, chars = zip(*held, strict=True)
            part = TaskContext.get().partitionId()
            starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths), dtype=np.int64)])
            for columns in _pieces(part, np.concatenate(ids), np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2), starts, np.concatenate(chars)):
                yield from _arrow(part, columns, schema)

    order = ("path", "conv_id")
    pieces = saved(sequences(turns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, PIECES), "trie-pieces")
    shares = pieces.where("key is not null and ids is null")
    merged = saved(_merged(shares), "trie-shared-nodes")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    ends = _hashed(pieces.where("ids is not null"))
    common = merged.join(parents, "parent_key", "left").join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    finished = pieces.where("key is null")
    # Each partition looks its own shared nodes up, so the root is no hot key.
    by_part = shares.select("part", F.col("key").alias("parent_key")).join(parents, "parent_key")
    below = finished.where("parent_key is not null").drop("parent_conv_id").join(by_part, ["part", "parent_key"])
    return finished.where("parent_key is null").select(*NODES).unionByName(below.select(*NODES)).unionByName(common.select(*NODES))
