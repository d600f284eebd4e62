"""The tree of all conversation prefixes, built in shards as double-array tries.

Conversations become paths of turn digests.  Equal paths are merged, and the rest
are sorted, so that a shard holds a range of prefixes.  A shard packs its turns,
numbered densely, into a BASE and a CHECK array: the child of the node in cell ``s``
by turn ``t`` lies in cell ``BASE[s] + t``, whose CHECK is ``s``.  Walking the paths
through the arrays finds their nodes.

Only nodes above the border of two shards lie in both.  Every path knows how deep
the next one follows it, so each distinct node, child and leaf is counted with its
last path alone; what the shards know of a shared node then simply adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpath.functions.joins import sized
from claimpath.llm.words import slices
from claimpath.session import shared_dir

# Turns in one trie, conversation ids put into one text, and shared nodes sent to all tasks.
SHARD_TURNS = 1 << 18
IDS = 1 << 16
MOST_SENT = 500_000

NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, path_id string")
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: the roles and texts of each conversation, in order.

    Rows are ordered by turn, a null turn first, then by role and text; null roles
    and texts are empty, and repeated rows stay.  A conversation becomes one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _path_id(path: str) -> Column:
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(n), F.col(path))), 16, "0") for n in (1, 2)])


def paths(talks: DataFrame) -> DataFrame:
    """``conv_id, path, path_id``: two digests and the length in characters of every turn."""
    return talks.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.xxhash64(F.lit(1), t["role"], t["text"]).alias("a"),
        F.xxhash64(F.lit(2), t["role"], t["text"]).alias("b"),
        F.length(t["text"]).alias("chars"))).alias("path")).withColumn("path_id", _path_id("path"))


def double_array(parent: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BASE, CHECK and the turns' dense numbers for a tree whose node 0 is the root.

    ``parent[n]`` and ``turn[n]`` are the parent of node ``n + 1`` and the turn that
    leads to it; a parent's number is smaller than its child's.  Free cells have a
    CHECK of -1.  Turns are numbered parent by parent, so that the children of a
    node mostly lie side by side.
    """
    order = np.argsort(parent, kind="stable")
    _, first = np.unique(turn[order], return_index=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    code = number[turn]
    parents, starts, sizes = np.unique(parent[order], return_index=True, return_counts=True)
    owner = np.full(2 * (len(parent) + len(first)) + 2, -1)     # parent node of each cell
    owner[0] = 0
    base = np.zeros(len(parent) + 1, np.int64)
    cell = np.zeros(len(parent) + 1, np.int64)
    top = free = 1
    for family in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
        nodes = order[starts[family]:starts[family] + sizes[family]]
        codes = code[nodes]
        codes_low, codes_high = codes.min(), codes.max()
        at = free
        for _ in range(32):
            while at < top and owner[at] >= 0:
                at += 1
            if at >= top or (owner[at - codes_low + codes] < 0).all():
                break
            at += 1
        else:
            at = top
        end = at - codes_low + codes_high + 1
        if end + codes_high >= len(owner):
            owner = np.concatenate([owner, np.full(end + len(owner), -1)])
        base[parents[family]] = at - codes_low
        cell[nodes + 1] = at - codes_low + codes
        owner[cell[nodes + 1]] = parents[family]
        top = max(top, end)
        while owner[free] >= 0:
            free += 1
    single = order[starts[sizes == 1]]
    if (owner < 0).sum() < len(single):
        owner = np.concatenate([owner, np.full(len(single), -1)])
    empty = np.flatnonzero(owner < 0)[:len(single)]
    cell[single + 1] = empty
    owner[empty] = parent[single]
    base[parent[single]] = empty - code[single]
    bases = np.zeros(len(owner), np.int64)
    bases[cell] = base
    return bases, np.where(owner < 0, -1, cell[owner]), number


def _common(turn: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the next one."""
    common = np.minimum(sizes[:-1], sizes[1:])
    row = np.repeat(np.arange(len(common)), common)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    other = turn[starts[row] + depth] != turn[starts[row + 1] + depth]
    np.minimum.at(common, row[other], depth[other])
    return common


def _tree(turn, sizes, before) -> tuple[np.ndarray, np.ndarray]:
    """Parent and turn of every node but the root; ``before`` is what a path shares with the one above."""
    depth = np.arange(len(turn)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    new = depth >= np.repeat(before, sizes)
    parent = np.arange(np.count_nonzero(new))
    current = np.zeros(sizes.max(initial=0) + 1, np.int64)
    node = 0
    for size, shared in zip(sizes.tolist(), before.tolist(), strict=True):
        if size > shared:
            parent[node] = current[shared]
            current[shared + 1:size + 1] = np.arange(node + 1, node + 1 + size - shared)
            node += size - shared
    return parent, turn[new]


def _walk(turn, starts, sizes, base, check) -> np.ndarray:
    """The cell that every turn of every path leads to."""
    cells = np.empty(len(turn), np.int64)
    order = np.argsort(-sizes, kind="stable")
    state = np.zeros(len(sizes), np.int64)
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    for depth, rows in enumerate(active.tolist()):
        at = starts[order[:rows]] + depth
        child = base[state[:rows]] + turn[at]
        if (check[child] != state[:rows]).any():
            raise AssertionError("a path leaves its trie")
        state[:rows] = cells[at] = child
    return cells


def _digests(path: pa.StructScalar, depth: int) -> list[bytes]:
    """A name for each of the first ``depth`` nodes below the root of a path, after the root's own."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for turn in path.as_py()[:depth]:
        digest.update(f"{turn['a']},{turn['b']};".encode())
        names.append(digest.digest())
    return names


def _nodes(shard: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """What a shard knows of its nodes.

    ``before`` and ``after`` are how deep its first and last path lie in the
    neighbouring shards too, or -1 without a neighbour.  Nodes down to there have a
    ``key``, which is the same in all shards.
    """
    column = shard["path"]
    a, b, chars = (c.to_numpy(zero_copy_only=False) for c in column.flatten().flatten())
    sizes = np.diff(column.offsets.to_numpy()).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    order = np.lexsort((b, a))
    new = np.ones(len(a), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    turn = np.empty(len(a), np.int64)
    turn[order] = np.cumsum(new) - 1
    shared = np.append(_common(turn, starts, sizes), after)
    base, check, number = double_array(*_tree(turn, sizes, np.concatenate([[0], shared[:-1]])))
    cells = _walk(number[turn], starts, sizes, base, check)

    # One entry for every path and node on it, the root included.
    rows = np.arange(len(sizes))
    row = np.concatenate([rows, np.repeat(rows, sizes)])
    cell = np.concatenate([np.zeros(len(rows), np.int64), cells])
    depth = np.concatenate([np.zeros(len(rows), np.int64), np.arange(len(a)) - np.repeat(starts, sizes) + 1])
    copies = shard["copies"].to_numpy()
    ids = shard["conv_id"].to_numpy(zero_copy_only=False)
    written = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)])

    def left(since):
        """Characters from a depth to the end of the path."""
        return written[(starts + sizes)[row]] - written[starts[row] + np.maximum(since, 1) - 1]

    def added(values):
        total = np.zeros(len(check), np.int64)
        np.add.at(total, cell, values)
        return total

    own = np.minimum(np.maximum(depth, shared[row] + 1), np.maximum(sizes[row], 0) + 1)
    sums = {
        "n_convs": added(copies[row]),
        "n_children": added((depth >= shared[row]) & (depth < sizes[row])),
        "n_leaves": added((shared < sizes)[row]),
        "saved_tokens": added(copies[row] * left(depth) - left(own)),
    }
    smallest = np.full(len(check), np.iinfo(np.int64).max)
    np.minimum.at(smallest, cell, ids[row])
    level = np.zeros(len(check), np.int64)
    level[cell] = depth
    ends = np.full(len(check), -1)
    ends[cell[depth == sizes[row]]] = row[depth == sizes[row]]

    key, names = np.full(len(check), -1), []
    for path, deepest in ((0, before), (len(sizes) - 1, after)):
        if deepest >= 0:
            way = np.concatenate([[0], cells[starts[path]:starts[path] + deepest]])
            key[way] = len(names) + np.arange(len(way))
            names += _digests(column[path], deepest)
    names = pa.array(names, pa.binary())
    found = np.flatnonzero(check >= 0)
    parent = check[found]
    root = found == 0

    def named(places, missing):
        return names.take(pa.array(places, pa.int64(), mask=missing | (places < 0)))

    return pa.RecordBatch.from_arrays(
        [named(key[found], np.zeros(len(found), bool)), named(key[parent], root),
         pa.array(smallest[found]), pa.array(level[found]), pa.array(smallest[parent], mask=root),
         *[pa.array(sums[c][found]) for c in COUNTS],
         shard["path_id"].take(pa.array(ends[found], pa.int64(), mask=ends[found] < 0))],
        [field.split()[0] for field in NODE.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["path"].offsets.to_numpy().astype(np.int64), turns):
            yield batch.slice(low, high - low)


def _follows(path, following) -> int:
    """How many turns two paths share."""
    shared = 0
    for one, other in zip(path, following):
        if one != other:
            break
        shared += 1
    return shared


def prefix_tree(known: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct sequence of first turns in conversations ``known`` by :func:`paths`.

    A node is named by the smallest conversation that starts with its turns, and its
    ``depth``.  ``n_convs`` conversations start so, ``n_children`` nodes are one turn
    longer, ``n_leaves`` nodes at or below it have no children, and ``saved_tokens``
    is how many characters a cache of prefixes saves there: each node's text, once
    for every conversation after the first.  ``path_id`` names the conversations that
    end at the node, or is null.  The root has a null
    ``parent_conv_id`` and no text.  Conversations without turns end at the root;
    without any conversation there are no nodes.  A trie holds about ``shard_turns``
    turns, or one longer conversation.
    """
    shared_dir(known.sparkSession)
    distinct = known.groupBy("path").agg(F.min("conv_id").alias("conv_id"),
                                                F.count(F.lit(1)).alias("copies"))
    # The checkpoint keeps the borders of the parts as they are.
    ranges = distinct.withColumn("path_id", _path_id("path")).repartitionByRange("path") \
        .sortWithinPartitions("path").withColumn("part", F.spark_partition_id()).checkpoint()
    borders = ranges.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")) \
        .orderBy("part").collect()
    after = {one.part: _follows(one.high, other.low) for one, other in zip(borders, borders[1:])}
    before = {other.part: after[one.part] for one, other in zip(borders, borders[1:])}

    def run(batches):
        held = None
        for shard in _shards(batches, shard_turns):
            if held is None:
                part = shard["part"][0].as_py()
                shared = before.get(part, -1)
            else:
                common = _follows(held["path"][len(held) - 1].as_py(), shard["path"][0].as_py())
                yield _nodes(held, shared, common)
                shared = common
            held = shard
        if held is not None:
            yield _nodes(held, shared, after.get(part, -1))

    found = ranges.mapInArrow(run, NODE).checkpoint()
    joint = found.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in ("parent_key", "depth", "path_id")],
        *[F.sum(c).alias(c) for c in COUNTS]).checkpoint()
    nodes = found.where("key is null").unionByName(joint, allowMissingColumns=True).drop("key")
    parents = joint.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("parent_key is not null").drop("parent_conv_id").join(sized(parents, MOST_SENT), "parent_key")
    return nodes.where("parent_key is null").unionByName(below) \
        .select("conv_id", "depth", "parent_conv_id", *COUNTS, "path_id")


def ending_digests(known: DataFrame) -> DataFrame:
    """``path_id, ends_sha256``: the digest of the ids of all conversations with the same turns.

    Ids are ascending decimals joined by commas.  They are joined in blocks first;
    a digest then reads its blocks one after the other, however many there are.
    """
    block = F.floor(F.col("conv_id") / IDS)
    blocks = known.groupBy("path_id", block.alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
        .alias("ids"))

    def run(batches):
        path, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["path_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == path:
                    digest.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["path_id", "ends_sha256"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([digest.hexdigest()])],
                                             ["path_id", "ends_sha256"])

    return blocks.repartition("path_id").sortWithinPartitions("path_id", "block") \
        .select("path_id", "ids").mapInArrow(run, "path_id string, ends_sha256 string")
