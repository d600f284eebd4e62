"""Removal of byte strings that an earlier document already has, with suffix arrays.

Sorting all suffixes of a corpus would cost far more than the few that repeat
are worth, so strings that cannot repeat are left out first: every string of the
full length has a smallest short string inside, and unless several documents
hold that one, nothing there repeats.  The stretches that remain meet in shards
by their smallest short string, which equal strings share.  Each shard builds
the suffix array of its stretches by induced sorting; suffixes with a common
prefix of the full length are then neighbours, and the smallest document among
them decides which copies go.  Stretches that agree with no other one beside that
short string cannot repeat either and need no sorting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.llm.exchange import (NO_ID, Block, answers, first_messages, found, packed, sampled, sent,
                                    shard_count, smallest, text_blocks, unpacked, with_answers)
from claimpath.llm.suffixes import repeats_before, suffix_array
from claimpath.llm.words import mixed, powers, slices

LENGTH = 50
SHORT = 25
BESIDE = (LENGTH - SHORT + 1) // 2   # a string has this many bytes before or after its short one
BREAK = 0xFF         # occurs in no UTF-8 text
SPLIT = 8            # a suffix array takes this much less text than other shards
STRETCHES = "shard int, block long, text binary, sizes binary, low binary"


def _copies(block: Block, shared: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Marks documents whose whole text an earlier document has, by two hashes of it."""
    places = [found(keys, shared) for keys in _text_keys(block)]
    if not len(shared):
        return np.zeros(len(block.ids), dtype=bool)
    (one, at), (two, also) = places
    return (one & two & (holders[at] == holders[also]) & (holders[at] < block.ids)
            & (block.ids != NO_ID) & (np.diff(block.offsets) >= LENGTH))


def _text_keys(block: Block) -> np.ndarray:
    text = memoryview(block.text)
    own = [text[a:b] for a, b in zip(block.offsets, block.offsets[1:])]
    return np.array([[xxhash.xxh3_64_intdigest(t, seed) for t in own] for seed in (1, 2)],
                    dtype=np.uint64).reshape(2, -1)


def _short_hashes(text: bytes, offsets: np.ndarray, *widths: int) -> Iterator[tuple]:
    """Hashes of all short strings of some rows, as ``(first row, hashes, rows' offsets)``.

    With ``widths``, hashes and offsets follow for each of them.
    """
    data = np.frombuffer(text, np.uint8)
    for low, high in slices(offsets):
        begin, end = offsets[low], offsets[high]
        part = data[begin:end]
        power, inverse = powers(1 << max(18, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part.astype(np.uint64) * power[:len(part)], out=sums[1:])
        sizes = np.diff(offsets[low:high + 1])
        found_hashes = []
        for width in widths or (SHORT,):
            many = max(len(part) - width + 1, 0)
            every = mixed((sums[width:] - sums[:many]) * inverse[:many]) if many else sums[:0]
            kept = np.maximum(sizes - width + 1, 0)
            inside = np.concatenate([[0], np.cumsum(kept)])
            at = np.arange(inside[-1]) + np.repeat(offsets[low:high] - begin - inside[:-1], kept)
            found_hashes += [every[at], inside]
        yield low, *found_hashes


def _stretches(block: Block, shared: np.ndarray, copies: np.ndarray):
    """Runs of full-length strings with one shared smallest short string.

    Returns the row, first byte, number of strings and that short string of
    each run.  Whole copies are left out, as an earlier document speaks for them.
    """
    found_runs = [np.zeros((4, 0), np.uint64)]
    for low, hashes, inside in _short_hashes(block.text, block.offsets):
        full = np.maximum(np.diff(inside) - (LENGTH - SHORT), 0)
        if not full.sum():
            continue
        least = smallest(hashes, LENGTH - SHORT + 1)
        edges = np.concatenate([[0], np.cumsum(full)])
        row = np.repeat(np.arange(len(full)), full)
        start = np.arange(edges[-1]) - edges[row]
        least = least[start + inside[row]]
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])]))
        count = np.diff(np.append(new, len(least)))
        keep = found(least[new], shared)[0] & (block.ids[low + row[new]] != NO_ID) \
            & ~copies[low + row[new]]
        new, count = new[keep], count[keep]
        found_runs.append(np.stack([low + row[new], block.offsets[low + row[new]] + start[new], count])
                          .astype(np.uint64))
        found_runs[-1] = np.vstack([found_runs[-1], least[new]])
    return np.concatenate(found_runs, axis=1)


def _distinct(block: Block, shared: np.ndarray, copies: np.ndarray, shards: int):
    """The block's runs, and per shard its distinct stretches with their smallest holders."""
    rows, begins, counts, keys = _stretches(block, shared, copies)
    rows, begins, counts = (x.astype(np.int64) for x in (rows, begins, counts))
    shard = ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
    texts: defaultdict[int, dict[bytes, int]] = defaultdict(dict)
    place = np.empty(len(rows), np.int64)
    for i, (s, a, b) in enumerate(zip(shard.tolist(), begins.tolist(),
                                      (begins + counts + LENGTH - 1).tolist())):
        own = texts[s]
        place[i] = own.setdefault(block.text[a:b], len(own))
    return rows, begins, counts, shard, place, texts


def _may_repeat(texts: list[bytes]) -> np.ndarray:
    """Marks different stretches that may have a full-length string in common.

    Such a string holds the smallest short string of both and ``BESIDE`` bytes
    before or after it, so one of these longer strings is common as well.
    """
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    rows, keys = [], []
    for low, short, inside, longer, edges in _short_hashes(b"".join(texts), offsets, SHORT, SHORT + BESIDE):
        least = np.minimum.reduceat(short, inside[:-1])
        at = np.flatnonzero(short == np.repeat(least, np.diff(inside)))
        row = np.searchsorted(inside, at, side="right") - 1
        for start in (at - inside[row], at - inside[row] - BESIDE):
            fits = (start >= 0) & (start < np.diff(edges)[row])
            keys.append(longer[edges[row[fits]] + start[fits]])
            rows.append(low + row[fits])
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    several = np.minimum.reduceat(rows, first) < np.maximum.reduceat(rows, first)
    marked = np.zeros(len(texts), dtype=bool)
    marked[rows[np.repeat(several, np.diff(np.append(first, len(keys))))]] = True
    return marked


def _smallest_holders(texts: list[bytes], low: np.ndarray) -> np.ndarray:
    """For every full-length string of every text, the smallest ``low`` of the texts with it."""
    text = np.frombuffer(bytes([BREAK]).join(texts) + bytes([BREAK]), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    strings = sizes - LENGTH + 1
    edges = np.cumsum(strings) - strings
    at = np.arange(strings.sum()) - np.repeat(edges - starts, strings)
    holder = np.full(len(text), NO_ID)
    holder[at] = np.repeat(low, strings)
    array = suffix_array(text)
    group = np.flatnonzero(~repeats_before(text, array, LENGTH)[array])
    least = np.minimum.reduceat(holder[array], group)
    holder[array] = np.repeat(least, np.diff(np.append(group, len(array))))
    return holder[at]


def _holders(table: pa.Table) -> pa.Table:
    """For every string of every stretch, the smallest document that holds it."""
    distinct: dict[bytes, int] = {}
    low: list[int] = []
    messages = []
    unpack = zstandard.ZstdDecompressor()
    for block, text, sizes, holders in zip(table["block"].to_pylist(), table["text"],
                                           table["sizes"], table["low"], strict=True):
        text = unpack.decompress(text.as_buffer())
        ends = np.cumsum(unpacked(sizes.as_buffer())).tolist()
        own = []
        for a, b, holder in zip([0, *ends], ends, unpacked(holders.as_buffer()).tolist()):
            k = distinct.setdefault(text[a:b], len(distinct))
            if k == len(low):
                low.append(holder)
            elif holder < low[k]:
                low[k] = holder
            own.append(k)
        messages.append((block, own))
    texts, low = list(distinct), np.array(low, dtype=np.int64)
    strings = np.array([len(t) - LENGTH + 1 for t in texts])
    edges = np.concatenate([[0], np.cumsum(strings)])
    holder = np.repeat(low, strings)
    marked = _may_repeat(texts)
    if marked.any():
        holder[np.repeat(marked, strings)] = _smallest_holders(
            [t for t, m in zip(texts, marked) if m], low[marked])
    shard = packed(np.array([table["shard"][0].as_py()]))
    rows = [(block, shard, packed(np.concatenate([holder[edges[k]:edges[k + 1]] for k in own])))
            for block, own in messages]
    blocks, shards, lows = zip(*rows)
    return pa.table([pa.array(blocks, pa.int64()), pa.array(shards, pa.binary()),
                     pa.array(lows, pa.binary())], names=["block", "keys", "low"])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: what stays of each text's UTF-8 bytes.

    A byte goes if it lies in a 50-byte string that also starts in a document
    with a smaller ``doc_id``, as judged on the input; ``n_spans`` counts the
    removed runs.  A null text is empty.  Documents with a null id stay whole,
    and equal ids do not precede each other.
    """
    blocks = text_blocks(docs)
    shards = shard_count(blocks)

    def start(block: Block):
        keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for low, hashes, inside in _short_hashes(block.text, block.offsets):
            mark = sampled(hashes, inside, LENGTH - SHORT + 1)
            keys.append(hashes[mark])
            ids.append(np.repeat(block.ids[low:low + len(inside) - 1], np.diff(inside))[mark])
        keys += list(_text_keys(block))
        ids += [block.ids, block.ids]
        known = np.concatenate(ids) != NO_ID
        yield from sent(block, np.concatenate(keys)[known], np.concatenate(ids)[known], shards)

    shared = answers(first_messages(blocks, start)).checkpoint()

    def meet(block: Block, keys, holders):
        press = zstandard.ZstdCompressor(level=3)
        rows, _, _, shard, place, texts = _distinct(block, keys, _copies(block, keys, holders),
                                                    SPLIT * shards)
        for s, own in texts.items():
            low = np.full(len(own), NO_ID)
            np.minimum.at(low, place[shard == s], block.ids[rows[shard == s]])
            yield (s, block.number, press.compress(b"".join(own)), packed(np.array([len(t) for t in own])),
                   packed(low))

    holders = with_answers(blocks, shared, meet, STRETCHES).groupBy("shard") \
        .applyInArrow(_holders, "block long, keys binary, low binary")

    def cut(block: Block, replies: list[dict]):
        first = [r for r in replies if r["first"]]
        keys = np.concatenate([np.zeros(0, np.uint64), *(unpacked(r["keys"], np.uint64) for r in first)])
        low = np.concatenate([np.zeros(0, np.int64), *(unpacked(r["low"]) for r in first)])
        order = np.argsort(keys, kind="stable")
        copies = _copies(block, keys[order], low[order])
        rows, begins, counts, shard, place, texts = _distinct(block, keys[order], copies, SPLIT * shards)
        change = np.zeros(len(block.text) + LENGTH + 1, np.int32)
        for reply in replies:
            if reply["first"]:
                continue
            s = int(unpacked(reply["keys"])[0])
            low = unpacked(reply["low"])
            strings = np.array([len(t) - LENGTH + 1 for t in texts[s]])
            edges = np.cumsum(strings) - strings
            own = np.flatnonzero(shard == s)
            many = counts[own]
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            gone = low[np.repeat(edges[place[own]], many) + step] \
                < np.repeat(block.ids[rows[own]], many)
            at = (np.repeat(begins[own], many) + step)[gone]
            np.add.at(change, at, 1)
            np.add.at(change, at + LENGTH, -1)
        stays = (np.cumsum(change)[:len(block.text)] == 0) & ~np.repeat(copies, np.diff(block.offsets))
        for i, doc_id in enumerate(block.named):
            a, b = block.offsets[i], block.offsets[i + 1]
            own = stays[a:b]
            text = block.text[a:b]
            removed = int(len(own) - np.count_nonzero(own))
            spans = int(np.count_nonzero(np.diff(np.concatenate([[True], own]).astype(np.int8)) < 0))
            if removed:
                text = np.frombuffer(text, np.uint8)[own].tobytes()
            yield doc_id, text, len(own), removed, spans

    replies = shared.withColumn("first", F.lit(True)).unionByName(holders.withColumn("first", F.lit(False)))
    names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found_rows = right.select(["keys", "low", "first"]).to_pylist()
        rows = [r for row in left.to_pylist() for r in cut(Block(row), found_rows)]
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
