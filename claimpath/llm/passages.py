"""Removal of word passages that an earlier document already has, by level-wise doubling.

A window is a number of consecutive words.  Windows of half the length are
looked up first: only where all of them repeat in other documents can a window
of twice the length repeat, so only those places go on to the next length,
until the full length is reached or nothing is left.  On the first level a
sample is enough that has at least one short window inside every full one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.llm.exchange import (NO_ID, SENT, Block, answers, first_messages, found, sampled, sent,
                                    shard_count, smallest, text_blocks, with_answers)
from claimpath.llm.words import words

WINDOW = 13


def levels(window: int, first: int = 7) -> list[int]:
    """Window lengths, each at most twice the one before, ending with ``window``."""
    out = [window]
    while out[0] > first:
        out.insert(0, -(-out[0] // 2))
    return out


def _after_sample(part, size: int, shared_keys, shorter: int, window: int):
    """Places for windows of ``size`` words inside a full window whose smallest short one repeats."""
    hashes, edges = part.windows(size)
    short, short_edges = part.windows(shorter)
    full = part.windows(window)[1]
    row = np.repeat(np.arange(len(full) - 1), np.diff(full))
    start = np.arange(full[-1]) - full[row]
    least = smallest(short, window - shorter + 1)[start + short_edges[row]]
    change = np.zeros(len(hashes) + 1, np.int64)
    begin = (start + edges[row])[found(least, shared_keys)[0]]
    np.add.at(change, begin, 1)
    np.add.at(change, begin + window - size + 1, -1)
    return hashes, np.repeat(np.arange(len(edges) - 1), np.diff(edges)), np.cumsum(change)[:-1] > 0


def _after_level(part, size: int, shared_keys, shorter: int):
    """Places for windows of ``size`` words all of whose shorter windows repeat."""
    hashes, edges = part.windows(size)
    short, short_edges = part.windows(shorter)
    before = np.concatenate([[0], np.cumsum(~found(short, shared_keys)[0])])
    row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    start = np.arange(len(hashes)) - edges[row] + short_edges[row]
    return hashes, row, before[start + size - shorter + 1] == before[start]


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: texts without passages of earlier documents.

    A word goes if a window over it also starts in a document with a smaller
    ``doc_id``; all windows are judged on the input.  Words are runs of
    characters other than space and 0x09-0x0D and are compared as they are.
    What stays keeps its own white space, and an untouched text is returned as
    it was.  A null text becomes empty.  Documents with a null id stay whole,
    and equal ids do not precede each other.
    """
    blocks = text_blocks(docs)
    shards = shard_count(blocks)
    lengths = levels(window)

    def start(block: Block):
        keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in words(block.texts()):
            hashes, edges = part.windows(lengths[0])
            mark = sampled(hashes, edges, window - lengths[0] + 1)
            keys.append(hashes[mark])
            ids.append(np.repeat(block.ids[part.first:part.first + len(edges) - 1],
                                 np.diff(edges))[mark])
        known = np.concatenate(ids) != NO_ID
        yield from sent(block, np.concatenate(keys)[known], np.concatenate(ids)[known], shards)

    def extend(shorter: int, size: int, sampled_before: bool):
        def run(block: Block, shared_keys, _):
            keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for part in words(block.texts()):
                hashes, row, open_ = _after_sample(part, size, shared_keys, shorter, window) \
                    if sampled_before else _after_level(part, size, shared_keys, shorter)
                keys.append(hashes[open_])
                ids.append(block.ids[part.first + row[open_]])
            known = np.concatenate(ids) != NO_ID
            yield from sent(block, np.concatenate(keys)[known], np.concatenate(ids)[known], shards)
        return run

    def cut(block: Block, shared_keys, holders):
        for part in words(block.texts()):
            hashes, edges = part.windows(window)
            repeated, at = found(hashes, shared_keys)
            row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            own = block.ids[part.first + row]
            if len(holders):
                repeated &= (holders[at] < own) & (own != NO_ID)
            begin = np.arange(len(hashes)) - edges[row] + part.rows[row]
            change = np.zeros(len(part.hashes) + 1, np.int64)
            np.add.at(change, begin[repeated], 1)
            np.add.at(change, begin[repeated] + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed = np.concatenate([[0], np.cumsum(gone)])
            for i in range(len(part.rows) - 1):
                low, high = part.rows[i], part.rows[i + 1]
                a, b = block.offsets[part.first + i], block.offsets[part.first + i + 1]
                count = int(removed[high] - removed[low])
                text = block.text[a:b]
                if count:
                    turns = np.flatnonzero(np.diff(np.concatenate([[True], gone[low:high], [True]])))
                    edge = np.append(part.starts[low:high], b)[turns]
                    text = b"".join(block.text[x:y] for x, y in zip(edge[::2], edge[1::2]))
                yield block.named[part.first + i], text.decode(), int(high - low), count

    messages = first_messages(blocks, start)
    for k in range(1, len(lengths)):
        messages = with_answers(blocks, answers(messages), extend(lengths[k - 1], lengths[k], k == 1),
                                SENT)
    return with_answers(blocks, answers(messages), cut,
                        "doc_id long, text string, n_words long, n_removed long")


def squeezed(text):
    """The words of a text joined by single spaces."""
    return F.regexp_replace(F.btrim(text, F.lit(" \t\n\v\f\r")), r"[ \t\n\x0B\f\r]+", " ")
