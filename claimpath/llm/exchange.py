"""Finding strings that several documents share, block by block.

Documents travel in blocks of a few megabytes.  A block sends each string hash
once, with the smallest and largest document that holds it, to the shard that
the hash selects; the shard answers every block with the hashes that several
documents hold and their smallest holder.  However many documents share a
string, it costs one entry per block, and shards and blocks grow in number, not
in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.llm.words import slices, text_buffer
from claimpath.session import shared_dir

BLOCK_BYTES = 1 << 22
SHARD_BYTES = 1 << 24          # of text per shard
NO_ID = np.iinfo(np.int64).max

SENT = "shard int, block long, keys binary, low binary, span binary"
ANSWER = "block long, keys binary, low binary"


def packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed with equal-ranking bytes side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpacked(data, kind=np.int64) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view(kind).ravel()


class Block:
    """Documents of one block: ids (``NO_ID`` for null), byte offsets and text."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.named = row["ids"]
        self.ids = np.array([NO_ID if i is None else i for i in self.named], dtype=np.int64)
        self.offsets = np.frombuffer(row["offsets"], np.int64)
        self.text = zstandard.ZstdDecompressor().decompress(row["text"], max_output_size=1 << 31)

    def texts(self) -> pa.Array:
        return pa.Array.from_buffers(pa.large_string(), len(self.ids),
                                     [None, pa.py_buffer(self.offsets), pa.py_buffer(self.text)])


def text_blocks(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` as compressed blocks in the shared checkpoint folder.

    A document longer than a block is a block of its own.
    """
    shared_dir(docs.sparkSession)

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for low, high in slices(offsets, BLOCK_BYTES):
                own = data[offsets[low]:offsets[high]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([batch["doc_id"][low:high].to_pylist()],
                                                  pa.list_(pa.int64())),
                     pa.array([(offsets[low:high + 1] - offsets[low]).tobytes()], pa.binary()),
                     pa.array([press.compress(own.tobytes())], pa.binary()),
                     pa.array([len(own)])], ["block", "ids", "offsets", "text", "size"])
                number += 1

    return docs.select("doc_id", "text").mapInArrow(
        run, "block long, ids array<long>, offsets binary, text binary, size long").checkpoint()


def shard_count(blocks: DataFrame) -> int:
    return 1 + int((blocks.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES)


def sent(block: Block, keys: np.ndarray, ids: np.ndarray, shards: int) -> Iterator[tuple]:
    """Rows that tell each shard which keys the block's documents hold."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    low, high = np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
    keys = keys[first]
    shard = (keys >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(edges)):
        own = order[edges[k]:edges[k + 1]]
        yield int(k), block.number, packed(keys[own]), packed(low[own]), packed(high[own] - low[own])


def _answered(table: pa.Table) -> pa.Table:
    """Per block, the keys that several documents hold, with their smallest holder."""
    parts = [unpacked(k.as_buffer(), np.uint64) for k in table["keys"]]
    keys = np.concatenate(parts)
    low = np.concatenate([unpacked(x.as_buffer()) for x in table["low"]])
    high = low + np.concatenate([unpacked(x.as_buffer()) for x in table["span"]])
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], np.diff(keys[order]) != 0])
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(low[order], first)
    several = least < np.maximum.reduceat(high[order], first)
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    ends = np.cumsum([len(p) for p in parts])
    rows = []
    for block, own, end in zip(table["block"].to_pylist(), parts, ends, strict=True):
        mine = group[end - len(own):end]
        keep = several[mine]
        rows.append((block, packed(own[keep]), packed(least[mine[keep]])))
    blocks, keys_out, lows = zip(*rows)
    return pa.table([pa.array(blocks, pa.int64()), pa.array(keys_out, pa.binary()),
                     pa.array(lows, pa.binary())], names=["block", "keys", "low"])


def answers(messages: DataFrame) -> DataFrame:
    return messages.groupBy("shard").applyInArrow(_answered, ANSWER)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in
                      (part.split() for part in ddl.split(", "))])


def first_messages(blocks: DataFrame, make: Callable[[Block], Iterator[tuple]],
                   ddl: str = SENT) -> DataFrame:
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield from _table(list(make(Block(row))), _schema(ddl)).to_batches()

    return blocks.mapInArrow(run, ddl)


def with_answers(blocks: DataFrame, replies: DataFrame,
                 make: Callable[[Block, np.ndarray, np.ndarray], Iterator[tuple]],
                 ddl: str) -> DataFrame:
    """Rows that ``make`` derives from each block and its sorted shared keys and holders."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        keys = np.concatenate([np.zeros(0, np.uint64),
                               *(unpacked(k.as_buffer(), np.uint64) for k in right["keys"])])
        low = np.concatenate([np.zeros(0, np.int64), *(unpacked(x.as_buffer()) for x in right["low"])])
        order = np.argsort(keys, kind="stable")
        rows = [r for row in left.to_pylist() for r in make(Block(row), keys[order], low[order])]
        return _table(rows, _schema(ddl))

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(run, ddl)


def found(keys: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is among the sorted ``shared`` ones, and where."""
    if not len(shared):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
    return shared[at] == keys, at


def _sliding(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over ``width`` values from each place on; the last places see fewer."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        if step < len(out):
            out[:-step] = combine(out[:-step], out[step:].copy())
        have += step
    return out


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` neighbouring hashes from each place on."""
    return _sliding(hashes, width, np.minimum)


def sampled(hashes: np.ndarray, edges: np.ndarray, width: int) -> np.ndarray:
    """Marks the smallest hash of every ``width`` neighbours within a row.

    The choice depends on the neighbours only, so equal strings of that extent
    have equal marks wherever they lie.  ``edges`` are the rows' offsets.
    """
    if not len(hashes):
        return np.zeros(0, dtype=bool)
    least = smallest(hashes, width)
    room = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(hashes))
    least[room < width] = 0
    most = _sliding(least[::-1], width, np.maximum)[::-1]
    return (hashes == most) & (most > 0)
