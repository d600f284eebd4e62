"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised, ended with a separator token and cut only when they
exceed a whole sequence.  Which lengths share a sequence is decided on the
length histogram alone, which has at most one entry per possible length:

1. patterns of two to four lengths that fill a sequence exactly are enumerated;
2. non-negative least squares fits repeat counts of the patterns to the
   histogram, and the counts are rounded down;
3. what is left over is packed best fit, longest first, also by counts.

The outcome is a list of runs ("the next 812 pieces of length 640 go to
sequences 5,000 onward at offset 1,408").  Spark numbers the pieces of each
length and every piece looks up its place, so nothing but the histogram and the
runs passes through the driver.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimpath.session import shared_dir

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
# Stands for itself wherever a text contains it.
ADDED_TOKENS = {"<|endoftext|>": 50256}
BUCKETS = 1024
# How the vocabulary's texts are split before merges apply.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
         r"""|\s+(?!\S)|\s+""")


def default_ranks_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, ranks_file: str | None = None,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every piece of every document.

    ``ids`` holds little-endian unsigned 32-bit token ids.  A null or empty
    text is the separator alone.  Documents over ``capacity`` tokens are cut
    into full pieces, the first of which may be shorter.  ``ranks_file`` is
    read where this function is called and sent along with the job, as is the
    tokenizer file (``.json``) beside it.
    """
    ranks_file = ranks_file or default_ranks_file()
    with open(ranks_file, "rb") as lines, open(f"{os.path.splitext(ranks_file)[0]}.json") as whole:
        table, vocabulary = lines.read(), whole.read()

    def run(batches):
        import tiktoken
        from tokenizers import Tokenizer
        slower_tokenizer = cache(lambda: Tokenizer.from_str(vocabulary))

        def token_ids(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:      # about a million white-space characters in a row
                return np.array(slower_tokenizer().encode(text, add_special_tokens=False).ids)

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, table.splitlines())}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                     special_tokens=ADDED_TOKENS)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    ids = np.append(token_ids(text.as_py() or "").astype("<u4"), np.uint32(SEPARATOR))
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(doc_id.as_py(), k, a, b - a, ids[a:b].astype("<u4").tobytes())
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                              pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def exact_patterns(present: np.ndarray, capacity: int, spread: int = 6) -> np.ndarray:
    """Patterns of two to four present lengths that sum to ``capacity``, zero-padded.

    Each length leads a pattern with its complement, and a few whose further
    members are spread evenly over the lengths that still fit.
    """
    there = np.zeros(capacity + 1, dtype=bool)
    there[present] = True
    found = set()
    for lead in present[::-1]:
        room = capacity - int(lead)
        if room and there[room]:
            found.add(tuple(sorted((int(lead), room, 0, 0), reverse=True)))
        for second in np.unique(np.linspace(1, max(room - 1, 1), spread).astype(int)):
            for third in {0, (room - second) // 2, (room - second) // 3}:
                rest = room - second - third
                members = [m for m in (int(lead), int(second), int(third), int(rest)) if m]
                if rest > 0 and len(members) > 2 and there[members].all():
                    found.add(tuple(sorted(members + [0] * (4 - len(members)), reverse=True)))
    return np.array(sorted(found, reverse=True), dtype=np.int64).reshape(-1, 4)


def fitted_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least-squares repeat counts, by multiplicative updates."""
    inside = patterns > 0

    def used(counts):
        return np.bincount(patterns.ravel(), (inside * counts[:, None]).ravel(), len(histogram))

    def seen(values):
        return (values[patterns] * inside).sum(axis=1)

    target = seen(histogram.astype(float))
    counts = np.full(len(patterns), histogram.sum() / max(1, inside.sum()))
    for _ in range(steps):
        counts *= target / np.maximum(seen(used(counts)), 1e-9)
    return counts


def packing_runs(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Runs ``(length, pieces, first sequence, offset)`` that place all counted pieces."""
    left = histogram.astype(np.int64).copy()
    runs: list[tuple[int, int, int, int]] = []
    sequences = int(left[capacity])
    if sequences:
        runs.append((capacity, sequences, 0, 0))
        left[capacity] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        fitted = np.floor(fitted_counts(patterns, left)).astype(np.int64)
        for k in np.argsort(-fitted, kind="stable"):
            lengths, repeats = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            times = int(min(fitted[k], (left[lengths] // repeats).min()))
            if times <= 0:
                continue
            offset = 0
            for length in patterns[k][patterns[k] > 0]:
                runs.append((int(length), times, sequences, offset))
                offset += int(length)
                left[length] -= times
            sequences += times
    open_runs: dict[int, list[tuple[int, int]]] = {}     # free space: (first sequence, count)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            space = min((s for s in open_runs if s >= length), default=None)
            if space is None:
                fresh = -(-count // (capacity // length))
                open_runs[space := capacity] = [(sequences, fresh)]
                sequences += fresh
            first, many = open_runs[space].pop()
            if not open_runs[space]:
                del open_runs[space]
            take = min(many, count)
            if take < many:
                open_runs.setdefault(space, []).append((first + take, many - take))
            runs.append((length, take, first, capacity - space))
            if space > length:
                open_runs.setdefault(space - length, []).append((first, take))
            count -= take
    return np.array(runs, dtype=np.int64).reshape(-1, 4)


def placed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no gaps, no overlap, few sequences.

    ``pieces`` has a ``length`` from 1 to ``capacity``; equal rows are
    interchangeable, and an empty table stays empty.  The pieces are written to
    the shared checkpoint folder once, so a lost executor cannot number them
    differently.
    """
    shared_dir(pieces.sparkSession)
    columns = pieces.columns
    fixed = pieces.withColumn("_bucket", F.expr(
        f"pmod(xxhash64({', '.join(f'`{c}`' for c in columns)}), {BUCKETS})")).checkpoint()
    counts = fixed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = n
    runs = packing_runs(histogram, capacity)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    begins = np.concatenate([[0], np.cumsum(runs[:, 1])])
    before = np.concatenate([[0], np.cumsum(histogram)])[:-1]

    def place(batches):
        for batch in batches:
            rank = before[batch["length"].to_numpy()] + batch["_rank"].to_numpy()
            run = np.searchsorted(begins, rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(runs[run, 2] + rank - begins[run]),
                 pa.array(runs[run, 3])], [*columns, "sequence_id", "offset"])

    bases = counts.select("length", "_bucket", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")).alias("_base"))
    inside = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*columns))
    ranked = fixed.withColumn("_row", inside).join(bases, ["length", "_bucket"]) \
        .select(*columns, (F.col("_base") + F.col("_row") - 1).alias("_rank"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
