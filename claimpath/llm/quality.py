"""Text quality scores from a factorisation machine.

Features are hashed words, structure statistics (capitals, digits, symbols,
repetition, word and line lengths) and the text's size.  Each feature has a
weight and a short vector; the product of two vectors is the weight of the
pair.  All pairs are summed in linear time, since the sum of all products is
half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.llm.words import text_buffer, words

STATISTICS = 12


@dataclass(frozen=True)
class QualityConfig:
    """Hashed word features, vector length, and bounds of the fit.

    The model is fitted on at most ``sample_rows`` labelled texts, drawn by a
    hash of their id.
    """

    buckets: int = 1 << 15
    rank: int = 6
    sample_rows: int = 6000
    epochs: int = 12
    rate: float = 0.08
    decay: float = 1e-5


@dataclass(frozen=True)
class QualityModel:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    buckets: int


def _kinds() -> np.ndarray:
    table = np.zeros((256, 4), dtype=bool)
    table[65:91, 0] = True                                   # capitals
    table[48:58, 1] = True                                   # digits
    table[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 2] = True
    table[10, 3] = True                                      # line ends
    return table


def features(texts: pa.Array, buckets: int):
    """Slices of rows as ``(first row, row offsets, feature numbers, values)``.

    Word features have unit length per text.  The statistics follow at numbers
    from ``buckets`` on; empty and null texts have only these.
    """
    data, offsets = text_buffer(texts)
    kinds = _kinds()
    for part in words(texts, fold_case=True):
        rows = len(part.rows) - 1
        counts = np.diff(part.rows)
        owner = np.repeat(np.arange(rows), counts)
        found, times = np.unique(owner * buckets + (part.hashes % np.uint64(buckets)).astype(np.int64),
                                 return_counts=True)
        whose = found // buckets
        norm = np.sqrt(np.bincount(whose, times.astype(float) ** 2, rows))
        distinct = np.bincount(whose, minlength=rows)
        most = np.zeros(rows)
        np.maximum.at(most, whose, times)
        begin, end = offsets[part.first], offsets[part.first + rows]
        sums = np.concatenate([np.zeros((1, 4), np.int32),
                               np.cumsum(kinds[data[begin:end]], axis=0, dtype=np.int32)])
        edges = offsets[part.first:part.first + rows + 1] - begin
        capital, digit, symbol, line = (sums[edges[1:]] - sums[edges[:-1]]).T
        size, n = np.diff(edges), np.maximum(counts, 1)
        length = np.maximum(size, 1)
        dense = np.stack([np.ones(rows), np.log1p(size) / 10, np.log1p(counts) / 8,
                          size / n / 10, capital / length * 3, digit / length * 5,
                          symbol / length * 5, distinct / n, most / n, line / n,
                          np.log1p(counts / (line + 1)) / 5, (counts == 0).astype(float)], axis=1)
        starts = np.searchsorted(whose, np.arange(rows + 1)) + STATISTICS * np.arange(rows + 1)
        numbers = np.empty(starts[-1], np.int64)
        values = np.empty(starts[-1], np.float32)
        at = np.arange(len(found)) + STATISTICS * whose
        numbers[at], values[at] = found % buckets, times / norm[whose]
        tail = (starts[1:, None] - STATISTICS + np.arange(STATISTICS))
        numbers[tail], values[tail] = buckets + np.arange(STATISTICS), dense
        yield part.first, starts, numbers, values


def _logits(bias, weights, vectors, starts, numbers, values):
    """Score before the logistic function, and the summed vectors, of each row."""
    scaled = vectors[numbers] * values[:, None]
    total = np.add.reduceat(scaled, starts[:-1])
    squares = np.add.reduceat((scaled ** 2).sum(axis=1), starts[:-1])
    linear = np.add.reduceat(weights[numbers] * values, starts[:-1])
    return bias + linear + ((total ** 2).sum(axis=1) - squares) / 2, total


def drawn_labels(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows ``doc_id, label`` with labels 0 and 1, by the smallest hashes of the ids.

    Only ids below a limit, about twice as many as asked for, are ranked, so what
    reaches the ranking task does not grow with the table.
    """
    known = labels.where("label in (0, 1)").select("doc_id", "label")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    limit = int(min(2 * rows / max(known.count(), 1), 1) * (1 << 40))
    return known.where(place < limit).orderBy(place, "doc_id", "label").limit(rows).distinct()


def fit(docs: DataFrame, labels: DataFrame, cfg: QualityConfig = QualityConfig()) -> QualityModel:
    """Fits the machine on the texts of ``docs`` that ``labels`` marks 0 or 1, by Adagrad steps.

    The sample is drawn from the labels alone and sent to the texts, which are
    not shuffled.  Other labels and null labels are not used.  Without any labels
    every text scores 0.5.
    """
    drawn = drawn_labels(labels, cfg.sample_rows)

    def run(batches):
        for batch in batches:
            for first, starts, numbers, values in features(batch["text"], cfg.buckets):
                rows = len(starts) - 1
                places = pa.array(starts.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(first, rows), batch["doc_id"].slice(first, rows),
                     pa.ListArray.from_arrays(places, pa.array(numbers.astype(np.int32))),
                     pa.ListArray.from_arrays(places, pa.array(values))],
                    ["label", "doc_id", "numbers", "values"])

    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id") \
        .select(F.col("label").cast("int").alias("label"), "doc_id", "text") \
        .mapInArrow(run, "label int, doc_id long, numbers array<int>, values array<float>") \
        .toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    random = np.random.default_rng(11)
    size = cfg.buckets + STATISTICS
    weights = np.zeros(size, np.float32)
    vectors = random.normal(0, 0.05, (size, cfg.rank)).astype(np.float32)
    bias = 0.0
    if not len(sample):
        return QualityModel(bias, weights, vectors * 0, cfg.buckets)
    labels = sample["label"].to_numpy()
    rows = [(n.values.to_numpy(), v.values.to_numpy())
            for n, v in zip(sample["numbers"], sample["values"], strict=True)]
    seen_w, seen_v = np.full(size, 1e-6, np.float32), np.full((size, cfg.rank), 1e-6, np.float32)
    for _ in range(cfg.epochs):
        order = random.permutation(len(rows))
        for low in range(0, len(order), 64):
            part = order[low:low + 64]
            starts = np.concatenate([[0], np.cumsum([len(rows[i][0]) for i in part])])
            numbers = np.concatenate([rows[i][0] for i in part])
            values = np.concatenate([rows[i][1] for i in part])
            logit, total = _logits(bias, weights, vectors, starts, numbers, values)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[part]) / len(part)
            each = np.repeat(error, np.diff(starts)).astype(np.float32) * values
            own = vectors[numbers]
            slope = each[:, None] * (np.repeat(total, np.diff(starts), axis=0) - own * values[:, None])
            names, where = np.unique(numbers, return_inverse=True)
            step_w = np.bincount(where, each) + cfg.decay * weights[names]
            step_v = np.stack([np.bincount(where, slope[:, k]) for k in range(cfg.rank)], axis=1) \
                + cfg.decay * vectors[names]
            seen_w[names] += step_w ** 2
            seen_v[names] += step_v ** 2
            weights[names] -= cfg.rate * step_w / np.sqrt(seen_w[names])
            vectors[names] -= cfg.rate * step_v / np.sqrt(seen_v[names])
            bias -= cfg.rate * float(error.sum())
    return QualityModel(bias, weights, vectors, cfg.buckets)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every text, null and empty ones included."""
    def run(batches):
        for batch in batches:
            for first, starts, numbers, values in features(batch["text"], model.buckets):
                logit, _ = _logits(model.bias, model.weights, model.vectors, starts, numbers, values)
                score = 1 / (1 + np.exp(-np.clip(logit.astype(float), -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(score)), pa.array(score)],
                    ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
