"""Nearest neighbours by cross-polytope hashing.

A vector is scaled to unit length and turned by a fast pseudo-rotation (three
rounds of random signs and a Hadamard transform); its hash is the signed axis
that it then lies nearest to.  Several tables use different rotations, each
query also looks into the next-best cells of every table, and everything found
there is ranked by its exact distance on the original vectors.

The number of cells follows the number of vectors, so cells keep their size.
More cells part more neighbours, so the number of probed cells is doubled until
a sample of the queries, compared with all vectors, finds its true neighbours.
Crowded cells are split over tasks, and a query that finds fewer neighbours than
asked for is compared with all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimpath.session import shared_dir

# Vectors hashed at once; memory grows with this times the probed cells.
HASHED_ROWS = 256


@dataclass(frozen=True)
class NeighbourConfig:
    """Bounds of the search.

    ``cell`` vectors lie in a cell on average; ``part`` is the most that one
    task compares.  Each query looks into at least ``probes`` cells of a table,
    and into as many as let ``sample`` queries find the share ``recall`` of
    their neighbours.
    """

    k: int = 10
    tables: int = 16
    probes: int = 8
    cell: int = 256
    part: int = 20_000
    sample: int = 200
    recall: float = 0.95


def _hadamard(x: np.ndarray) -> np.ndarray:
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                     axis=2).reshape(x.shape)
        step *= 2
    return x / np.sqrt(x.shape[1])


def cells(vectors: np.ndarray, table: int, bits: int, probes: int) -> np.ndarray:
    """The ``probes`` best cell numbers of each vector in one table, best first.

    Each polytope gives up to log2(2 * dimensions) bits; the last one uses as
    many axes as the remaining bits need.
    """
    size = 1 << int(np.ceil(np.log2(max(vectors.shape[1], 2))))
    unit = np.zeros((len(vectors), size))
    unit[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    codes, losses = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    random = np.random.default_rng([table, size])
    while bits > 0:
        own = min(bits, size.bit_length())
        turned = unit
        for _ in range(3):
            turned = _hadamard(turned * random.choice([-1.0, 1.0], size))
        axes = turned[:, :1 << (own - 1)]
        sides = np.concatenate([axes, -axes], axis=1)
        loss = (sides.max(axis=1)[:, None] - sides) ** 2
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        codes = ((codes[:, :, None] << own) + best[:, None, :]).reshape(len(vectors), -1)
        losses = (losses[:, :, None] + np.take_along_axis(loss, best, 1)[:, None, :]) \
            .reshape(len(vectors), -1)
        keep = np.argsort(losses, axis=1, kind="stable")[:, :probes]
        codes, losses = (np.take_along_axis(x, keep, 1) for x in (codes, losses))
        bits -= own
    return codes


def _by_length(batch: pa.RecordBatch):
    """The rows of each vector length, with their vectors as a matrix."""
    sizes = np.array([len(v) for v in batch["vector"]])
    for size in np.unique(sizes):
        part = batch.take(pa.array(np.flatnonzero(sizes == size)))
        yield int(size), part, part["vector"].flatten().to_numpy().reshape(len(part), size).astype(float)


def _true_neighbours(vectors: DataFrame, queries: DataFrame,
                     cfg: NeighbourConfig) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sampled queries and their nearest other vectors among all, as pairs of equal length."""
    asked = [np.array(r.vector) for r in
             queries.orderBy(F.xxhash64("ids"), "ids").limit(cfg.sample).collect()]
    numbers = {size: [i for i, v in enumerate(asked) if len(v) == size] for size in set(map(len, asked))}

    def run(batches):
        best = {}
        for batch in batches:
            for size, _, own in _by_length(batch):
                if size not in numbers:
                    continue
                wanted = np.stack([asked[i] for i in numbers[size]])
                gaps = (wanted ** 2).sum(axis=1)[:, None] + (own ** 2).sum(axis=1) - 2 * wanted @ own.T
                near = np.argsort(gaps, axis=1)[:, :cfg.k + 1]
                gaps, there = np.take_along_axis(gaps, near, 1), own[near]
                if size in best:
                    gaps = np.concatenate([best[size][0], gaps], axis=1)
                    there = np.concatenate([best[size][1], there], axis=1)
                    near = np.argsort(gaps, axis=1)[:, :cfg.k + 1]
                    gaps, there = np.take_along_axis(gaps, near, 1), np.take_along_axis(there, near[..., None], 1)
                best[size] = gaps, there
        for size, (gaps, there) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(numbers[size], gaps.shape[1])), pa.array(gaps.ravel()),
                 pa.array(list(there.reshape(-1, size)), pa.list_(pa.float32()))],
                ["query", "gap", "vector"])

    order = Window.partitionBy("query").orderBy("gap", "vector")
    nearest = vectors.select("vector").mapInArrow(run, "query long, gap double, vector array<float>") \
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= cfg.k + 1).collect()
    found: dict[int, list[np.ndarray]] = {}
    for row in sorted(nearest, key=lambda r: (r.query, r.n)):
        own = found.setdefault(row.query, [])
        if len(own) < cfg.k and not np.array_equal(row.vector, asked[row.query]):
            own.append(np.array(row.vector))
    return [(asked[i], v) for i, own in found.items() for v in own]


def probes_needed(pairs: list[tuple[np.ndarray, np.ndarray]], bits: int, cfg: NeighbourConfig) -> int:
    """How many cells of each table a query must probe to find the wanted share of ``pairs``."""
    def share(probes: int) -> float:
        hits = 0
        for size in {len(q) for q, _ in pairs}:
            queries, own = (np.stack(x) for x in zip(*(p for p in pairs if len(p[0]) == size)))
            queries, place = np.unique(queries, axis=0, return_inverse=True)
            met = np.zeros(len(own), dtype=bool)
            for table in range(cfg.tables):
                probed = cells(queries, table, bits, probes)[place.ravel()]
                met |= (probed == cells(own, table, bits, 1)).any(axis=1)
            hits += met.sum()
        return hits / max(len(pairs), 1)

    probes = cfg.probes
    while pairs and probes < 1 << bits and share(probes) < cfg.recall:
        probes *= 2
    return probes


def _in_cells(vectors: DataFrame, bits: int, tables: int, probes: int) -> DataFrame:
    """``vectors(ids, vector)`` once for every table and probed cell."""
    def run(batches):
        for batch in batches:
            for size, part, own in _by_length(batch):
                for low in range(0, len(part), HASHED_ROWS):
                    some = part.slice(low, HASHED_ROWS)
                    for table in range(tables):
                        found = cells(own[low:low + HASHED_ROWS], table, bits, probes)
                        again = some.take(pa.array(np.repeat(np.arange(len(some)), found.shape[1])))
                        name = pa.array([f"{size}.{table}"] * len(again))
                        yield pa.RecordBatch.from_arrays(
                            [name, pa.array(found.ravel()), again["ids"], again["vector"]],
                            ["table", "cell", "ids", "vector"])

    return vectors.select("ids", "vector").mapInArrow(
        run, "table string, cell long, ids array<long>, vector array<float>")


def _compared(index: DataFrame, probes: DataFrame, cfg: NeighbourConfig) -> DataFrame:
    """The best ``k`` of each query within each shared cell, by exact distance."""
    key = ["table", "cell"]

    def parts(rows, name):
        return rows.groupBy(*key).agg(F.ceil(F.count("*") / cfg.part).cast("int").alias(name))

    # Hashed on the side of the sizes: copies of a query's vector compress so well that Spark
    # would take all queries for small and collect them to broadcast them.
    sizes = parts(index, "index_parts").join(parts(probes, "query_parts").hint("merge"), key).hint("shuffle_hash")
    own = F.expr("pmod(xxhash64(ids), index_parts)").cast("int")
    left = index.join(sizes, key).select(
        *key, own.alias("i"), F.explode(F.expr("sequence(0, query_parts - 1)")).alias("q"), "ids", "vector")
    right = probes.join(sizes, key).select(
        *key, F.explode(F.expr("sequence(0, index_parts - 1)")).alias("i"),
        F.expr("pmod(xxhash64(ids), query_parts)").cast("int").alias("q"), "ids", "vector")

    def nearest(there: pa.Table, asked: pa.Table) -> pa.Table:
        queries, found, scores = [], [], []
        if len(there) and len(asked):
            def matrix(t):
                flat = t["vector"].combine_chunks().flatten().to_numpy()
                return flat.reshape(len(t), -1).astype(np.float64)
            vectors, ids = matrix(there), there["ids"].to_pylist()
            for query, vector in zip(asked["ids"].to_pylist(), matrix(asked), strict=True):
                distance = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
                most = min(cfg.k, len(distance) - 1)
                near = np.flatnonzero(distance <= np.partition(distance, most)[most])
                pairs = sorted((distance[i], v) for i in near for v in ids[i] if v != query[0])[:cfg.k]
                queries += query * len(pairs)
                scores += [p[0] for p in pairs]
                found += [p[1] for p in pairs]
        return pa.table({"query_id": pa.array(queries, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    group = [*key, "i", "q"]
    return left.groupBy(*group).cogroup(right.groupBy(*group)) \
        .applyInArrow(nearest, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame,
                       cfg: NeighbourConfig = NeighbourConfig()) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other vectors of each query.

    Both tables have ``vec_id`` and ``embedding``; the score is the Euclidean
    distance in double precision, and ties go to the smaller id.  Vectors that
    are null, zero, or hold null or non-finite components take no part, and
    only vectors of equal length are compared.  Equal vectors are indexed once
    with their smallest ids, of which no query can need more than ``k + 1``.
    """
    shared_dir(vectors.sparkSession)
    sound = F.expr("vec_id is not null and exists(embedding, x -> x <> 0) and forall(embedding, "
                   "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (vectors.where(sound).select("vec_id", F.col("embedding").alias("vector")).distinct()
                .withColumn("place", place).where(F.col("place") <= cfg.k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))).checkpoint()
    asked = queries.where(sound).select(F.array("vec_id").alias("ids"), F.col("embedding").alias("vector")) \
        .distinct()
    bits = int(np.ceil(np.log2(max(distinct.count() / cfg.cell, 1))))

    def search(own: DataFrame, bits: int, tables: int, probes: int) -> DataFrame:
        found = _compared(_in_cells(distinct, bits, tables, 1),
                          _in_cells(own, bits, tables, probes), cfg) \
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= cfg.k) \
            .select("query_id", "rank", "vec_id", "score")

    if not bits:
        return search(asked, 0, 1, 1)
    probes = probes_needed(_true_neighbours(distinct, asked, cfg), bits, cfg)
    found = search(asked, bits, cfg.tables, probes).checkpoint()
    done = found.where(F.col("rank") == cfg.k).select(F.array("query_id").alias("ids"))
    short = asked.join(done.hint("merge"), "ids", "left_anti").checkpoint()
    if short.isEmpty():
        return found
    return found.join(short.select(F.col("ids")[0].alias("query_id")).hint("merge"), "query_id", "left_anti") \
        .unionByName(search(short, 0, 1, 1))
