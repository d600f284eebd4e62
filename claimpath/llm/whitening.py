"""Embedding whitening from covariances found by polarisation.

The covariance of two dimensions follows from variances alone: that of their sum,
less their own two, halved.  Each task adds up the squares of every dimension and
of every sum of two dimensions, Spark adds up the tasks' totals, and the driver
gets one number for each pair of dimensions, whatever the number of vectors.

Vectors are turned into whole numbers and centred on the whole number next to the
mean before squaring; what that misses of the mean is taken off exactly.  So all
sums are exact, and the covariance matrix is exact up to its last rounding.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole-number grid that vectors are put on: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000

# Rows squared at once; with LARGEST, the greatest centred entry, their sum fits a 64-bit number.
ROWS, LARGEST = 1 << 10, 1 << 25

SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


@dataclass(frozen=True)
class Whitening:
    """Means, axes and shares of variance of the fitted vectors.

    The mean of dimension ``i`` is ``centre[i] + rest[i] / n``.  A row of ``axes``
    is an eigenvector over the square root of its eigenvalue.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: vectors without null or non-finite entries, as whole numbers.

    Entries too large for a whole number of 64 bits count as not finite.
    """
    sound = F.expr("embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null "
                   "and not isnan(x) and abs(x) < 1e15)")
    return vectors.where(sound).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    z = x - centre
    # Far outliers are squared as Python's unbounded numbers.
    return z if np.abs(z).max(initial=0) <= LARGEST else z.astype(object)


def _squares(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums of squared centred entries: of single dimensions on the diagonal, of sums of two beside it."""
    size = len(centre)

    def run(batches):
        total = np.zeros((size, size), object)
        for batch in batches:
            whole = _matrix(batch["x"])
            for low in range(0, len(whole), ROWS):
                z = _centred(whole[low:low + ROWS], centre)
                for i in range(size):
                    total[i, i] += int((z[:, i] ** 2).sum())
                    total[i, i + 1:] += ((z[:, i:i + 1] + z[:, i + 1:]) ** 2).sum(axis=0).astype(object)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(int(t)) for t in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = vectors.select("x").mapInArrow(run, "i int, j int, total decimal(38,0)") \
        .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((size, size), object)
    for row in sums:
        total[row.i, row.j] = int(row.total)
    return total


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fits the whitening on all rows of :func:`sound_vectors`; ``None`` if there are none.

    All vectors must be of one length.  Directions without variance are no
    components, so there may be fewer than ``components``.
    """
    size = F.size("x")
    shape = vectors.agg(F.count(F.lit(1)).alias("n"), F.min(size).alias("low"), F.max(size).alias("high")).first()
    if not shape.n:
        return None
    if shape.low != shape.high:
        raise ValueError(f"vectors have {shape.low} to {shape.high} dimensions; whiten each length on its own")
    n = shape.n
    sums = vectors.agg(*[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(shape.low)]).first()
    sums = np.array([int(s) for s in sums], object)
    centre = (2 * sums + n) // (2 * n)
    rest = sums - n * centre
    squares = _squares(vectors, centre.astype(np.int64))
    # n * (sum of squares) - (sum) ** 2 is n * n times a variance, without rounding.
    single = n * np.diag(squares) - rest ** 2
    scaled = np.diag(single)
    i, j = np.triu_indices(len(centre), 1)
    both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
    scaled[i, j] = scaled[j, i] = (both - single[i] - single[j]) // 2
    covariance = np.array([[v / n ** 2 for v in row] for row in scaled], float)
    values, vectors_ = np.linalg.eigh(covariance)
    values, vectors_ = values[::-1], vectors_[:, ::-1]
    some = values[:components] > max(values[0], 0) * len(centre) * np.finfo(float).eps
    values = values[:components][some]
    axes = vectors_[:, :components][:, some].T / np.sqrt(values)[:, None]
    error = np.abs(axes @ covariance @ axes.T - np.eye(len(axes))).max(initial=0)
    return Whitening(n, centre.astype(np.int64), rest.astype(np.int64), axes,
                     values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whitened(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row for every vector of :func:`sound_vectors` and component, numbered from 1.

    ``whitened`` is the centred vector along the component, scaled to variance 1,
    and ``explained`` the component's share of all variance.  ``deviation`` is the
    vector's squared distance from the mean, times ``n`` squared and exact; it is
    null where a 64-bit number cannot hold it.  ``identity_error`` is how far the
    covariance of the whitened vectors is from the identity matrix, at most.
    """
    if model is None:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    count = len(model.axes)

    def run(batches):
        for batch in batches:
            whole = _matrix(batch["x"])
            for low in range(0, len(whole), ROWS):
                z = whole[low:low + ROWS] - model.centre
                centred = z - model.rest / model.n
                # Numbers of 64 bits wrap around, so the sum is exact if the true one fits.
                deviation = ((model.n * z - model.rest) ** 2).sum(axis=1)
                fits = (centred ** 2).sum(axis=1) * float(model.n) ** 2 < 2.0 ** 63 * (1 - 1e-9)
                rows = len(z)

                def each(values, kind):
                    return pa.array(np.repeat(values, count), kind)

                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].slice(low, rows).take(each(np.arange(rows), pa.int64())),
                     pa.array(np.tile(np.arange(1, count + 1), rows), pa.int32()),
                     each(np.full(rows, model.n), pa.int64()),
                     pa.array(np.repeat(deviation, count), pa.int64(), mask=np.repeat(~fits, count)),
                     pa.array((centred @ model.axes.T).ravel()),
                     pa.array(np.tile(model.explained, rows)),
                     each(np.full(rows, model.identity_error), pa.float64())],
                    [field.split()[0] for field in SCHEMA.split(", ")])

    return vectors.select("vec_id", "x").mapInArrow(run, SCHEMA)
