"""Whitens embeddings: projects them on their main directions of spread and gives every direction the same spread.

The directions are the leading eigenvectors of the covariance matrix V, which is never formed. A block of vectors Q
goes over the table in passes, each of which returns VQ as the centred XᵀXQ of all tasks together. A Chebyshev
polynomial of V, built by its three-term recurrence from such passes, stays small over the part of the spectrum that
isn't wanted and grows fast above it. After each polynomial the block is made orthonormal (QR) and turned to the best
eigenvectors within it (Rayleigh-Ritz), until VQ differs from Q times its eigenvalues by rounding errors only.

The unwanted part reaches from the smallest eigenvalue of the block down to a bound that the trace of V proves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.llm.tables import checkpointed, read_table
from crashlens.llm.vectors import in_few_tasks, integer_vectors, matrix, summed, usual_length

#: Passes for one polynomial, at most, and how far it may pull the block's vectors apart: more would lose digits.
DEGREE, STRETCH = 12, 18.0
#: Entries are kept as floor(64 * entry) + SHIFT.
SCALE, SHIFT, LARGEST = 64, 1_000_000, 1 << 40


def chebyshev(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, vq: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A polynomial of V times the block: at most 1 in size from `low` to `high`, relative to its value at `top`."""
    centre, half = (high + low) / 2, (high - low) / 2
    first = half / (top - centre)
    factor, before, now = first, q, (vq - centre * q) * (first / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - factor)
        before, now = now, 2 * following / half * (times(now) - centre * now) - factor * following * before
        factor = following
    return now


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], length: int, trace: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of V, falling, and their unit eigenvectors as columns. `times` multiplies by V."""
    width = min(length, 3 * count)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((length, width)))[0]
    vq, best, stalled = times(q), np.inf, 0
    while True:
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        error = np.linalg.norm(vq - q * values, axis=0)[:count].max() / max(values[0], 1e-300)
        stalled = stalled + 1 if error > best / 2 else 0
        best = min(best, error)
        if error < 1e-14 * length or (stalled > 2 and error < 1e-10):
            return values[:count], q[:, :count]
        if stalled > 50:
            raise ArithmeticError(f"the eigenvectors stay uncertain by {best:.1e}")
        # The eigenvalues outside the block add up to what is left of the trace; none can be below `low`.
        outside = length - width
        mean = (trace - values.sum()) / max(outside, 1)
        high = max(values[-1], 1e-9 * values[0])
        low = max(0.0, high - outside * (high - mean)) if mean < high else 0.0
        reach = np.arccosh(max(1.0, (2 * values[0] - high - low) / (high - low))) if high > low else np.inf
        degree = int(np.clip(STRETCH / max(reach, 1e-9), 1, DEGREE))
        q = np.linalg.qr(chebyshev(times, q, vq, min(low, high * (1 - 1e-6)), high, values[0], degree))[0]
        vq = times(q)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exactly: in 64 bits, or in Python's integers where those don't suffice."""
    if len(x) and n * int(np.abs(x).max()) + int(np.abs(sums).max()) >= 1 << 62:
        return x.astype(object) * n - sums.astype(object)
    return x * n - sums


def squares(away: np.ndarray) -> list[int | None]:
    """The sum of squares of each row, NULL if it exceeds 64 bits."""
    if away.dtype != object and (not len(away) or float(np.abs(away).max()) ** 2 * away.shape[1] < 2.0**62):
        return (away * away).sum(1).tolist()
    return [n if (n := sum(int(y) * int(y) for y in row)) < 1 << 63 else None for row in away]


def whiten(rows: DataFrame, id_column: str = "vec_id", column: str = "embedding", count: int = 16) -> DataFrame:
    """One row for each vector and component: the id, component (from 1), n, deviation, whitened, explained, identity_error.

    Entries become x = floor(64 * entry) + 1000000. Mean and covariance are those of the n distinct x vectors, so
    copies don't pull the directions towards them. `deviation` is the sum of (n * x - sum of all x) squared, NULL where that exceeds 64
    bits; `whitened` the centred vector along the component by its standard deviation; `explained` the component's share of
    all variance; `identity_error` how far the covariance of `whitened` is from the identity at most.

    Left out: vectors that are NULL or hold NULL or non-finite entries or entries beyond 2^34, vectors of another length
    than most, and components without variance. So no vectors, or equal ones alone, give no rows. Repeated rows give rows
    each. Other columns are ignored.
    """
    length = usual_length(rows, column)
    vectors = integer_vectors(rows, id_column, column, length, SCALE, LARGEST)
    fit = checkpointed(vectors.select("x").dropDuplicates(["x"]))
    n = fit.count()
    fit = in_few_tasks(fit, n, length)
    sums = summed(fit, length, (length,), lambda x: (x + SHIFT).sum(0), "long") if n else np.zeros(length, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (deviations(x + SHIFT, n, sums) / n).astype(np.float64)

    def times(q: np.ndarray) -> np.ndarray:
        def each(x: np.ndarray) -> np.ndarray:
            y = centred(x)
            return y.T @ (y @ q)

        return summed(fit, length, q.shape, each, "double") / n

    trace = float(summed(fit, length, (1,), lambda x: np.array([(centred(x) ** 2).sum()]), "double")[0]) / n if n else 0.0
    values, directions = leading_eigenvectors(times, length, trace, min(count, length)) if trace else (np.empty(0), np.empty((length, 0)))
    varied = values > values.max(initial=0) * length * 1e-14
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)
    kept = len(values)
    error = float(np.abs(scaled.T @ times(scaled) - np.eye(kept)).max()) if kept else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = deviations(matrix(batch.column("x"), length) + SHIFT, n, sums)
            size = len(away) * kept
            columns = [
                batch.column("id").take(pa.array(np.repeat(np.arange(len(away)), kept))),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(away))),
                pa.array(np.full(size, n)),
                pa.array(squares(away), pa.int64()).take(pa.array(np.repeat(np.arange(len(away)), kept))),
                pa.array(((away / n).astype(np.float64) @ scaled).reshape(-1)),
                pa.array(np.tile(values / trace, len(away)) if kept else np.empty(0)),
                pa.array(np.full(size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([vectors.schema["id"]]).add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    return vectors.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 main components of every embedding, each with the same spread, so that distances weigh them alike."""
    return whiten(read_table(spark, folder, "embeddings"))
