"""Whitening of embeddings: leading principal components, scaled to unit variance.

Each partition keeps the eigendecomposition of its vectors' scatter and updates it by one
centred vector at a time; the new eigenvalues are the roots of a secular equation. The
spectra of partitions are merged by the same updates, and a last pass over the data
(Rayleigh-Ritz) removes what rounding has left. Only a table of dimensions squared ever
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lodgelens.llm.storage import stored

#: Steps of the embeddings' grid in a unit: entries are rounded down to whole steps.
STEPS = 256
#: Tasks that merge the spectra of partitions before the last one does.
MERGERS = 16


def add_direction(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(v, v)``.

    Directions that ``v`` hardly touches keep theirs, and equal eigenvalues are turned so
    that ``v`` touches only one of them; the rest solve the secular equation by bisection.
    """
    order = np.argsort(values)
    values, vectors = values[order], vectors[:, order]
    z = v @ vectors
    scale = values[-1] + z @ z
    for i in np.flatnonzero(np.diff(values) <= 1e-14 * scale):
        length = np.hypot(z[i], z[i + 1])
        if length > 0:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, length
    live = np.flatnonzero(z * z > 1e-28 * scale)
    if not len(live):
        return values, vectors
    poles, weights = values[live], z[live] ** 2
    width = np.diff(poles, append=poles[-1] + weights.sum())
    # Each root is measured from the pole nearer to it, so that small distances stay exact.
    with np.errstate(divide="ignore"):
        nearer_next = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(1) < 0
    nearer_next[-1] = False
    origin = np.where(nearer_next, poles + width, poles)
    low, high = np.where(nearer_next, -width / 2, 0), np.where(nearer_next, 0, width)
    from_origin = poles - origin[:, None]
    for _ in range(70):
        root = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (weights / (from_origin - root[:, None])).sum(1) < 0
        low, high = np.where(below, root, low), np.where(below, high, root)
    root = np.where(nearer_next, low, high)
    distance = from_origin - root[:, None]
    # The vector for which these roots are exact; it keeps the eigenvectors at right angles.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1)
    tiny = np.finfo(float).tiny
    exact = np.exp((np.log(np.abs(distance) + tiny).sum(0) - np.log(np.abs(apart) + tiny).sum(0)) / 2) * np.sign(z[live])
    turn = exact / np.where(distance == 0, tiny, distance)
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    vectors[:, live] = vectors[:, live] @ turn.T
    values[live] = origin + root
    return values, vectors


def add_vectors(spectrum: np.ndarray, count: float, mean: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A spectrum with ``count`` more vectors, given by their mean and by rows with their scatter.

    A spectrum is one flat array: count, mean, eigenvalues and eigenvectors of the scatter.
    """
    d = len(mean)
    old, values, vectors = spectrum[1:d + 1], spectrum[d + 1:2 * d + 1], spectrum[2 * d + 1:].reshape(d, d)
    total = spectrum[0] + count
    for row in (*rows, (mean - old) * np.sqrt(spectrum[0] * count / total)):
        if row.any():
            values, vectors = add_direction(values, vectors, row)
    return np.concatenate([[total], old + (mean - old) * (count / total), np.maximum(values, 0), vectors.ravel()])


def merge_spectra(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The spectrum of the vectors of both."""
    d = int(np.sqrt(len(a))) - 1
    values, vectors = b[d + 1:2 * d + 1], b[2 * d + 1:].reshape(d, d)
    return add_vectors(a, b[0], b[1:d + 1], np.sqrt(values)[:, None] * vectors.T)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _reduced(rows: DataFrame, summary: Callable[[np.ndarray], np.ndarray],
             merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Summarise blocks of vectors and merge the summaries, first where they are, then in two steps."""
    def merged(summaries: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = next(summaries, None)
        if total is not None:
            for one in summaries:
                total = merge(total, one)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["state"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(summary(_matrix(b)) for b in batches if b.num_rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(np.frombuffer(s.as_py()) for b in batches for s in b["state"])

    parts = rows.mapInArrow(first, "state binary").repartition(MERGERS).mapInArrow(again, "state binary")
    return np.frombuffer(parts.coalesce(1).mapInArrow(again, "state binary").first()["state"])


def _block_spectrum(x: np.ndarray) -> np.ndarray:
    """The spectrum of a block of vectors.

    Its triangular factor has the scatter of all its vectors in at most one row per
    dimension, so these rows are added in place of the vectors.
    """
    d, mean = x.shape[1], x.mean(0)
    nothing = np.concatenate([np.zeros(2 * d + 1), np.eye(d).ravel()])
    return add_vectors(nothing, len(x), mean, np.linalg.qr(x - mean, "r"))


def _scatter(rows: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum of the outer products of the centred vectors' coordinates in ``basis``."""
    def of_block(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return (y.T @ y).ravel()

    return _reduced(rows, of_block, np.add).reshape(basis.shape[1], -1)


def on_grid(vector: str) -> F.Column:
    """A vector's entries in whole grid steps; NULL if it is NULL or has a NULL or non-finite entry."""
    sound = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def whiten(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row per vector and leading component, with the vector's whitened coordinate.

    The components are fitted to the distinct vectors on a grid of ``1 / STEPS``. Vectors
    that are NULL or hold a NULL or non-finite entry are left out, as are those whose
    length isn't the most frequent one; repeated rows all return. Components in which the
    vectors don't differ don't count, so equal vectors give no rows. Other columns are dropped.

    ``n`` counts the fitted vectors, ``deviation`` is the exact squared distance from
    their mean times ``n`` squared (NULL above the range of a long), ``explained`` is the
    component's share of the variance, and ``identity_error`` tells how far the whitened
    vectors' covariance is from the identity.
    """
    rows = df.select(F.col(vec_id).alias("vec_id"), on_grid(vector).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct().withColumn("d", F.size("x")), "embeddings")
    sizes = distinct.where("d > 0").groupBy("d").count().orderBy(F.desc("count"), F.desc("d")).first()
    d, n = sizes or (0, 0)
    fit = distinct.where(F.col("d") == d).select("x")
    entry = F.col("entry").cast("decimal(38,0)")
    sums = [int(r["total"]) for r in fit.select(F.posexplode("x").alias("i", "entry")).groupBy("i").agg(
        F.sum(entry).alias("total")).orderBy("i").collect()]
    mean = np.array([s / n for s in sums])
    values, basis = np.zeros(0), np.zeros((d, 0))
    if n > 1:
        start = _reduced(fit, _block_spectrum, merge_spectra)[2 * d + 1:].reshape(d, d)
        values, turn = np.linalg.eigh(_scatter(fit, mean, start) / n)
        values, basis = values[::-1], (start @ turn)[:, ::-1]
    explained = values / max(values.sum(), np.finfo(float).tiny)
    k = int((explained[:components] > 1e-12).sum())
    basis = basis[:, :k] / np.sqrt(values[:k])
    error = float(np.abs(_scatter(fit, mean, basis) / n - np.eye(k)).max()) if k else 0.0

    def deviations(x: np.ndarray) -> list[int | None] | np.ndarray:
        largest = max(abs(int(x.min())), abs(int(x.max()))) * n + max(map(abs, sums))
        if largest ** 2 * d < 1 << 63:
            return ((x * n - np.array(sums)) ** 2).sum(1)
        exact = ((x.astype(object) * n - np.array(sums, object)) ** 2).sum(1)
        return [v if v < 1 << 63 else None for v in exact]

    id_type = df.schema[vec_id].dataType

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if k and batch.num_rows:
                x, m = _matrix(batch), batch.num_rows
                each = np.repeat(np.arange(m), k)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(each)).cast(to_arrow_type(id_type)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                    pa.array(deviations(x), pa.int64()).take(pa.array(each)), pa.array(((x - mean) @ basis).ravel()),
                    pa.array(np.tile(explained[:k], m)), pa.array(np.full(m * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == d).mapInArrow(
        project, f"vec_id {id_type.simpleString()}, component int, n long, deviation long, whitened double, "
                 "explained double, identity_error double")
