"""Whitening of embeddings: rotate and scale them so that their components are uncorrelated with variance 1.

The covariance is added up by Spark and split on the driver by spectral
division: the polar factor of the covariance less a shift is 1 on all
eigenvectors above the shift and -1 on those below, which gives a projector on
each side.  Both sides are split again until single components are left.  The
polar factor comes from QDWH, dynamically weighted Halley steps with QR, of which
six are enough for any matrix in double precision.  Size and time on the driver
depend on the length of the vectors, not on the number of rows.

Rows with an unusable vector take no part (``vectors.usable``); repeated rows all
count.  Components without variance beyond rounding have no whitened values and
are left out; so a table of one row, or of equal rows, has no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.vectors import matrix, usable

_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix without eigenvalue 0: its eigenvalues become 1 and -1."""
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS
    for _ in range(12):
        gap = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + gap)
        weight = root + np.sqrt(8 - 4 * gap + 8 * (2 - low**2) / (low**2 * root)) / 2
        inner = (weight - 1) ** 2 / 4
        outer = weight + inner - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(outer) * x, np.eye(n)]))
        last, x = x, inner / outer * x + (weight - inner / outer) / np.sqrt(outer) * (q[:n] @ q[n:].T)
        x = (x + x.T) / 2
        low = min(1, low * (weight + inner * low**2) / (1 + outer * low**2))
        if 1 - low < 10 * _EPS and np.linalg.norm(x - last) < np.cbrt(_EPS):
            break
    return x


def _halves(a: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenvectors above and below a shift; None if all eigenvalues are equal."""
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if spread <= noise:
        return None
    # The mean lies between the eigenvalues, but may be one of them; then a shift nearby parts them.
    best = None
    for step in (0, 0.01, -0.01, 0.1, -0.1, 0.003, -0.003):
        above = (polar_factor(a - (middle + step * spread) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if not 0 < k < n:
            continue
        basis = above @ np.random.default_rng(n).normal(size=(n, k))
        for _ in range(2):
            basis = above @ np.linalg.qr(basis)[0]
        whole = np.linalg.qr(basis, mode="complete")[0]
        left = np.linalg.norm(whole[:, k:].T @ a @ whole[:, :k])
        if best is None or left < best[0]:
            best = left, whole[:, :k], whole[:, k:]
        if left <= noise:
            break
    return best and best[1:]


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    n = len(covariance)
    noise = 4 * n * _EPS * np.linalg.norm(covariance)
    todo, values, vectors = [np.eye(n)] if n else [], [], [np.zeros((n, 0))]
    while todo:
        basis = todo.pop()
        inner = basis.T @ covariance @ basis
        halves = _halves((inner + inner.T) / 2, noise) if basis.shape[1] > 1 else None
        if halves:
            todo += [basis @ half for half in halves]
        else:
            values.append(np.diag(inner))
            vectors.append(basis)
    values, vectors = np.concatenate([np.zeros(0), *values]), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _added(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``terms`` of all vectors: each task adds its batches to one array, and Spark the tasks' arrays by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = terms(matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    added = rows.select("vector").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, added.collect()))])


def _covariance(rows: DataFrame, n: int, of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Covariance with divisor n of vectors that ``of`` has centred."""
    return _added(rows, lambda x: (c := of(x)).T @ c).reshape(width, width) / n if n else np.zeros((0, 0))


@dataclass
class Whitener:
    """Fitted on ``n`` vectors with these sums; whitened = (vector - sums / n) @ turn."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray  # share of the whole variance, by component

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(1, self.n)) @ self.turn


def fit(rows: DataFrame, most: int = 32) -> Whitener:
    """Find up to ``most`` components of the column ``vector``, those of the greatest variance first."""
    added = _added(rows, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = (int(added[-1]), added[:-1]) if len(added) else (0, added)
    covariance = _covariance(rows, n, lambda x: x - sums / n, len(sums))
    values, vectors = components(covariance)
    # What rounding leaves of a component without variance: it grows with the distance of the vectors from 0.
    noise = len(sums) * _EPS * max(np.trace(covariance), _EPS * float(sums @ sums) / max(1, n) ** 2)
    kept = np.flatnonzero(values > noise)[:most]
    return Whitener(n, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / max(values.sum(), noise))


def whiten(rows: DataFrame, model: Whitener) -> DataFrame:
    """Add ``whitened``, an array with a value for each component, to rows with a column ``vector``.

    A column ``whitened`` that the rows have already is replaced.
    """
    rows = rows.drop("whitened")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = model(matrix(batch.column("vector")))
                ends = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
                yield batch.append_column("whitened", pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())))

    kinds = ", ".join(f"`{c.replace('`', '``')}` {kind}" for c, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{kinds}, whitened array<double>")


def identity_error(rows: DataFrame, model: Whitener) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest absolute difference of an entry."""
    width = model.turn.shape[1]
    if not width:
        return 0.0
    means = _added(rows, lambda x: model(x).sum(axis=0)) / model.n
    return float(np.abs(_covariance(rows, model.n, lambda x: model(x) - means, width) - np.eye(width)).max())


def whitened_components(rows: DataFrame, most: int = 32) -> tuple[DataFrame, Whitener]:
    """Drop unusable rows, fit on the rest and whiten them; also returns what was fitted."""
    rows = usable(rows.withColumn("vector", F.col("vector").cast("array<double>")))
    model = fit(rows, most)
    return whiten(rows, model), model
