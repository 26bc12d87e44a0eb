"""Whitened principal components of a table of vectors.

Each task keeps the spectrum (eigenvalues and eigenvectors) of the centred
scatter of the rows it has seen and brings it up to date by rank-one updates:
in the basis of the old eigenvectors, the new eigenvalues are the roots of a
secular equation.  A batch of rows is first condensed by QR to at most as many
rows as there are dimensions, and adds one more update for the shift of its
mean.  The spectra of tasks merge by the same updates, a few at a time.

Rounding adds up over many updates, so a second pass projects the exact
covariance of all rows on the basis found (Rayleigh-Ritz), and a third
measures how far the whitened columns are from having unit covariance.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial results merged by one task.
FAN_IN = 16
_SMALL = 1e-14
WHOLE = pa.decimal128(38, 0)


def fixed_point(vector: str, scale: int = 64, offset: int = 1_000_000):
    """The entries as whole numbers floor(scale * entry) + offset; null if the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset))


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of V diag(values) V' + row row'."""
    z = row @ vectors
    size = np.sqrt(z @ z)
    if not size:
        return values, vectors
    scale = max(values[-1], size * size)
    # Deflation: of equal eigenvalues all but one are turned away from the update, and small parts of it are left out.
    vectors = vectors.copy()
    last = -1
    for i in np.flatnonzero(np.abs(z) > _SMALL * size):
        if last >= 0 and values[i] - values[last] <= _SMALL * scale:
            length = np.hypot(z[last], z[i])
            c, s = z[i] / length, z[last] / length
            vectors[:, last], vectors[:, i] = c * vectors[:, last] - s * vectors[:, i], s * vectors[:, last] + c * vectors[:, i]
            z[last], z[i] = 0.0, length
        last = i
    moved = np.flatnonzero(np.abs(z) > _SMALL * size)
    poles, z = values[moved], z[moved]
    gaps = np.diff(np.r_[poles, poles[-1] + z @ z])

    def secular(shifted: np.ndarray, at: np.ndarray) -> np.ndarray:
        return 1 + (z * z / (shifted - at[:, None])).sum(axis=1)

    # One root lies above each pole.  It is found as a distance from the nearer end of its gap.
    upper = secular(poles - poles[:, None], gaps / 2) < 0
    upper[-1] = False
    origin = np.where(upper, np.r_[poles[1:], 0.0], poles)
    shifted = poles - origin[:, None]
    low = np.where(upper, -gaps / 2, 0.0)
    high = np.where(upper, 0.0, np.where(np.arange(len(gaps)) == len(gaps) - 1, gaps, gaps / 2))
    for _ in range(52):
        middle = (low + high) / 2
        below = secular(shifted, middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    away = shifted - ((low + high) / 2)[:, None]
    away = np.where(away == 0, np.finfo(float).tiny, away)
    # The update for which these roots are exact (Loewner's formula) gives orthogonal eigenvectors.
    between = np.where(np.eye(len(poles), dtype=bool), 1.0, poles - poles[:, None])
    exact = np.sqrt(np.abs(np.prod(away / between, axis=0)))
    turned = np.copysign(exact, z) / away
    turned /= np.sqrt((turned * turned).sum(axis=1))[:, None]
    values = values.copy()
    values[moved] = origin + (low + high) / 2
    vectors[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(values)
    return values[order], vectors[:, order]


class Spectrum:
    """Number of rows, their sums, and the eigendecomposition of their centred scatter."""

    def __init__(self, size: int):
        self.n, self.sums = 0, np.zeros(size, np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def merge(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` more rows with these sums, whose centred scatter is that of ``rows``."""
        if self.n:
            shift = (self.sums / self.n - sums / n) * np.sqrt(self.n * (n / (self.n + n)))
            rows = np.vstack([rows, shift])
        self.n, self.sums = self.n + n, self.sums + sums
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def add(self, x: np.ndarray) -> None:
        sums = x.sum(axis=0)
        self.merge(len(x), sums, np.linalg.qr(centred(x, len(x), sums), mode="r"))

    def __iadd__(self, other: Spectrum) -> Spectrum:
        if other.n:
            self.merge(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
        return self


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number rows minus sums / n, without losing digits to a large mean."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _gather(vectors: DataFrame, size: int, start: Callable[[], object], add: Callable[[object, np.ndarray], object]):
    """Fold all vectors into one object: per task with ``add``, then by ``+=``, FAN_IN parts at a time."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start()
        for batch in batches:
            if batch.num_rows:
                total = add(total, _matrix(batch.column(0), size))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "state": [pickle.dumps(total)]})

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        total = start()
        for state in table.column("state").to_pylist():
            total += pickle.loads(state)
        return pa.table({"part": [table.column("part")[0].as_py() // FAN_IN], "state": [pickle.dumps(total)]})

    schema = "part long, state binary"
    states = vectors.select("vector").mapInArrow(fold, schema).checkpoint()
    parts = states.agg(F.max("part")).first()[0] or 0
    while parts:
        states = states.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, schema)
        parts //= FAN_IN
    row = states.select("state").first()
    return pickle.loads(row.state) if row else start()


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened principal components of whole-number vectors (columns ``vec_id`` and ``vector``, ARRAY<BIGINT>).

    One row per vector and component, numbered from 1 by falling variance:
    vec_id, component, n (vectors), deviation, whitened, explained and
    identity_error.  ``whitened`` is the centred vector projected on the
    component, over its standard deviation; ``explained`` is the component's
    share of all variance; ``identity_error`` is the largest entry by which the
    covariance of the whitened columns differs from the identity, the same in
    all rows.  ``deviation`` is the exact sum over dimensions of (n * x - sum)^2.

    Null vectors are left out.  All others must have the same length; where
    lengths differ, the most frequent one counts (the greater of two equally
    frequent ones) and other vectors are left out too.  Repeated rows count
    each time.  A component without variance gives 0 and does not enter the
    error.  Vectors of fewer dimensions than ``components`` have that many.
    Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "vector").where("size(vector) > 0")
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    common = lengths.first()
    size = common["size"] if common else 0
    vectors = vectors.where(F.size("vector") == size)
    kept = min(components, size)

    def add(spectrum: Spectrum, x: np.ndarray) -> Spectrum:
        spectrum.add(x)
        return spectrum

    found = _gather(vectors, size, lambda: Spectrum(size), add) if size else Spectrum(0)
    n, sums = found.n, found.sums
    basis = np.linalg.qr(found.vectors[:, ::-1])[0] if size else found.vectors

    def scatter(x: np.ndarray, onto: np.ndarray) -> np.ndarray:
        projected = centred(x, n, sums) @ onto
        return projected.T @ projected

    whitener, explained, error = np.zeros((size, kept)), np.zeros(kept), 0.0
    if n:
        ritz = _gather(vectors, size, lambda: np.zeros((size, size)), lambda total, x: total + scatter(x, basis)) / n
        values, turned = np.linalg.eigh(ritz)
        values, turned = values[::-1], turned[:, ::-1]
        explained = np.maximum(values, 0)[:kept] / max(np.trace(ritz), np.finfo(float).tiny)
        varied = values[:kept] > _SMALL * size * max(values[0], 0)
        whitener = (basis @ turned)[:, :kept] * np.where(varied, 1 / np.sqrt(np.where(varied, values[:kept], 1)), 0)
        covariance = _gather(vectors, size, lambda: np.zeros((kept, kept)), lambda total, x: total + scatter(x, whitener)) / n
        error = float(np.abs(covariance - np.diag(varied.astype(float))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"), size)
            spread = x * n - sums
            if int(np.abs(spread).max()) ** 2 * size < 1 << 63:
                deviation = pa.array((spread * spread).sum(axis=1)).cast(WHOLE)
            else:
                deviation = pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in spread], WHOLE)
            white = pa.array((centred(x, n, sums) @ whitener).ravel())
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * kept, pa.int32()), white)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, rows], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*(F.lit(float(x)) for x in explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
