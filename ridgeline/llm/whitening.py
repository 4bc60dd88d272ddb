"""Whiten embeddings: decorrelated components of unit variance, strongest first.

Each task keeps the eigenvalues and eigenvectors of the scatter it has seen. A block of vectors
is centred and reduced to a triangular factor of the same scatter; every row of that factor, and
the shift of the mean, is then a rank-one update: the new eigenvalues are the roots of the secular
equation, after directions that the update leaves alone are set aside (deflation). The spectra of
the tasks are combined by further rank-one updates, in rounds of bounded groups. The covariance is
last taken once more in the basis so found and diagonalised there, which gives the final
eigenvectors to double precision whatever rounding the updates gathered.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import settled
from ridgeline.sources.tables import table_path

#: Results of at most ``tasks / GROUPS[0]`` tasks meet in one group of the first round.
GROUPS = (1024, 32, 1)
EPSILON = np.finfo(float).eps


@dataclass
class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of the scatter about the mean of ``n``
    whole-numbered vectors with the sums ``total``."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def update(self, step: np.ndarray) -> None:
        """Add the outer product of ``step`` with itself to the scatter."""
        values, vectors = self.values, self.vectors
        z = vectors.T @ step
        scale = max(values[-1], z @ z)
        if scale == 0:
            return
        # Among equal eigenvalues the basis is free: turn it so that one vector takes all of z.
        starts = np.flatnonzero(np.diff(values, prepend=-np.inf) > 8 * EPSILON * scale)
        for start, stop in zip(starts, [*starts[1:], len(values)]):
            length = np.linalg.norm(z[start:stop])
            if stop - start > 1 and length > 0:
                mirror = z[start:stop].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                vectors[:, start:stop] -= 2 * np.outer(vectors[:, start:stop] @ mirror, mirror)
                z[start:stop] -= 2 * (z[start:stop] @ mirror) * mirror
                z[start : stop - 1] = 0
        live = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > 8 * EPSILON * scale)
        if len(live):
            values[live], turn = secular_roots(values[live], z[live])
            vectors[:, live] = vectors[:, live] @ turn
            order = np.argsort(values, kind="stable")
            self.values, self.vectors = values[order], vectors[:, order]

    def add(self, other: Spectrum) -> None:
        """Take in another part of the vectors, one eigenvector of its scatter after the other."""
        if self.n and other.n:
            shift = self.total / self.n - other.total / other.n
            self.update(shift * np.sqrt(self.n / (self.n + other.n) * other.n))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        self.n += other.n
        self.total = self.total + other.total

    def add_block(self, block: np.ndarray) -> None:
        """Take in whole-numbered vectors, one a row."""
        total = block.sum(axis=0)
        factor = np.linalg.qr(block - total / len(block), mode="r")
        lengths = np.linalg.norm(factor, axis=1)
        directions = np.divide(factor, lengths[:, None], where=lengths[:, None] > 0, out=np.zeros_like(factor))
        self.add(Spectrum(len(block), total, lengths**2, directions.T))


def secular_roots(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(values) + z z', for distinct ascending ``values`` and z
    without zeros.

    The k-th root of 1 + sum(z^2 / (values - x)) lies between the k-th value and the next one.
    It is found by halving, as a distance from the nearer of the two so that no digits cancel.
    """
    last = values[-1] + z @ z
    gaps = np.diff(np.append(values, last))
    middle = values + gaps / 2
    left = 1 + (z**2 / (values - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    origin = np.where(left, values, np.append(values[1:], last))
    distance = values - origin[:, None]
    low = np.where(left, 0.0, -gaps / 2)
    high = np.where(left, np.where(np.arange(len(z)) < len(z) - 1, gaps / 2, gaps), 0.0)
    for _ in range(60):
        x = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 + (z**2 / (distance - x[:, None])).sum(axis=1) >= 0
        low, high = np.where(above, low, x), np.where(above, x, high)
    x = np.where(left, high, low)
    to_root = distance - x[:, None]
    # The z for which these roots are exact makes the eigenvectors orthogonal.
    between = values[:, None] - values + np.eye(len(z))
    fitted = np.exp((np.log(np.abs(to_root)).sum(axis=0) - np.log(np.abs(between)).sum(axis=1)) / 2)
    turn = (np.copysign(fitted, z) / to_root).T
    return origin + x, turn / np.linalg.norm(turn, axis=0)


def combined(parts: DataFrame, add: Callable) -> object:
    """Combine one pickled ``state`` a row by ``add(a, b)``, in rounds of bounded groups.

    Each state has a size fixed by the vectors' length; only the last one reaches the driver.
    """
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        states = map(pickle.loads, rows.sort_values("part")["state"])
        whole = next(states)
        for state in states:
            whole = add(whole, state)
        return pd.DataFrame({"part": [rows["part"].min()], "state": [pickle.dumps(whole)]})

    for groups in GROUPS:
        parts = parts.groupBy((F.col("part") % groups).alias("group")).applyInPandas(merge, "part int, state binary")
    row = parts.first()
    return None if row is None else pickle.loads(row["state"])


def _per_task(rows: DataFrame, summarise: Callable[[Iterator[np.ndarray]], object]) -> DataFrame:
    """One pickled state for each task that has vectors, from an iterator over its blocks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = (_matrix(batch["x"]) for batch in batches if len(batch))
        state = summarise(blocks)
        if state is not None:
            yield pd.DataFrame({"state": [pickle.dumps(state)]})

    return rows.select("x").mapInPandas(run, "state binary").select(F.spark_partition_id().alias("part"), "state")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<i8").reshape(len(column), -1)


def _add_spectra(a: Spectrum, b: Spectrum) -> Spectrum:
    a.add(b)
    return a


def _products(project: np.ndarray, centre: np.ndarray) -> Callable:
    """Sum of the outer products of the centred vectors, in the basis ``project``."""
    def summarise(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        total = None
        for block in blocks:
            turned = (block - centre) @ project
            total = turned.T @ turned + (0 if total is None else total)
        return total
    return summarise


@dataclass
class Whitening:
    """Principal components of ``n`` vectors with the sums ``total``: the share of the variance
    that each explains, the projection that whitens, and how far the whitened vectors'
    covariance is from the identity."""

    n: int
    total: np.ndarray
    explained: np.ndarray
    projection: np.ndarray
    identity_error: float


def whole_numbers(vectors: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the packed vector in whole steps of 1/``steps``, moved by ``offset``.

    Vectors that are NULL, or hold NULL or non-finite components, are left out, and so are those
    of another length than most. Repeated rows all stay.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    rows = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["x"] = [np.asarray(x, dtype="<i8").tobytes() for x in batch["x"]]
            yield batch

    stepped = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + offset)
    return settled(
        rows.where(F.size("embedding") == (common["n"] if common else 0))
        .select("vec_id", stepped.alias("x")).mapInPandas(pack, "vec_id long, x binary")
    )


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """The strongest ``components`` of the vectors ``x``; fewer if they vary in fewer directions.

    NULL for an empty table.
    """
    def spectrum(blocks: Iterator[np.ndarray]) -> Spectrum | None:
        whole = None
        for block in blocks:
            whole = whole or Spectrum.empty(block.shape[1])
            whole.add_block(block)
        return whole

    rough = combined(_per_task(rows, spectrum), _add_spectra)
    if rough is None:
        return None
    centre = rough.total / rough.n
    inner = combined(_per_task(rows, _products(rough.vectors, centre)), np.add) / rough.n
    values, turn = np.linalg.eigh(inner)
    kept = [k for k in range(len(values))[::-1] if values[k] > 1e-12 * values[-1]][:components]
    projection = rough.vectors @ turn[:, kept] / np.sqrt(values[kept])
    whitened = combined(_per_task(rows, _products(projection, centre)), np.add) / rough.n
    error = float(np.abs(whitened - np.eye(len(kept))).max(initial=0.0))
    return Whitening(rough.n, rough.total, values[kept] / values.sum(), projection, error)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Add ``deviation``, the exact squared distance from the mean times n squared, and
    ``whitened``, the vector's components, to each row of ``vec_id`` and ``x``."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["x"]) if len(batch) else np.zeros((0, len(model.total)), dtype=np.int64)
            away = model.n * x - model.total
            if (away.astype(float) ** 2).sum(axis=1).max(initial=0) > 2.0**62:
                raise OverflowError("the squared deviation does not fit a long")
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "deviation": (away**2).sum(axis=1),
                "whitened": list((x - model.total / model.n) @ model.projection),
            })

    return rows.mapInPandas(apply, "vec_id long, deviation long, whitened array<double>")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, one a row."""
    rows = whole_numbers(spark.read.parquet(table_path(tables_dir, "embeddings")))
    model = fit_whitening(rows)
    if model is None:
        model = Whitening(0, np.zeros(1, dtype=np.int64), np.zeros(0), np.zeros((1, 0)), 0.0)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (
        whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
            "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
