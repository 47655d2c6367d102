"""Whitening of embeddings: uncorrelated directions of equal variance.

Entries count as whole 256ths, so that sums are exact. Covariances come from
variances alone: that of two dimensions' sum, less those of both, is twice their
covariance. Tasks add up the squared centred values of every dimension and of every
pair's sum; the eigenvectors of the assembled matrix are the directions.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import stored

#: Whole steps per unit of an entry.
STEPS = 256
LARGEST = np.iinfo(np.int64).max


@dataclass
class Whitening:
    """The distribution of ``n`` distinct vectors and its directions of largest variance."""

    n: int
    sums: list[int]
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # one column per eigenvalue
    total: float  # variance of all dimensions together

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x`` less the whole number next to each mean, and ``n`` times what is left of the means."""
        nearest = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        rest = np.array([s - self.n * m for s, m in zip(self.sums, nearest, strict=True)], np.int64)
        return roomy(x - np.array(nearest, np.int64)), rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - sum) squared, per row; null beyond 64 bits."""
        near, rest = self.centred(x)
        squares, products = (near * near).sum(axis=1), (near * rest).sum(axis=1)
        last = sum(int(r) ** 2 for r in rest)
        exact = (self.n**2 * int(a) - 2 * self.n * int(b) + last for a, b in zip(squares, products, strict=True))
        return [d if d <= LARGEST else None for d in exact]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Each row's place along the directions, in standard deviations; NaN along those without variance."""
        near, rest = self.centred(x)
        scale = np.sqrt(np.where(self.values > 0, self.values, np.nan))
        return (near.astype(float) - rest / self.n) @ self.vectors / scale


def roomy(x: np.ndarray) -> np.ndarray:
    """``x``, as Python's integers if sums of its squares could leave 64 bits."""
    return x.astype(object) if x.size and max(abs(int(x.min())), abs(int(x.max()))) >= 1 << 24 else x


def stepped(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries in whole steps; without vectors that are null or hold null or non-finite entries."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return embeddings.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", x.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(vectors: DataFrame, values) -> list[int]:
    """Sum over all rows of the whole numbers that ``values`` makes of a matrix of rows."""

    def add(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + values(matrix(batch.column("x"))).astype(object)
        if not isinstance(total, int):
            held = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), held], ["at", "total"])

    parts = vectors.select("x").mapInArrow(add, "at int, total decimal(38,0)")
    return [int(row["total"]) for row in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariances of the dimensions of ``n`` vectors ``x``, each rounded once from its exact value."""
    fitted, size = Whitening(n, sums, np.zeros(0), np.zeros(0), 0.0), len(sums)

    def squares(x: np.ndarray) -> np.ndarray:
        near, _ = fitted.centred(x)
        found = [(near * near).sum(axis=0)]
        for i in range(size - 1):
            both = near[:, i : i + 1] + near[:, i + 1 :]
            found.append((both * both).sum(axis=0))
        return np.concatenate(found)

    found, (_, rest) = added_up(vectors, squares), fitted.centred(np.zeros((0, size), np.int64))
    rest = [int(r) for r in rest]
    # n squared times the variances: exact, as the values were centred to within half a step.
    own = [n * q - r * r for q, r in zip(found, rest)]
    result = np.diag([v / n**2 for v in own])
    for i, j, q in zip(*np.triu_indices(size, 1), found[size:], strict=True):
        both = n * q - (rest[i] + rest[j]) ** 2
        result[i, j] = result[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return result


def learn_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The directions of largest variance of the vectors ``x`` of a stored table; none without rows.

    The driver gets one number per pair of dimensions, however many rows there are.
    """
    n = vectors.count()
    if not n:
        return None
    sums = added_up(vectors, lambda x: roomy(x).sum(axis=0))
    varying = covariance(vectors, n, sums)
    values, directions = np.linalg.eigh(varying)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    # Variances that rounding alone can make are none.
    values = np.where(values > len(sums) * np.finfo(float).eps * max(values.max(initial=0), 0), values, 0)
    heads = np.abs(directions).argmax(axis=0)
    directions = directions * np.where(directions[heads, range(directions.shape[1])] < 0, -1, 1)
    return Whitening(n, sums, values, directions, float(np.trace(varying)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float | None:
    """How far the whitened vectors' covariances are from 1 for a direction with itself and 0 with others, at most."""
    used = [k for k, value in enumerate(fitted.values) if value > 0]

    def place(batches):
        for batch in batches:
            if len(batch):
                columns = [pa.array(w) for w in fitted.whitened(matrix(batch.column("x"))).T[used]]
                yield pa.RecordBatch.from_arrays(columns, [f"w{k}" for k in used])

    if not used:
        return None
    placed = vectors.select("x").mapInArrow(place, ", ".join(f"w{k} double" for k in used))
    pairs = [(a, b) for a in used for b in used if a <= b]
    found = placed.agg(*[F.covar_pop(f"w{a}", f"w{b}") for a, b in pairs]).first()
    return max(abs(c - (a == b)) for c, (a, b) in zip(found, pairs, strict=True))


WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Rows with finite vectors along the directions of largest variance; one row per input row and direction.

    Each distinct vector counts once for the means and covariances. ``deviation``
    is the squared distance from the mean in units of 1 / ``n`` steps (null if
    beyond 64 bits), ``explained`` the direction's share of all variance. Where
    vectors vary in fewer directions, ``whitened`` is null for the rest; where none
    varies, ``explained`` and ``identity_error`` are null too. Vectors of another length than most distinct
    ones are left out (of lengths as frequent, the largest stays). Rows may share a
    ``vec_id`` or lack one; further columns are left out.
    """
    vectors = stepped(embeddings)
    distinct = stored(vectors.select("x").where(F.size("x") > 0).distinct(), "distinct-vectors")
    common = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not common:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    distinct = distinct.where(F.size("x") == common["size"])
    fitted = learn_whitening(distinct, components)
    error = identity_error(distinct, fitted)
    names = [c.split()[0] for c in WHITENED.split(", ")]

    def place(batches):
        k = len(fitted.values)
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column("x"))
            rows = np.repeat(np.arange(len(x)), k)
            explained = fitted.values / fitted.total if fitted.total > 0 else np.full(k, np.nan)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), fitted.n)),
                pa.array(fitted.deviations(x), pa.int64()).take(pa.array(rows)),
                pa.array(fitted.whitened(x).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x)), from_pandas=True),
                pa.array([error] * len(rows), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return vectors.where(F.size("x") == common["size"]).mapInArrow(place, WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's ``embeddings`` along their four directions of largest variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
