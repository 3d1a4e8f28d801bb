"""Whiten vectors: turn them to the main directions of their covariance and scale each one to variance 1.

The covariance comes from all vectors, centred before they are multiplied. Its eigenvectors are found in
single precision and then corrected in extended precision with the iteration of Ogita and Aishima, which needs
matrix products only. Where eigenvalues stand too close together for that, the directions of such a cluster
are told apart by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

WIDE = np.longdouble
MOST = 2**63 - 1
BLOB, LONG = pa.binary(), pa.int64()
SUMS = pa.schema([("size", LONG), ("n", LONG), ("sums", pa.list_(LONG))])
PARTS = pa.schema([("part", LONG), ("cells", BLOB)])


def _clusters(values: np.ndarray, near: float) -> list[np.ndarray]:
    """Places of eigenvalues that follow one another at most ``near`` apart, for groups of two or more."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1)
    return [g for g in groups if len(g) > 1]


def eigenvectors(matrix: np.ndarray, most_steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and their unit eigenvectors as columns.

    Each step takes the errors ``r`` of the vectors' lengths and angles, and what is left of the matrix beside its
    diagonal in their directions, ``s``, and corrects the vectors by both. The error is squared in each step.
    """
    size, scale = len(matrix), float(np.abs(matrix).max(initial=0)) or 1.0
    a = np.asarray(matrix, WIDE) / WIDE(scale)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(WIDE)
    norm, one = np.linalg.norm(a.astype(float), 2), np.eye(size, dtype=WIDE)
    least, idle, noise = np.inf, 0, size * np.finfo(WIDE).eps * norm + np.finfo(float).tiny
    for _ in range(most_steps):
        r = one - x.T @ x
        s = x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        beside = (s - np.diag(values)).astype(float)
        near = 2 * (np.linalg.norm(beside, 2) + norm * np.linalg.norm(r.astype(float), 2))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > near
        fix = np.where(apart, (s + values * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ fix
        for group in _clusters(values, near):
            own = x[:, group]
            middle = values[group].mean()
            small = own.T @ (a @ own) - middle * (own.T @ own)  # the cluster's own, much smaller differences
            width = np.abs(small).max()
            if width > 0:
                x[:, group] = own @ np.linalg.eigh(((small + small.T) / (2 * width)).astype(float))[1].astype(WIDE)
        error = max(np.abs(r).max(initial=0), (np.abs(beside) / np.maximum(np.abs(gap), noise)).max(initial=0))
        idle = 0 if error < least / 2 else idle + 1  # equal eigenvalues never come apart
        least = min(least, error)
        if least < 1e-17 or idle == 3:
            break
    x = x @ (3 * one - x.T @ x) / 2  # close eigenvalues leave small errors of the angles between their vectors
    values = np.diag(x.T @ (a @ x)) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt(np.einsum("ij,ij->j", x, x))[order]
    return (values[order] * WIDE(scale)).astype(float), x.astype(float)


def _vectors(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _add_up(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of a task's vectors and their sum, for each length of vectors."""
    held: dict[int, tuple[int, np.ndarray]] = {}
    for table in tables:
        sizes = pc.list_value_length(table["vector"])
        for size in pc.unique(sizes).to_pylist():
            own = _vectors(table["vector"].filter(pc.equal(sizes, size)), size) if size else np.empty((0, 0), np.int64)
            n, sums = held.get(size, (0, np.zeros(size, np.int64)))
            held[size] = n + len(own), sums + own.sum(0)
    rows = [(size, n, sums.tolist()) for size, (n, sums) in held.items() if size]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(SUMS)], schema=SUMS)


def _sums(rows: DataFrame) -> tuple[int, list[int]]:
    """How many vectors of the most common length there are, and the exact sum of each of their components."""
    cells = rows.select("vector").mapInArrow(_add_up, from_arrow_schema(SUMS)).select("size", "n", F.posexplode("sums"))
    exact = cells.groupBy("size", "pos").agg(F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    by_size: dict[int, list] = {}
    for row in exact.toLocalIterator():
        by_size.setdefault(row["size"], []).append((row.pos, row.n, int(row.total)))
    if not by_size:
        return 0, []
    found = sorted(max(by_size.values(), key=lambda cells: (cells[0][1], len(cells))))
    return found[0][1], [total for _, _, total in found]


def _deviations(column: pa.ListArray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector less the sum of all, in whole numbers."""
    return _vectors(column, len(sums)) * np.int64(n) - sums


def _covariance(rows: DataFrame, n: int, sums: list[int], slices: int = 64) -> np.ndarray:
    """Sum the products of centred vectors in each task, then slices of the matrix across tasks."""
    size, total = len(sums), np.array(sums, np.int64)

    def multiply(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((size, size))
        for table in tables:
            centred = _deviations(table["vector"], n, total) / n
            cells += centred.T @ centred
        parts = np.array_split(cells.ravel(), slices)
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), LONG), pa.array([p.tobytes() for p in parts], BLOB)], schema=PARTS)

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for table in tables:
            for part, cells in zip(table["part"].to_pylist(), table["cells"].to_pylist(), strict=True):
                held[part] = held.get(part, 0) + np.frombuffer(cells)
        yield pa.RecordBatch.from_arrays([pa.array(held, LONG), pa.array([x.tobytes() for x in held.values()], BLOB)], schema=PARTS)

    schema = from_arrow_schema(PARTS)
    added = rows.select("vector").mapInArrow(multiply, schema).repartition(min(slices, 8), "part").mapInArrow(add, schema)
    parts = {row.part: np.frombuffer(row.cells) for row in added.toLocalIterator()}
    return np.concatenate([parts[i] for i in range(slices)]).reshape(size, size) / n


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones, learned from ``n`` vectors with the component sums ``sums``.

    ``axes`` has a direction in each column, ``variances`` the variance along it, and ``explained`` that
    variance as a share of the whole.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(rows: DataFrame, most: int = 8) -> Whitening | None:
    """Learn the ``most`` main directions of the column ``vector``; without vectors there is nothing to learn."""
    n, sums = _sums(rows)
    if not n:
        return None
    matrix = _covariance(rows.where(F.size("vector") == len(sums)), n, sums)
    values, axes = eigenvectors(matrix)
    whole = float(np.trace(matrix))
    flat = values <= len(sums) * np.finfo(float).eps * whole
    values = np.where(flat, 0, values)[:most]
    return Whitening(n, sums, axes[:, :most], values, values / whole if whole > 0 else np.zeros(len(values)))


def _whiten(found: Whitening, kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    sums, flat = np.array(found.sums, np.int64), found.variances <= 0
    scaled = found.axes / np.sqrt(np.where(flat, np.nan, found.variances))

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            away = _deviations(table["vector"], found.n, sums)
            about = np.square(away.astype(float)).sum(1)
            exact = np.square(away).sum(1).astype(object)
            for i in np.flatnonzero(about > 0.99 * MOST):  # whole numbers of any size decide near the limit
                true = sum((found.n * x - s) ** 2 for x, s in zip(table["vector"][i].as_py(), found.sums, strict=True))
                exact[i] = true if true <= MOST else None
            white = (away / found.n) @ scaled
            cells = pa.array(white.ravel(), pa.float64(), from_pandas=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), cells)
            yield pa.RecordBatch.from_arrays([*(table[c] for c in kept), pa.array(exact.tolist(), LONG), lists], names=[*kept, "deviation", "whitened"])

    return run


def add_whitened(rows: DataFrame, found: Whitening) -> DataFrame:
    """Add ``whitened``, the vector along each direction in units of its standard deviation, and ``deviation``.

    ``deviation`` is the squared distance of ``n`` times the vector from the sum of all, exactly, or null where it
    doesn't fit a long. A direction in which all vectors agree has no scale and gives null.
    """
    kept = [c for c in rows.columns if c not in ("deviation", "whitened")]
    fields = [rows.schema[c] for c in kept]
    added = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    sized = rows.where(F.size("vector") == len(found.sums)).select(*(F.col(f"`{c}`") for c in kept))
    return sized.mapInArrow(_whiten(found, kept), T.StructType([*fields, *added]))


def identity_error(whitened: DataFrame, size: int) -> float:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry."""
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    of = F.col("whitened")
    found = whitened.agg(*(F.covar_pop(of[i], of[j]).alias(f"c{i}_{j}") for i, j in cells)).first()
    return max((abs(c - (i == j)) for (i, j), c in zip(cells, found, strict=True) if c is not None), default=0.0)


def whiten(vectors: DataFrame, most: int = 8, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Each vector along the ``most`` directions of the largest variance, one row for each direction.

    ``vector_column`` holds whole numbers below 2**40 in size. Null vectors and those with nulls are left out, and so
    are vectors that aren't as long as most others, which have no place in the covariance. Repeated rows and rows with a
    null id count like any others. Returns ``id_column``, ``component`` from 1 on, ``n`` (vectors that were learned
    from), ``deviation``, ``whitened``, ``explained`` (the direction's share of the variance) and ``identity_error``.
    An empty table gives no rows.
    """
    vector = F.col(f"`{vector_column}`")
    rows = vectors.where(F.forall(vector, lambda x: x.isNotNull())).select(F.col(f"`{id_column}`").alias("id"), vector.cast("array<long>").alias("vector"))
    found = fit(rows, most)
    if found is None:
        nothing = F.lit(None)
        return rows.limit(0).select(F.col("id").alias(id_column), nothing.cast("int").alias("component"), *(nothing.cast("long").alias(c) for c in ("n", "deviation")),
                                    *(nothing.cast("double").alias(c) for c in ("whitened", "explained", "identity_error")))
    white = add_whitened(rows, found).drop("vector")
    error = identity_error(white, len(found.variances))
    explained = F.array(*(F.lit(float(x)) for x in found.explained))
    each = white.select("id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return each.select(F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation",
                       F.col("value").alias("whitened"), explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
