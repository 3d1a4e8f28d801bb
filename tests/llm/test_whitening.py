"""Whitening against the definition, with clustered and flat directions."""

import numpy as np
from pyspark.sql import functions as F

from folioflow.llm import whitening


def rotation(size: int, random: np.random.Generator) -> np.ndarray:
    q = np.linalg.qr(random.standard_normal((size, size)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q @ (3 * np.eye(size) - q.T @ q) / 2
    return q


def test_close_eigenvalues_are_told_apart():
    random = np.random.default_rng(1)
    values = np.sort(np.r_[5 + np.arange(6) * 1e-9, 3 + np.arange(5) * 1e-6, np.linspace(0.1, 2, 20)])[::-1].astype(np.longdouble)
    q = rotation(len(values), random)
    matrix = (q * values) @ q.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-15 * 5
    assert np.abs(np.abs((q.T @ vectors).astype(float)) - np.eye(len(values))).max() < 1e-8  # a double-precision solver alone: about 1e-6
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_equal_and_zero_eigenvalues_give_an_orthonormal_basis():
    q = rotation(8, np.random.default_rng(2))
    for values in ([2.0] * 4 + [1.0] * 3 + [0.0], [0.0] * 8, [1.0] * 8):
        matrix = ((q * values) @ q.T).astype(float)
        found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
        assert np.allclose(found, values, atol=1e-14)
        assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-14)


def test_rows_equal_the_definition(spark):
    random = np.random.default_rng(3)
    x = 100000 + (random.standard_normal((300, 6)) * [90, 50, 50, 20, 5, 1]).astype(int)
    rows = [(i, v.tolist(), "a", 1.5) for i, v in enumerate(x)] + [(7, x[7].tolist(), None, None), (None, x[8].tolist(), "b", 0.0)]
    odd = [(900, None, "a", 1.0), (901, [None] * 6, "a", 1.0), (902, [], "a", 1.0), (903, [1, 2], "a", 1.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, whitened string, component double").repartition(5)
    got = whitening.whiten(table, most=4).toPandas()
    x = np.array([r[1] for r in rows], float)
    away = x - x.mean(0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    want = {}
    for i, (number, *_) in enumerate(rows):
        want.setdefault(-1 if number is None else number, []).append(np.abs(away[i] @ axes[:, :4] / np.sqrt(values[:4])))
    assert len(got) == 4 * len(rows)
    for row in got.itertuples():
        number = -1 if row.vec_id != row.vec_id else int(row.vec_id)
        assert abs(abs(row.whitened) - want[number][0][row.component - 1]) < 1e-9
        assert abs(row.explained - values[row.component - 1] / values.sum()) < 1e-12
    assert set(got.n) == {302} and got.identity_error.max() < 1e-12
    sums = np.array([r[1] for r in rows]).sum(0)
    own = got[got.vec_id == 5].deviation.iloc[0]
    assert own == sum((302 * int(a) - int(s)) ** 2 for a, s in zip(rows[5][1], sums, strict=True))


def test_flat_directions_and_empty_tables(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    one = whitening.whiten(spark.createDataFrame([(1, [5, 6, 7])], schema)).collect()
    assert [(r.component, r.whitened, r.deviation, r.explained) for r in one] == [(c, None, 0, 0.0) for c in (1, 2, 3)]
    line = whitening.whiten(spark.createDataFrame([(i, [i, i]) for i in range(4)], schema))
    assert line.where(F.col("component") == 2).select("whitened").distinct().collect()[0][0] is None


def test_a_deviation_too_large_for_a_long_is_null(spark):
    rows = [(1, [0]), (2, [1 << 39]), (3, [1 << 33])]
    got = {r.vec_id: r.deviation for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()}
    total = sum(v[0] for _, v in rows)
    assert got == {i: (d if (d := (3 * v[0] - total) ** 2) < 2**63 else None) for i, v in rows}
    assert None in got.values()
