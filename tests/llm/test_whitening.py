import numpy as np
import pytest

from subscope.llm import queries, whitening


def check(found, rows, components=32):
    """Compare with a dense eigenvalue decomposition of the covariance."""
    x = np.array([v for _, v in rows], dtype=object)
    n, sums = len(x), x.sum(0)
    centred = ((x * n - sums) / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    k = min(components, int((values > 1e-9 * values[0]).sum()))
    wanted = {i: (n, int(((v * n - sums) ** 2).sum()), np.abs(c)) for (i, _), v, c in zip(rows, x, centred @ axes[:, :k] / np.sqrt(values[:k]))}
    assert len(found) == n
    for r in found:
        count, deviation, places = wanted[r["vec_id"]]
        assert (r["n"], r["deviation"]) == (count, deviation) and len(r["whitened"]) == k
        assert np.allclose(np.abs(r["whitened"]), places, atol=1e-6)
        assert np.allclose(r["explained"], values[:k] / values.sum(), rtol=1e-9) and r["identity_error"] < 1e-9


@pytest.mark.parametrize("kind", ["even", "steep", "ties"])
def test_solver_reaches_double_precision(kind):
    rng = np.random.default_rng(2)
    values = {"even": np.sort(rng.random(200))[::-1], "steep": 0.8 ** np.arange(200), "ties": np.repeat([3.0, 1.0], [10, 190])}[kind]
    axes = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    matrix = (axes * values) @ axes.T
    found, vectors = whitening.leading(lambda x: matrix @ x, 200, 20)
    assert np.allclose(found, values[:20], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-13


def test_minres_solves_shifted_systems():
    rng = np.random.default_rng(4)
    matrix = np.diag(np.arange(1.0, 9.0))
    right, known = rng.normal(size=(8, 3)), np.eye(8)[:, :1]
    x = whitening.minres(lambda v: matrix @ v, np.array([0.0, 2.5, 9.5]), known, right, 7)
    away = right - known @ (known.T @ right)
    assert np.allclose(matrix @ x - x * [0.0, 2.5, 9.5], away) and np.allclose(known.T @ x, 0)


def test_vectors_far_from_the_origin(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [int(v) for v in rng.normal(size=9) * np.arange(1, 10) * 20 + 10**9]) for i in range(500)]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>").repartition(4)
    check(whitening.whiten(vectors).collect(), rows)
    check(whitening.whiten(vectors, 3).collect(), rows, 3)


def test_vectors_in_few_directions(spark):
    rows = [(i, [i, 2 * i, 5, i % 3]) for i in range(50)]
    check(whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect(), rows)


def test_odd_vectors(spark):
    rows = [(1, None, "a"), (2, [], "a"), (3, [1, None], "b"), (4, [1, 2], "b"), (4, [1, 2], "b"), (None, [3, 1], "c"), (6, [9], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>, n string")
    got = whitening.whiten(vectors).collect()
    assert sorted(str(r["vec_id"]) for r in got) == ["4", "4", "None"] and {r["n"] for r in got} == {3}
    assert whitening.whiten(vectors.limit(0)).collect() == []
    same = whitening.whiten(vectors.where("vec_id = 4")).collect()
    assert [(r["deviation"], r["whitened"]) for r in same] == [(0, []), (0, [])]
    huge = whitening.whiten(spark.createDataFrame([(1, [2**62]), (2, [0])], "vec_id long, x array<long>")).collect()
    assert [r["deviation"] for r in huge] == [None, None]


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    fixed = [(r["vec_id"], [int(np.floor(c * 64)) + 1_000_000 for c in r["embedding"]]) for r in rows]
    got = {}
    for r in sorted(queries.whitened_embeddings(spark, sf001).collect(), key=lambda r: r["component"]):
        own = got.setdefault(r["vec_id"], r.asDict() | {"whitened": [], "explained": []})
        own["whitened"].append(r["whitened"])
        own["explained"].append(r["explained"])
    check(got.values(), fixed)
