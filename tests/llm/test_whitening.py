import math
from fractions import Fraction

import numpy as np
import pytest

from streamtables.llm.whitening import characteristic_polynomial, fixed_point, largest_roots, polynomial_modulo, primes_below, whiten

DDL = "vec_id bigint, x array<bigint>"


def polynomial_by_hand(matrix):
    """Faddeev and LeVerrier's recursion in exact integers, constant term first."""
    size = len(matrix)
    whole = [[int(v) for v in row] for row in matrix]
    m, coefficients = [[0] * size for _ in range(size)], [1]
    for k in range(1, size + 1):
        m = [[sum(whole[i][t] * m[t][j] for t in range(size)) + (i == j) * coefficients[-1] for j in range(size)] for i in range(size)]
        trace = sum(whole[i][t] * m[t][i] for i in range(size) for t in range(size))
        coefficients.append(-trace // k)
    return coefficients[::-1]


def test_the_polynomial_is_exact(spark):
    rng = np.random.default_rng(5)
    for size, rank in ((1, 1), (2, 2), (7, 7), (9, 4)):
        half = rng.integers(-(10**6), 10**6, (size, rank)).astype(object)
        scatter = half @ half.T
        want = polynomial_by_hand(scatter)
        assert characteristic_polynomial(spark, scatter) == want
        prime = primes_below(1 << 31, 3)[2]
        assert polynomial_modulo(scatter, prime).tolist() == [c % prime for c in want]
    sparse = np.array([[2, 0, 0, 1], [0, 3, 0, 0], [0, 0, 3, 0], [1, 0, 0, 2]], dtype=object)
    assert characteristic_polynomial(spark, sparse) == polynomial_by_hand(sparse)


def test_roots_and_their_multiplicities():
    # (x - 7)^2 (x - 3) (x - 1) x
    polynomial = [int(c) for c in np.poly([7, 7, 3, 1, 0]).round()[::-1]]
    found = largest_roots(polynomial, 5)
    assert [times for _, times in found] == [2, 1, 1]
    assert all(abs(root - near) < Fraction(1, 1 << 60) for (root, _), near in zip(found, (7, 3, 1)))


def by_hand(vectors, components):
    """Centred, in double precision, by numpy's own eigenvectors."""
    x = np.array(vectors, dtype=float)
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:components]
    return centred @ basis[:, order] / np.sqrt(values[order]), values[order] / values.sum()


@pytest.mark.parametrize(("rows", "size"), [(300, 5), (900, 12)])
def test_results_equal_those_of_a_dense_solver(spark, rows, size):
    rng = np.random.default_rng(rows)
    data = (rng.normal(size=(rows, size)) * np.arange(1, size + 1) * 100 + 100_000).astype(int).tolist()
    got = whiten(spark.createDataFrame(list(enumerate(data)), DDL).repartition(4)).collect()
    want, shares = by_hand(data, 8)
    assert len(got) == rows * min(8, size)
    found = np.zeros_like(want)
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert abs(r["explained"] / shares[r["component"] - 1] - 1) < 1e-9 and r["identity_error"] < 1e-9 and r["n"] == rows
    signs = np.sign((found * want).sum(axis=0))
    assert np.abs(found - want * signs).max() < 1e-6
    sums = [sum(column) for column in zip(*data)]
    for r in got[:50]:
        assert r["deviation"] == sum((rows * c - s) ** 2 for c, s in zip(data[r["vec_id"]], sums))


def test_repeated_and_missing_variance(spark):
    # a cross: two directions of equal variance, and a third dimension without any
    cross = [(0, [5, 0, 9]), (1, [-5, 0, 9]), (2, [0, 5, 9]), (3, [0, -5, 9])]
    got = whiten(spark.createDataFrame(cross, DDL)).collect()
    assert {r["component"] for r in got} == {1, 2} and all(abs(r["explained"] - 0.5) < 1e-12 for r in got)
    assert max(r["identity_error"] for r in got) < 1e-12
    for one in range(4):
        assert math.isclose(sum(r["whitened"] ** 2 for r in got if r["vec_id"] == one), 2)


def test_close_roots_keep_their_components(spark):
    big = 1 << 40
    rows = [(0, [big + 1, 0]), (1, [-big - 1, 0]), (2, [0, big]), (3, [0, -big])]
    got = {(r["vec_id"], r["component"]): r["whitened"] for r in whiten(spark.createDataFrame(rows, DDL)).collect()}
    assert abs(got[0, 2]) < 1e-12 and abs(got[2, 1]) < 1e-12 and math.isclose(abs(got[0, 1]), math.sqrt(2))


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.5, -0.25], 1), (1, [0.5, 0.1], 2), (None, [0.0, 0.3], 3), (4, None, 4), (5, [None, 1.0], 5)]
    rows += [(6, [nan, 1.0], 6), (7, [1.0, -inf], 7), (8, [], 8)]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component int")
    vectors = fixed_point(embeddings)
    assert sorted(vectors.collect(), key=str) == [(1, [512, -256]), (1, [512, 102]), (None, [0, 307])]
    got = whiten(vectors).collect()
    assert len(got) == 6 and {r["n"] for r in got} == {3}
    assert whiten(vectors.where("false")).collect() == [] == whiten(vectors.where("x[1] = 102")).collect()
    with pytest.raises(Exception, match="different lengths"):
        whiten(spark.createDataFrame([(1, [1, 2]), (2, [3])], DDL).coalesce(1)).collect()
