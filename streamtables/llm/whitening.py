"""Whiten embeddings along the exact principal components of their covariance.

Vectors are whole numbers (see ``fixed_point``), so their scatter matrix is
known exactly, and so is its characteristic polynomial:

1. *Scatter.* Tasks sum vectors, then products of vectors centred near their
   mean, as integers; only one small matrix leaves them.
2. *Polynomial.* For enough primes, tasks reduce the matrix to Hessenberg form
   modulo the prime and read off the polynomial there. The remainders combine
   to the exact coefficients.
3. *Roots.* All roots are real and none is negative, so the sign changes of a
   shifted polynomial count the roots above a point. Halving intervals isolates
   the largest roots, with their exact multiplicities, to about 30 digits.
4. *Components.* Each component spans the null space of the matrix less its root
   and comes from inverse iteration in integers of several hundred bits, so
   close roots cost no accuracy.

Defined results: components are numbered by falling variance; those of a
repeated root are some orthogonal ones. A component without variance cannot be
scaled to 1 and is left out, so equal vectors, or a single one, give no rows.
Rows that repeat an id are vectors of their own. Vectors of different lengths
raise an error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.rows import row_batches
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

COMPONENTS = 8
# Bits after the point of a root, and of the numbers of inverse iteration.
ROOT_BITS = 64
_SOLVE_BITS = 320
_EXACT = 1 << 53
RESULT = (
    "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def fixed_point(embeddings: DataFrame, steps: int = 1024) -> DataFrame:
    """``vec_id, x``: embeddings as whole numbers of ``1/steps``, rounded down.

    Rows whose embedding is null or empty, or holds a null or a number that is
    not finite, are left out."""
    values = F.col("embedding").cast("array<double>")
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    sound = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists(values, odd))
    return sound.select(F.col("vec_id").cast("bigint"), F.transform(values, lambda c: F.floor(c * steps)).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column("x")
    lengths = np.unique(lists.value_lengths().to_numpy())
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {lengths.tolist()}")
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _exactly(values: np.ndarray, bound: int) -> np.ndarray:
    """Whole numbers in a type that holds results up to ``bound`` exactly."""
    return values if bound < 1 << 63 else values.astype(object)


def _largest(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and their sum in each dimension."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, None
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                part = _exactly(rows, len(rows) * _largest(rows)).sum(axis=0).astype(object)
                count, total = count + len(rows), part if total is None else total + part
        if count:
            yield from row_batches([(-1, Decimal(count)), *enumerate(map(Decimal, total.tolist()))], columns)

    columns = "place bigint, value decimal(38,0)"
    rows = vectors.select("x").mapInArrow(sums, columns).groupBy("place").agg(F.sum("value").alias("value"), F.count("*").alias("parts"))
    found = {r["place"]: (int(r["value"]), r["parts"]) for r in rows.collect()}
    if not found:
        return 0, []
    if len({parts for _, parts in found.values()}) > 1:
        raise ValueError("vectors of different lengths")
    return found[-1][0], [found[k][0] for k in range(len(found) - 1)]


def _scatter(vectors: DataFrame, count: int, sums: list[int]) -> np.ndarray:
    """``count`` squared times the covariance matrix, in integers of any size."""
    size = len(sums)
    centre = np.array([total // count for total in sums], dtype=np.int64)
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), dtype=object)
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch) - centre
                # sums of products stay exact in doubles below 2^53
                exact = _largest(near) ** 2 * len(near) < _EXACT
                total += (near.astype(float).T @ near.astype(float)).astype(np.int64) if exact else near.T.astype(object) @ near
        yield from row_batches(enumerate(map(Decimal, total[upper].tolist())), columns)

    columns = "place bigint, value decimal(38,0)"
    rows = vectors.select("x").mapInArrow(products, columns).groupBy("place").agg(F.sum("value").alias("value"))
    matrix = np.zeros((size, size), dtype=object)
    for place, value in rows.collect():  # one number per pair of dimensions
        one, other = int(upper[0][place]), int(upper[1][place])
        matrix[one, other] = matrix[other, one] = int(value)
    rest = np.array([total - count * int(c) for total, c in zip(sums, centre)], dtype=object)
    return count * matrix - np.outer(rest, rest)


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit`` (at most 2^31), by the Miller-Rabin test with sufficient bases."""

    def prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):
            power = pow(base, odd, n)
            if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, n = [], limit - 1 | 1
    while len(found) < count:
        n -= 2
        if prime(n):
            found.append(n)
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The characteristic polynomial modulo a prime below 2^31, constant term first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):  # similar matrix without entries below the subdiagonal
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        if pivot != k:
            h[[k, pivot]] = h[[pivot, k]]
            h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(1, size + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        weights, product = np.zeros(k, dtype=np.int64), 1
        for row in range(k - 1, -1, -1):
            weights[row] = int(h[row, k - 1]) * product % prime
            product = product * int(h[row, row - 1]) % prime if row else 0
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % prime).sum(axis=0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant term first, of a symmetric integer matrix without negative roots."""
    size, trace = len(matrix), int(np.trace(matrix))
    # the sum of all products of k roots is largest when the roots are equal
    bound = max(math.comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(1 << 31, bound.bit_length() // 30 + 1)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prime in batch.column("prime").to_pylist():
                rest = polynomial_modulo(matrix, prime).tolist()
                yield pa.RecordBatch.from_pydict({"prime": [prime], "rest": [rest]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(tasks)
    product = math.prod(primes)
    total = [0] * (size + 1)
    for prime, rest in table.mapInArrow(remainders, "prime bigint, rest array<bigint>").collect():
        others = product // prime
        weight = others * pow(others, -1, prime)
        # coefficients change their sign from term to term, so each is known from its size alone
        total = [t + weight * (r if (size - k) % 2 == 0 else -r) for k, (t, r) in enumerate(zip(total, rest))]
    return [(t % product) * (1 if (size - k) % 2 == 0 else -1) for k, t in enumerate(total)]


def _roots_above(polynomial: list[int], point: int) -> int:
    """Roots greater than ``point``, counted with multiplicity, of a polynomial with real roots only."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        value = 0
        for k in range(end):
            value = shifted[k] = value * point + shifted[k]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[Fraction, int]]:
    """The largest positive roots with their multiplicities, at least ``count`` together if there are so many.

    Roots are right to ``ROOT_BITS`` bits after the point; closer ones count as one."""
    size = len(polynomial) - 1
    fine = [c << ROOT_BITS * (size - k) for k, c in enumerate(polynomial)]
    top = 1 << (-fine[size - 1]).bit_length()  # no root exceeds the sum of all
    found: list[tuple[Fraction, int]] = []
    open_parts = [(0, top, _roots_above(fine, 0), 0)]
    while open_parts and sum(times for _, times in found) < count:
        low, high, above_low, above_high = open_parts.pop()
        if above_low == above_high:
            continue
        middle = (low + high) // 2
        if high - low == 1:
            found.append((Fraction(2 * high - 1, 2 << ROOT_BITS), above_low - above_high))
        elif above_low - above_high == 1:  # a simple root: the polynomial's sign tells its side
            sign = _sign(fine, high) or (-1) ** above_high
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if _sign(fine, middle) in (0, sign) else (middle, high)
            found.append((Fraction(2 * high - 1, 2 << ROOT_BITS), 1))
        else:
            above = _roots_above(fine, middle)
            open_parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _sign(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return (value > 0) - (value < 0)


def null_vectors(matrix: np.ndarray, root: Fraction, times: int) -> list[np.ndarray]:
    """``times`` orthogonal unit vectors that ``matrix`` stretches by ``root``, by inverse iteration."""
    size, one = len(matrix), 1 << _SOLVE_BITS
    scale = 1 << max(int(abs(entry)) for entry in matrix.flat).bit_length()
    rows = matrix * (one // scale)
    rows[np.diag_indices(size)] -= int(root * one / scale)
    rows = np.hstack([rows, np.array([[one * (1 + (k + 3) ** (j + 1) % 97) for j in range(times)] for k in range(size)], dtype=object)])

    def solved(system: np.ndarray) -> np.ndarray:
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(system[k:, k])))
            system[[k, pivot]] = system[[pivot, k]]
            system[k, k] = system[k, k] or 1
            if k + 1 < size:
                factors = system[k + 1 :, k] * one // system[k, k]
                system[k + 1 :, k:] -= factors[:, None] * system[k, k:] >> _SOLVE_BITS
        answer = np.zeros((size, times), dtype=object)
        for k in range(size - 1, -1, -1):
            left = system[k, size:] - (system[k, k + 1 : size] @ answer[k + 1 :] >> _SOLVE_BITS if k + 1 < size else 0)
            answer[k] = left * one // system[k, k]
        return answer

    for _ in range(3):
        answer = solved(rows.copy())
        for j in range(times):
            for before in range(j):
                answer[:, j] -= (answer[:, j] @ answer[:, before] >> _SOLVE_BITS) * answer[:, before] >> _SOLVE_BITS
            answer[:, j] = answer[:, j] * one // math.isqrt(int(answer[:, j] @ answer[:, j]))
        rows[:, size:] = answer
    vectors = [np.array([float(Fraction(int(v), one)) for v in answer[:, j]]) for j in range(times)]
    return [v if v[np.argmax(np.abs(v))] > 0 else -v for v in vectors]


def principal_components(spark: SparkSession, scatter: np.ndarray, count: int) -> list[tuple[Fraction, np.ndarray]]:
    """The ``count`` largest roots of an exact scatter matrix, repeated ones as often as they occur, and their unit vectors."""
    roots = largest_roots(characteristic_polynomial(spark, scatter), count)
    return [(root, vector) for root, times in roots for vector in null_vectors(scatter, root, times)][:count]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for
    each row of ``vectors`` (vec_id, x) and each of the first ``components``.

    ``deviation`` is the exact squared length of ``n`` times the centred vector,
    ``explained`` the component's share of the variance, and ``identity_error`` how
    far the covariance of all results is from the identity at most.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "whitening")
    vectors = vectors.select("vec_id", "x")
    count, sums = _sums(vectors)
    scatter = _scatter(vectors, count, sums) if count else np.zeros((0, 0), dtype=object)
    if not scatter.any():
        return spark.createDataFrame([], RESULT)
    found = principal_components(spark, scatter, components)
    # projections are of n times the centred vector, whose variance is the root
    basis = np.column_stack([vector / math.sqrt(root) for root, vector in found])
    shares = [float(root / int(np.trace(scatter))) for root, _ in found]
    columns = "vec_id bigint, deviation decimal(38,0), whitened array<double>"

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                reach = count * _largest(rows) + max(map(abs, sums))
                centred = _exactly(rows, reach) * count - np.array(sums, dtype=object if reach >> 63 else np.int64)
                squares = (_exactly(centred, len(sums) * _largest(centred) ** 2) ** 2).sum(axis=1)
                squares = [Decimal(int(value)) for value in squares]
                whitened = (centred.astype(float) @ basis).tolist()
                yield from row_batches(zip(batch.column("vec_id").to_pylist(), squares, whitened), columns)

    table = read_table(spark, write_table(vectors.mapInArrow(projected, columns), f"{run}/whitened"))
    numbers = range(len(found))
    pairs = [(a, b) for a in numbers for b in numbers if a <= b]
    covariance = table.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    error = max(abs(value - (a == b)) for value, (a, b) in zip(covariance, pairs))
    share = F.element_at(F.array(*map(F.lit, shares)), F.col("place") + 1)
    return table.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        share.alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
