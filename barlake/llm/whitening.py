"""Whiten embeddings along exact principal components.

Entries are rounded to whole numbers, so that the scatter matrix of all distinct vectors is exact
however many there are and wherever their mean lies.  Its eigenvalues are the roots of its
characteristic polynomial, which is found exactly as well: the matrix is brought into Hessenberg
form modulo many primes, each of which gives the polynomial modulo that prime, and the Chinese
remainder theorem joins the results.  As all roots are real, the sign changes of the polynomial
shifted by x count the roots above x, repeated ones included.  Halving isolates the greatest roots
that way, and Newton steps refine them.  The components span the null space of the matrix less
the root, found by inverse iteration with enough digits for roots that lie close together.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits to which roots are refined, digits of the components, and inverse iterations for each.
ROOT_BITS, DIGITS, ITERATIONS = 128, 100, 3
#: Rounded entries are kept within this distance of zero, so that sums over any table stay below 38 digits.
MOST = 1 << 40


@dataclass(frozen=True)
class Whitening:
    """Whitens whole-number vectors: ``(x - sums / n) @ weights``."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]
    identity_error: float | None


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the principal components of the distinct ones, scaled to variance one.

    An entry c becomes the whole number x = floor(scale * c) + shift.  Mean and covariance (divisor
    n) are those of the n distinct x vectors.  Returns per vector the id column, ``deviation`` (the sum
    of (n * x - S)^2 over all dimensions, S being the sums of the distinct vectors; exact, NULL from
    38 digits) and ``whitened``, with one number per component by falling variance; and, the same in
    every row, ``n``, ``explained`` (each component's share of the variance) and ``identity_error``
    (the greatest difference between the covariance of the whitened distinct vectors and the identity).

    Vectors that are NULL or hold NULL or non-finite entries are left out, as are those whose length
    is not the most common one (of equally common lengths, the greatest counts).  Directions without
    variance are no components, so there can be fewer than ``components``, or none.  Repeated rows
    stay but count once in the fit.  Other columns are ignored.

    Vectors are added up where they lie; the driver only sees sums, as many as the square of the
    dimensions.  The polynomial is found in separate tasks for the primes.
    """
    sound = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    entry = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(MOST))), F.lit(-float(MOST)))) + shift
    whole = vectors.where(sound).select(F.col(id_col), F.transform(vector_col, entry).alias("_x"))
    size = whole.groupBy(F.size("_x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = whole.where(F.size("_x") == (size["size"] if size else 0))
    fitted = fit_whitening(whole.select(F.col("_x").alias("x")), size["size"] if size else 0, components, shift)
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return whole.select(id_col, _projected(fitted)("_x").alias("_p")).select(
        id_col, "_p.deviation", "_p.whitened", F.lit(fitted.n).cast("long").alias("n"), explained.alias("explained"),
        F.lit(fitted.identity_error).cast("double").alias("identity_error"))


def _projected(fitted: Whitening):
    n, sums, weights = fitted.n, fitted.sums, fitted.weights
    whole_sums = np.array(sums, object)

    def projected(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, len(sums)), "int64")
        most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
        kind = "int64" if most < 1 << 62 else object
        apart = x.astype(kind) * n - whole_sums.astype(kind)
        greatest = int(np.abs(apart).max(initial=0))
        squares = (apart if greatest ** 2 * max(len(sums), 1) < 1 << 63 else apart.astype(object)) ** 2
        deviations = [Decimal(int(total)) for total in squares.sum(axis=1)]
        return pd.DataFrame({"deviation": [total if total < 10 ** 38 else None for total in deviations],
                             "whitened": list((apart / n).astype("float64") @ weights)})

    return F.pandas_udf(projected, "deviation decimal(38,0), whitened array<double>")


def fit_whitening(vectors: DataFrame, size: int, components: int, centre: int = 0) -> Whitening:
    """Learn the whitening of the distinct vectors in column ``x``, all of length ``size``.

    ``centre`` is a whole number near the entries, which keeps the sums small; the result is the same.
    """
    n, sums, scatter = _scatter(vectors.distinct(), size, centre)
    trace = int(np.trace(scatter)) if size else 0
    roots = greatest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components) if trace else []
    with localcontext(prec=DIGITS):
        values = [Decimal(root.numerator) / root.denominator for root in roots]
        weights = [vector * n / value.sqrt() for vector, value in zip(eigenvectors(scatter, values), values)]
        weights = np.array(weights, "float64").reshape(len(values), size)
        exact = np.array([[Decimal(weight) for weight in row] for row in weights.tolist()], object).reshape(weights.shape)
        covariance = exact @ scatter @ exact.T / n ** 2 if roots else np.zeros((0, 0))
        error = float(np.abs(covariance - np.identity(len(roots), int)).max()) if roots else None
        return Whitening(n, [total + n * centre for total in sums], weights.T, [float(value / trace) for value in values], error)


def _scatter(vectors: DataFrame, size: int, centre: int) -> tuple[int, list[int], np.ndarray]:
    """Number n of the vectors, sums s and scatter matrix n * sum(x x') - s s', less ``centre``."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = np.insert(batch.column(0).flatten().to_numpy().reshape(len(batch), size) - centre, 0, 1, axis=1)
            most = int(np.abs(x).max(initial=1))
            rows = (1 << 53) // most ** 2
            for begin in range(0, len(x), max(rows, 1)):
                part = x[begin:begin + max(rows, 1)].astype("float64" if rows else object)
                total += (part.T @ part).astype("int64" if rows else object)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(
            [Decimal(int(value)) for value in total.ravel()], pa.decimal128(38, 0))], names=["place", "total"])

    rows = (vectors.mapInArrow(added, "place int, total decimal(38,0)")
            .groupBy("place").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect())
    total = np.zeros((size + 1) ** 2, object)
    for place, value in rows:
        total[place] = int(value)
    total = total.reshape(size + 1, size + 1)
    n, sums = total[0, 0], total[0, 1:]
    return n, list(sums), n * total[1:, 1:] - np.outer(sums, sums)


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), highest power first, for a positive semidefinite whole matrix."""
    size = len(matrix)
    most, modulus, primes = 2 * (2 + int(np.trace(matrix)) // size) ** size, 1, []
    for prime in _primes():
        primes.append((prime,))
        modulus *= prime
        if modulus > most:
            break

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "residues": [
                hessenberg_polynomial((matrix % prime).astype("int64"), prime) for prime in batch["prime"].tolist()]})

    found = spark.createDataFrame(primes, "prime long").mapInPandas(residues, "prime long, residues array<long>").collect()
    values, modulus = [0] * (size + 1), 1
    for prime, wanted in found:
        inverse = pow(modulus, -1, prime)
        values = [value + modulus * ((rest - value) * inverse % prime) for value, rest in zip(values, wanted)]
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def _primes() -> Iterator[int]:
    """Primes below 2^31, so that products of two residues fit in 64 bits."""
    sieve = np.ones(46_341, bool)
    for factor in range(2, 216):
        sieve[factor * factor::factor] = False
    factors = np.flatnonzero(sieve)[2:]
    return (number for number in range((1 << 31) - 1, 2, -2) if (number % factors).all())


def hessenberg_polynomial(h: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - h) modulo a prime, highest power first, by way of the Hessenberg form."""
    size, h = len(h), h.copy()
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if len(below):
            swapped = [k, k + below[0]]
            h[swapped] = h[swapped[::-1]]
            h[:, swapped] = h[:, swapped[::-1]]
            factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
            h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k]) % prime
            h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    polynomials = np.zeros((size + 1, size + 1), "int64")
    polynomials[0, -1] = 1
    for k in range(1, size + 1):
        weights, product = np.zeros(k, "int64"), 1
        weights[k - 1] = h[k - 1, k - 1]
        for i in range(k - 1, 0, -1):
            product = product * int(h[i, i - 1]) % prime
            weights[i - 1] = product * int(h[i - 1, k - 1]) % prime
        known = (weights[:, None] * polynomials[:k] % prime).sum(axis=0)
        polynomials[k] = (np.roll(polynomials[k - 1], -1) - known) % prime
    return polynomials[size]


def greatest_roots(coefficients: Sequence[int], count: int) -> list[Fraction]:
    """The greatest positive roots, falling and as often as they occur, of a polynomial with real roots from zero up.

    Roots are exact to ``ROOT_BITS`` bits of the greatest possible one.
    """
    finer = max(ROOT_BITS - (-coefficients[1]).bit_length(), 0)
    scaled = [value << finer * power for power, value in enumerate(coefficients)]
    top = 1 << (-scaled[1]).bit_length()
    roots, spans = [], [(0, top, _roots_above(scaled, 0), 0)]
    while spans and len(roots) < count:
        low, high, above_low, above_high = spans.pop()
        inside = above_low - above_high
        if inside == 1:
            roots.append(_refined(scaled, low, high))
        elif inside and high - low == 1:
            roots += [high] * inside
        elif inside:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return [Fraction(root, 1 << finer) for root in roots[:count]]


def _roots_above(coefficients: list[int], x: int) -> int:
    """Number of roots above x: the sign changes among the coefficients of the polynomial shifted by x."""
    signs = []
    while coefficients:
        *coefficients, rest = accumulate(coefficients, lambda carried, value: carried * x + value)
        if rest:
            signs.append(rest > 0)
    return sum(a != b for a, b in pairwise(signs))


def _refined(coefficients: list[int], low: int, high: int) -> int:
    """The only root above ``low`` up to ``high``, by Newton steps that stay between both."""
    end, _ = _value_and_slope(coefficients, high)
    x = high
    while end and high - low > 1:
        x = (low + high) // 2 if not low < x < high else x
        value, slope = _value_and_slope(coefficients, x)
        if (value > 0) == (end > 0) or not value:
            high = x
        else:
            low = x
        step = value // slope if slope else high - low
        if abs(step) <= 1:
            return x
        x -= step
    return high


def _value_and_slope(coefficients: list[int], x: int) -> tuple[int, int]:
    value = slope = 0
    for coefficient in coefficients:
        slope = slope * x + value
        value = value * x + coefficient
    return value, slope


def eigenvectors(matrix: np.ndarray, values: Sequence[Decimal]) -> list[np.ndarray]:
    """Orthogonal unit vectors, one for each eigenvalue of a symmetric matrix, repeated values included.

    Each solves (matrix - value) y = x a few times over, starting from an arbitrary x.
    """
    found = []
    for number, value in enumerate(values):
        solve = _solver(matrix, value)
        draw = random.Random(number)
        vector = np.array([Decimal(draw.randint(-1000, 1000)) for _ in range(len(matrix))], object)
        for _ in range(ITERATIONS):
            vector = solve(vector)
            for other in found * 2:
                vector = vector - (vector @ other) * other
            vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return found


def _solver(matrix: np.ndarray, value: Decimal):
    """Solves (matrix - value) y = x by elimination; a pivot of zero counts as a tiny one."""
    size = len(matrix)
    rest = matrix * Decimal(1) - np.diag([value] * size)
    tiny, order = value.scaleb(-DIGITS), np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rest[k:, k])))
        rest[[k, pivot]], order[[k, pivot]] = rest[[pivot, k]], order[[pivot, k]]
        rest[k, k] = rest[k, k] or tiny
        rest[k + 1:, k] /= rest[k, k]
        rest[k + 1:, k + 1:] -= np.outer(rest[k + 1:, k], rest[k, k + 1:])

    def solve(x: np.ndarray) -> np.ndarray:
        y = x[order]
        for k in range(size):
            y[k + 1:] -= rest[k + 1:, k] * y[k]
        for k in reversed(range(size)):
            y[k] /= rest[k, k]
            y[:k] -= rest[:k, k] * y[k]
        return y

    return solve
