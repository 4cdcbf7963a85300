"""Whitening of embeddings from the exact characteristic polynomial of their covariance.

Components are quantised to integers, so the vectors' scatter matrix is a matrix of exact
integers.  Its characteristic polynomial is computed modulo many primes, one Spark task's
work each, by reduction to Hessenberg form, and put together by Chinese remaindering.  All
its roots are real, so the sign changes of its shifted coefficients count the roots above a
point exactly; halving isolates the largest roots, repeated ones included, to high precision.
Inverse iteration in long integers then finds the null space of the matrix minus each root.

Whitened vectors are centred, projected on these components and divided by the standard
deviation there: their covariance is the identity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT_BITS = 128
SOLVE_BITS = 320
EXACT = 1 << 53


@dataclass
class Whitening:
    """``components`` are columns; ``sums`` are those of the quantised vectors over all ``count`` rows."""
    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that are null or hold a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    out, lengths = np.zeros((len(vectors), width), np.int64), np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in exact integers, by floating point where that loses nothing."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * len(rows) < EXACT:
        return (rows.T.astype(np.float64) @ rows.astype(np.float64)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def scatter(rows: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Row count, sums and ``count**2`` times the covariance of the integer vectors ``v``, all exact.

    Each task subtracts its first vector from all of its rows before it multiplies, so a large
    common offset costs no precision and no speed, and sends one number for each pair of
    dimensions.
    """
    upper = np.triu_indices(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, count, sums, products = None, 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            found = _matrix(batch["v"], width)
            if len(found):
                first = found[0] if first is None else first
                count, sums, products = count + len(found), sums + (found - first).sum(axis=0).astype(object), products + _products(found - first)
        if count:
            origin = first.astype(object)
            products = products + np.outer(origin, sums) + np.outer(sums, origin) + count * np.outer(origin, origin)
            numbers = [count, *(sums + count * origin), *products[upper]]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(numbers)), pa.int32()), pa.array(map(Decimal, map(int, numbers)), pa.decimal128(38, 0))],
                                             names=["place", "value"])

    parts = rows.select("v").mapInArrow(add_up, "place int, value decimal(38,0)")
    total = {r[0]: int(r[1]) for r in parts.groupBy("place").agg(F.sum("value")).collect()}
    count, sums = total.get(0, 0), [total.get(1 + i, 0) for i in range(width)]
    matrix = np.zeros((width, width), object)
    for place, (i, j) in enumerate(zip(*upper), 1 + width):
        matrix[i, j] = matrix[j, i] = count * total.get(place, 0) - sums[i] * sums[j]
    return count, sums, matrix


def _primes(product: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``product``."""
    small = np.ones(46_341, bool)
    small[:2] = False
    for i in range(2, 216):
        small[i * i::i] = False
    divisors, found, number = np.flatnonzero(small), [], 1 << 31
    while product >= 1:
        number -= 1
        if (number % divisors).all():
            found.append(number)
            product //= number
    return found


def _polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``prime``, the constant one first."""
    h, width = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, width - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        if below[0]:
            h[[k, k + below[0]]] = h[[k + below[0], k]]
            h[:, [k, k + below[0]]] = h[:, [k + below[0], k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % prime).sum(axis=1)) % prime
    found = np.zeros((width + 1, width + 1), np.int64)  # row k: polynomial of the leading k x k block
    found[0, 0] = 1
    for k in range(width):
        share, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            share[i] = h[i, k] * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (share[:, None] * found[:k + 1] % prime).sum(axis=0)) % prime
    return found[width]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - matrix)``, the constant one first, for a positive semidefinite integer matrix."""
    width, trace = len(matrix), int(matrix.trace())
    # No coefficient exceeds (1 + mean root) ** width; twice that leaves room for the sign.
    primes = _primes(2 * (2 + trace // width) ** width)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch["prime"].to_pylist()
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array([_polynomial_modulo(matrix, p).tolist() for p in given], pa.list_(pa.int64()))],
                                             names=["prime", "remainders"])

    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    found = tasks.mapInArrow(reduce, "prime long, remainders array<long>").collect()
    product, sums = 1, np.zeros(width + 1, object)
    for p in primes:
        product *= p
    for prime, remainders in found:
        others = product // prime
        sums = sums + np.array(remainders, object) * (others * pow(others % prime, -1, prime))
    return [int(c) - product if c > product // 2 else int(c) for c in sums % product]


def _sign_changes(coefficients: list[int]) -> int:
    signs = [c > 0 for c in coefficients if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _scaled(coefficients: list[int], place: int, exponent: int) -> tuple[list[int], int]:
    """A polynomial with whole coefficients, and the whole point at which it has the sign of the given one at ``place * 2**exponent``."""
    if exponent >= 0:
        return coefficients, place << exponent
    degree = len(coefficients) - 1
    return [c << -exponent * (degree - i) for i, c in enumerate(coefficients)], place


def roots_above(coefficients: list[int], place: int, exponent: int) -> int:
    """How many roots exceed ``place * 2**exponent``, with their multiplicity; exact since all roots are real."""
    shifted, by = _scaled(coefficients, place, exponent)
    shifted = list(shifted)
    for i in range(len(shifted) - 1 if by else 0):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += by * shifted[j + 1]
    return _sign_changes(shifted)


def largest_roots(coefficients: list[int], most: int) -> list[tuple[int, int, int]]:
    """The largest positive roots, falling, as (place, exponent, multiplicity): each lies between ``place`` and
    ``place + 1`` times ``2**exponent``, and ``place`` has over ``ROOT_BITS`` bits.  Their multiplicities add up to ``most`` or more,
    or to all positive roots."""
    bound = (-coefficients[-2]).bit_length()  # the roots' sum is below 2**bound
    found, open_ranges = [], [(0, bound, 0, roots_above(coefficients, 0, 0))]
    while open_ranges and sum(m for _, _, m in found) < most:
        place, exponent, above, beyond = open_ranges.pop()  # roots above the range, roots above its start
        inside = beyond - above
        if not inside:
            continue
        if place.bit_length() > ROOT_BITS:
            found.append((place, exponent, inside))
            continue
        middle = 2 * place + 1
        if inside == 1:
            # The sign at a point tells whether the number of roots above it is even.
            whole, at = _scaled(coefficients, middle, exponent - 1)
            value = 0
            for c in reversed(whole):
                value = value * at + c
            upper = above + (value != 0 and (value < 0) == (beyond % 2 == 1))
        else:
            upper = roots_above(coefficients, middle, exponent - 1)
        open_ranges += [(2 * place, exponent - 1, upper, beyond), (middle, exponent - 1, above, upper)]
    return found


def null_vectors(matrix: np.ndarray, place: int, exponent: int, count: int) -> np.ndarray:
    """``count`` orthonormal columns that span the eigenvectors of one root, by inverse iteration in fixed-point integers."""
    width = len(matrix)
    shift = max(0, 1 - exponent)
    root = (2 * place + 1) << (exponent - 1 + shift)
    # Scaled down to entries near 1, with SOLVE_BITS binary places.
    size = SOLVE_BITS - max(1, (int(matrix.trace()) << shift).bit_length())
    scale = lambda x: x << size if size >= 0 else x >> -size
    rest = np.array([[scale((int(matrix[i, j]) << shift) - (root if i == j else 0)) for j in range(width)] for i in range(width)], object)
    order, factors = list(range(width)), np.zeros((width, width), object)
    for k in range(width):
        best = k + max(range(width - k), key=lambda i: abs(rest[k + i, k]))
        for held in (rest, factors):
            held[[k, best]] = held[[best, k]]
        order[k], order[best] = order[best], order[k]
        if not rest[k, k]:
            rest[k, k] = 1  # exactly singular: the smallest step keeps the solution finite
        factors[k + 1:, k] = (rest[k + 1:, k] << SOLVE_BITS) // rest[k, k]
        rest[k + 1:, k:] -= (factors[k + 1:, k, None] * rest[k, k:]) >> SOLVE_BITS
    random, columns = np.random.default_rng(7), []
    for _ in range(count):
        vector = np.array([int(x) << SOLVE_BITS - 40 for x in random.integers(-1 << 40, 1 << 40, width)], object)
        for _ in range(3):
            vector = vector[order]
            for k in range(width):
                vector[k + 1:] -= (factors[k + 1:, k] * vector[k]) >> SOLVE_BITS
            for k in range(width - 1, -1, -1):
                vector[k] = (vector[k] << SOLVE_BITS) // rest[k, k]
                vector[:k] -= (rest[:k, k] * vector[k]) >> SOLVE_BITS
            largest = max(abs(x) for x in vector) or 1
            vector = np.array([(x << SOLVE_BITS) // largest for x in vector], object)
        columns.append([float(Fraction(int(x), 1 << SOLVE_BITS)) for x in vector])
    basis = np.linalg.qr(np.array(columns).T)[0]
    return basis * np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(count)])


def principal_components(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[list[Fraction], np.ndarray]:
    """Positive eigenvalues, falling, and unit eigenvectors (columns) of a positive semidefinite integer matrix; at most ``most``."""
    if not len(matrix) or not matrix.trace():
        return [], np.zeros((len(matrix), 0))
    roots = largest_roots(characteristic_polynomial(spark, matrix), most)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["number"].to_pylist()
            found = [null_vectors(matrix, *roots[n]).T.ravel().tolist() for n in numbers]
            yield pa.RecordBatch.from_arrays([batch["number"], pa.array(found, pa.list_(pa.float64()))], names=["number", "vectors"])

    tasks = spark.createDataFrame([(n,) for n in range(len(roots))], "number long").repartition(min(len(roots), spark.sparkContext.defaultParallelism))
    solved = dict(map(tuple, tasks.mapInArrow(solve, "number long, vectors array<double>").collect()))
    values = [Fraction(2 * place + 1) * Fraction(2) ** (exponent - 1) for place, exponent, count in roots for _ in range(count)]
    return values[:most], np.concatenate([np.reshape(solved[n], (-1, len(matrix))) for n in range(len(roots))])[:most].T


def fit(spark: SparkSession, vectors: DataFrame, embedding: str = "embedding", scale: int = 64, most: int = 32) -> Whitening:
    """Learn the whitening of all usable vectors; repeated rows count each time.

    Vectors that are null, or hold a null or non-finite component, teach nothing.  Shorter
    vectors end in zeros.  Directions in which nothing varies have no component, so there may
    be fewer than ``most``.  Quantised components up to 1e12 in size are summed exactly.
    """
    rows = vectors.select(quantised(F.col(f"`{embedding}`"), scale).alias("v")).where("v is not null")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    count, sums, matrix = scatter(rows, width)
    values, components = principal_components(spark, matrix, most)
    return Whitening(count, sums, components, np.array([float(v / count ** 2) for v in values]),
                     np.array([float(v / int(matrix.trace())) for v in values]))


def whitened(vectors: DataFrame, model: Whitening, key: str = "vec_id", embedding: str = "embedding", scale: int = 64) -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (one double for each component) of every usable vector.

    ``deviation`` is the exact squared distance from the mean, times ``count**2``.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), quantised(F.col(f"`{embedding}`"), scale).alias("v")).where("v is not null")
    count, sums, width = model.count, model.sums, len(model.sums)
    origin = [round(Fraction(s, count)) for s in sums] if count else []
    left = [s - count * o for s, o in zip(sums, origin)]
    matrix = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _matrix(batch["v"], width) - np.array(origin, np.int64)
            most = count * (int(np.abs(centred).max(initial=0)) + 1)
            kind = np.int64 if most * most * max(1, width) < 1 << 63 else object
            distance = ((centred.astype(kind) * count - np.array(left, kind)) ** 2).sum(axis=1)
            deviation = (pa.array(distance, pa.int64()) if kind is np.int64 else pa.array([Decimal(int(d)) for d in distance], pa.decimal128(38, 0)))
            found = (centred - np.array(left, np.float64) / max(1, count)) @ matrix
            values = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * matrix.shape[1], pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch["key"], deviation.cast(pa.decimal128(38, 0)), values], names=["key", "deviation", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(rows: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened``, measured over all ``rows``, minus the identity."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            found = batch["whitened"].flatten().to_numpy().reshape(batch.num_rows, components)
            found = np.column_stack([np.ones(len(found)), found])
            total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "value"])

    if not components:
        return 0.0
    parts = rows.select("whitened").mapInArrow(add_up, "place int, value double").groupBy("place").agg(F.sum("value"))
    total = np.zeros((components + 1) ** 2)
    for place, value in parts.collect():
        total[place] = value
    total = total.reshape(components + 1, -1)
    count, mean = max(1.0, total[0, 0]), total[0, 1:] / max(1.0, total[0, 0])
    return float(np.abs(total[1:, 1:] / count - np.outer(mean, mean) - np.eye(components)).max())
