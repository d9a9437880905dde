"""Eigenvalues and eigenvectors of whole-number symmetric matrices, by their exact characteristic polynomial.

The polynomial is found modulo many primes, as Spark tasks, and put together by Chinese
remaindering. All its roots are real, so the signs of its shifted coefficients count exactly how
many roots lie above a point; halving intervals by this count isolates each root to about 60 bits,
whatever their gaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

FRACTION = 64  # binary places of a root
DIGITS = 60  # significant binary digits of a root


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), lowest power first, for a symmetric matrix without negative eigenvalues."""
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    # No coefficient exceeds this bound: eigenvalues of a given sum have the greatest products if equal.
    moduli = primes_above(2 * (2 + trace // size) ** size)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["id"].to_pylist()
            found = [_polynomial_modulo(matrix, moduli[i]) for i in places]
            yield pa.record_batch([pa.array(places, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["id", "residues"])

    tasks = spark.range(0, len(moduli), 1, max(1, len(moduli) // 8))
    rows = dict(map(tuple, tasks.mapInArrow(residues, "id long, residues array<long>").collect()))
    product = prod(moduli)
    weights = [product // p * pow(product // p, -1, p) for p in moduli]
    totals = [sum(weights[i] * rows[i][k] for i in rows) % product for k in range(size + 1)]
    return [t - product if 2 * t > product else t for t in totals]


def primes_above(bound: int) -> list[int]:
    """The greatest primes below 2^31, as many as it takes for their product to exceed bound."""
    divisors = np.arange(3, 46_342, 2)
    found, product, candidate = [], 1, 2**31 - 1
    while product <= bound:
        if (candidate % divisors).all():
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def _polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """The characteristic polynomial modulo p, over the matrix's Hessenberg form."""
    h = np.array([[x % p for x in row] for row in matrix], np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (leading[: k + 1] * weights[:, None] % p).sum(0)) % p
    return leading[size].tolist()


def greatest_roots(polynomial: list[int], count: int) -> list[int]:
    """Up to count greatest positive roots, falling and with repeats, as multiples of 2^-FRACTION.

    The polynomial must have real roots only, none of them negative."""
    degree = len(polynomial) - 1
    scaled = [c << FRACTION * (degree - k) for k, c in enumerate(polynomial)]
    top = 1
    while roots_above(scaled, top):
        top *= 2
    found: list[int] = []
    waiting = [(0, top, roots_above(scaled, 0), 0)]
    while waiting and len(found) < count:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high:
            continue
        if high - low <= max(1, high >> DIGITS):
            found += [high] * (above_low - above_high)
        elif above_low - above_high == 1:
            found.append(_halve(scaled, low, high))
        else:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed point: the sign changes among the coefficients around it."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, start - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _halve(polynomial: list[int], low: int, high: int) -> int:
    """The single root in (low, high], by the polynomial's sign."""

    def sign(point: int) -> int:
        value = 0
        for c in reversed(polynomial):
            value = value * point + c
        return (value > 0) - (value < 0)

    beyond = sign(high)
    if not beyond:
        return high
    while high - low > max(1, high >> DIGITS):
        middle = (low + high) // 2
        here = sign(middle)
        if not here:
            return middle
        low, high = (low, middle) if here == beyond else (middle, high)
    return high


def eigenvectors(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """A unit eigenvector per root, as columns: inverse iteration towards the null space of matrix - root.

    Close roots are solved together, and their common space is then turned to the single vectors."""
    exact = np.array(matrix, dtype=object)
    largest = roots[0]
    rng = np.random.default_rng(1)
    columns: list[np.ndarray] = []
    start = 0
    while start < len(roots):
        end = start + 1
        while end < len(roots) and (roots[end - 1] - roots[end]) << 20 < largest:
            end += 1
        # The difference is taken in whole numbers, so that close roots keep all their digits.
        shifted = (exact * 2**FRACTION - np.diag([roots[start]] * len(matrix)).astype(object)) * 2**100 // largest
        near = shifted.astype(float) / 2**100
        space = rng.normal(size=(len(matrix), end - start))
        for _ in range(4):
            space, _ = np.linalg.qr(np.linalg.solve(near + 1e-13 * np.eye(len(matrix)), space))
        _, turn = np.linalg.eigh(space.T @ near @ space)
        columns.append(space @ turn[:, ::-1])
        start = end
    return np.hstack(columns)
