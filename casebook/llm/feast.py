"""Eigenvectors of a symmetric matrix by contour integration.

The eigenvalues of an interval are found together: a contour around the interval is
integrated numerically, each of its points giving one linear system with the matrix
shifted by that complex number. The sum projects any start vectors onto the wanted
eigenvectors, and a Rayleigh-Ritz step takes these out of the projection. How many
eigenvalues lie in an interval is known beforehand from the signs (the inertia) of the
shifted matrix, so none is missed.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues sought at once, and points on the half contour.
_AT_ONCE, _POINTS = 8, 12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of `a`."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Eigenvalues greater than `shift`: the positive pivots of the shifted matrix."""
    count, pivot = 0, 1.0
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    for d, e in zip(diagonal.tolist(), [0.0, *off.tolist()], strict=True):
        pivot = d - shift - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def _eigenvalue(parts: tuple, number: int, low: float, high: float) -> float:
    """The `number`-th greatest eigenvalue, by bisection."""
    while high - low > 1e-15:
        middle = (low + high) / 2
        if not low < middle < high:
            break
        low, high = (middle, high) if count_above(*parts, middle) >= number else (low, middle)
    return low


def _interval(v: np.ndarray, low: float, high: float, count: int, seed: int, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenpairs of `v` between `low` and `high`."""
    n = len(v)
    width = min(n, 2 * count + 8)
    y = np.random.default_rng(seed).standard_normal((n, width))
    node, weight = np.polynomial.legendre.leggauss(_POINTS)
    middle, radius, eye = (low + high) / 2, (high - low) / 2, np.eye(n)
    turn = np.exp(0.5j * np.pi * (node + 1))        # half a circle; the other half is its mirror image
    inverse = [np.linalg.inv((middle + radius * t) * eye - v) for t in turn]
    best = np.inf
    for _ in range(rounds):
        q = np.linalg.qr(y)[0]
        y = sum((w / 2 * radius * t * (m @ q)).real for w, t, m in zip(weight, turn, inverse, strict=True))
        q = np.linalg.qr(y)[0]
        values, small = np.linalg.eigh(q.T @ v @ q)
        vectors = q @ small
        inside = np.flatnonzero((values > low) & (values <= high))
        y = vectors
        if len(inside) != count:
            continue
        rest = np.abs(v @ vectors[:, inside] - vectors[:, inside] * values[inside]).max()
        if rest >= best / 2 and best <= 1e-11 * np.abs(v).max():        # as exact as it gets
            return values[inside], vectors[:, inside]
        best = min(best, rest)
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def greatest_eigenpairs(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` greatest eigenvalues of a symmetric matrix without negative ones, falling,
    and their unit eigenvectors as columns; fewer, where the others are 0."""
    scale = float(np.trace(v))
    if not scale > 0:
        return np.zeros(0), np.zeros((len(v), 0))
    v = v / scale
    parts = tridiagonal(v)
    k = min(k, count_above(*parts, 1e-12))
    values, vectors, done = [], [], 0
    while done < k:
        first, last = (_eigenvalue(parts, i, -1e-9, 1 + 1e-9) for i in (done + 1, min(k, done + _AT_ONCE)))
        # Equal eigenvalues can't be parted, so all of them belong to the interval.
        found = count_above(*parts, last - 1e-13)
        below = _eigenvalue(parts, found + 1, -1e-9, last) if found < len(v) else -1e-9
        margin = (last - below) / 2
        above = first + margin if not values else min(first + margin, (first + float(values[-1][-1])) / 2)
        e, x = _interval(v, last - margin, above, found - done, seed=done)
        values.append(e[::-1])
        vectors.append(x[:, ::-1])
        done = found
    return np.concatenate(values or [np.zeros(0)])[:k] * scale, np.concatenate(vectors or [np.zeros((len(v), 0))], axis=1)[:, :k]
