"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is first reduced to three diagonals by Householder reflections.  Sturm
counts tell how many eigenvalues lie below a number, so bisection finds just those
wanted; inverse iteration then finds their vectors.  All wanted ones are worked on at
once, so the cost beside the reduction grows with the matrix's width, not its square.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the largest count as one cluster.
CLUSTER = 1e-3
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``q.T @ matrix @ q`` tridiagonal."""
    a, n = np.array(matrix, dtype=float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1 :, k].copy()
        size = np.linalg.norm(mirror)
        if not np.any(mirror[1:]):
            continue
        mirror[0] += np.copysign(size, mirror[0])
        mirror /= np.linalg.norm(mirror)
        below = a[k + 1 :, k + 1 :]
        moved = below @ mirror
        moved -= (mirror @ moved) * mirror
        below -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        a[k + 1 :, k] -= 2 * mirror * (mirror @ a[k + 1 :, k])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``numbers``: the negative pivots of a Sturm sequence."""
    least = np.finfo(float).tiny * max(1.0, np.max(off**2, initial=0.0))
    pivot, count = np.full(len(numbers), np.inf), np.zeros(len(numbers), dtype=int)
    for value, coupling in zip(diagonal, np.insert(off**2, 0, 0), strict=True):
        pivot = value - numbers - coupling / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection to the last digits."""
    radius = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low = np.full(k, np.min(diagonal - radius))
    high = np.full(k, np.max(diagonal + radius))
    wanted = len(diagonal) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= _EPS * np.max(np.abs(high)))):
            return middle
        above = count_below(diagonal, off, middle) < wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Columns x with (T - shift) x = right, one for each shift, by elimination with row swaps.

    The matrix's entries are near one at most.
    """
    n = len(diagonal)
    upper = np.zeros((n, 3, len(shifts)))
    right = right.copy()
    row = np.stack([diagonal[0] - shifts, np.full(len(shifts), off[0] if n > 1 else 0.0), np.zeros(len(shifts))])
    for i in range(n - 1):
        after = off[i + 1] if i + 2 < n else 0.0
        below = np.stack([np.full(len(shifts), off[i]), diagonal[i + 1] - shifts, np.full(len(shifts), after)])
        swap = np.abs(below[0]) > np.abs(row[0])
        upper[i] = np.where(swap, below, row)
        other = np.where(swap, row, below)
        own, next_ = np.where(swap, right[i + 1], right[i]), np.where(swap, right[i], right[i + 1])
        upper[i, 0] = np.where(np.abs(upper[i, 0]) < _EPS, _EPS, upper[i, 0])
        factor = other[0] / upper[i, 0]
        row = np.stack([other[1] - factor * upper[i, 1], other[2] - factor * upper[i, 2], np.zeros(len(shifts))])
        right[i], right[i + 1] = own, next_ - factor * own
    upper[n - 1] = row
    upper[n - 1, 0] = np.where(np.abs(row[0]) < _EPS, _EPS, row[0])
    for i in range(n - 1, -1, -1):
        for step in (1, 2):
            if i + step < n:
                right[i] -= upper[i, step] * right[i + step]
        right[i] /= upper[i, 0]
    return right


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix for falling eigenvalues, as columns.

    Inverse iteration alone gives parallel vectors for close eigenvalues, so each vector
    of a cluster is made orthogonal to the ones before it after every step.
    """
    k = len(values)
    clusters = np.cumsum(np.append(0, np.diff(-values) > CLUSTER * np.max(np.abs(values))))
    # Equal shifts would give equal vectors.
    shifts = values - np.arange(k) * 4 * _EPS
    vectors = np.random.default_rng(11).standard_normal((len(diagonal), k))
    for _ in range(5):
        vectors = _solve(diagonal, off, shifts, vectors / np.linalg.norm(vectors, axis=0))
        vectors /= np.linalg.norm(vectors, axis=0)
        for i in range(1, k):
            before = vectors[:, np.flatnonzero(clusters[:i] == clusters[i])]
            for _ in range(2):
                vectors[:, i] -= before @ (before.T @ vectors[:, i])
            vectors[:, i] /= np.linalg.norm(vectors[:, i])
    return vectors


def leading_eigen(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    k = min(k, len(matrix))
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scale = np.max(np.abs(matrix)) or 1.0
    diagonal, off, q = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, k)
    return values * scale, q @ eigenvectors(diagonal, off, values)
