"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is made tridiagonal by Householder reflections, its largest
eigenvalues are found by bisection on Sturm counts, and their vectors by
inverse iteration, held at right angles within a cluster of close eigenvalues.
Only the asked pairs are computed; the matrix has to fit in memory.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix norm count as one cluster.
CLUSTER = 1e-3
STEPS = 5  # of inverse iteration; two suffice unless the start is unlucky


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflectors, one unit vector a column (zero where none is needed)."""
    a = np.array(matrix, dtype=float)
    n = len(a)
    mirrors = np.zeros((n, max(n - 2, 0)))
    for k in range(n - 2):
        x = a[k + 1:, k]
        length = np.linalg.norm(x)
        if length == 0:
            continue
        v = x.copy()
        v[0] += length if v[0] >= 0 else -length
        v /= np.linalg.norm(v)
        mirrors[k + 1:, k] = v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = a[k, k + 1] = -length if x[0] >= 0 else length
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def sturm_counts(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues of the tridiagonal matrix lie below it."""
    def apart(pivot: np.ndarray) -> np.ndarray:
        return np.where(np.abs(pivot) < EPS * EPS, -EPS * EPS, pivot)  # never zero, as the next step divides by it

    pivot = apart(diagonal[0] - shifts)
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = apart(d - shifts - e * e / pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, all bisected at once."""
    around = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    margin = EPS * max(abs(low[0]), abs(high[0])) + np.finfo(float).tiny
    low, high = low - margin, high + margin
    wanted = len(diagonal) - np.arange(1, k + 1)  # so many eigenvalues lie below the sought one
    while True:
        middle = (low + high) / 2
        inside = (middle > low) & (middle < high)
        if not inside.any():
            return middle
        above = sturm_counts(diagonal, off, middle) <= wanted
        low, high = np.where(inside & above, middle, low), np.where(inside & ~above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; a vanishing pivot is replaced by a tiny one."""
    n = len(diagonal)
    x = [float(v) for v in right]
    rows = []  # pivot and the two entries right of it
    pivot, after = float(diagonal[0]) - shift, float(off[0]) if n > 1 else 0.0
    for i in range(n - 1):
        e, d, f = float(off[i]), float(diagonal[i + 1]) - shift, float(off[i + 1]) if i + 2 < n else 0.0
        if abs(e) > abs(pivot):
            m = pivot / e
            rows.append((e, d, f))
            x[i], x[i + 1] = x[i + 1], x[i] - m * x[i + 1]
            pivot, after = after - m * d, -m * f
        else:
            pivot = pivot if abs(pivot) > EPS else EPS
            m = e / pivot
            rows.append((pivot, after, 0.0))
            x[i + 1] -= m * x[i]
            pivot, after = d - m * after, f
    rows.append((pivot if abs(pivot) > EPS else EPS, 0.0, 0.0))
    for i in range(n - 1, -1, -1):
        p, q, r = rows[i]
        x[i] = (x[i] - (q * x[i + 1] if i + 1 < n else 0.0) - (r * x[i + 2] if i + 2 < n else 0.0)) / p
    return np.array(x)


def tridiagonal_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one a column, of eigenvalues given in falling order."""
    n = len(diagonal)
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0.0)
    starts = np.random.default_rng(1)
    found = np.zeros((n, len(values)))
    first = 0  # of the present cluster
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * norm:
            first = i
        cluster = found[:, first:i]
        x = starts.uniform(-1, 1, n)
        for _ in range(STEPS):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x))
            for _ in range(2):  # once more, as the first pass loses digits
                x = x / np.linalg.norm(x)
                x -= cluster @ (cluster.T @ x)
        found[:, i] = x / np.linalg.norm(x)
    return found


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order and their unit eigenvectors, one a row."""
    k, size = min(k, len(matrix)), np.abs(matrix).max(initial=0.0)
    if not k or not size:
        return np.zeros(k), np.eye(k, len(matrix))
    diagonal, off, mirrors = tridiagonalise(matrix / size)
    values = leading_eigenvalues(diagonal, off, k)
    vectors = tridiagonal_vectors(diagonal, off, values)
    for v in mirrors.T[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values * size, vectors.T
