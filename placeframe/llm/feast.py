"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

The wanted part of the spectrum is cut into intervals. For each, a quadrature of complex shifted
solves along a circle around the interval projects random vectors onto its eigenvectors, and a
Rayleigh-Ritz step extracts these. Inertia counts of the shifted matrix place the cuts between
eigenvalues and say how many each interval holds, so that none is missed.
"""

from __future__ import annotations

import numpy as np

# Nodes on the upper half of each circle, and eigenvalues looked for at once.
NODES = 8
INTERVAL = 8
# Rounds before more vectors are taken, and the error of a vector, as a share of the matrix, to accept.
ROUNDS = 20
TOLERANCE = 1e-13


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    least = np.finfo(float).tiny ** 0.5
    pivots, above = np.inf, np.zeros(len(shifts), int)
    for d, b in zip(diagonal, [0.0, *beside]):
        pivots = d - shifts - b * b / pivots
        pivots = np.where(np.abs(pivots) < least, -least, pivots)
        above += pivots > 0
    return above


def cuts(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) of intervals that hold the largest ``wanted`` eigenvalues.

    Each cut lies in the widest gap within reach; equal eigenvalues stay together.
    """
    size = len(matrix)
    diagonal, beside = tridiagonal(matrix)
    bound = np.abs(matrix).sum(axis=1).max() * (1 + 1e-9)
    ranks = np.arange(size) + 1
    low, high = np.full(size, -bound), np.full(size, bound)
    for _ in range(40):
        middle = (low + high) / 2
        beyond = count_above(diagonal, beside, middle) >= ranks
        low, high = np.where(beyond, middle, low), np.where(beyond, high, middle)
    values = (low + high) / 2
    margin = (values[0] - values[-1]) / size + 1e-6 * bound
    values = np.append(values, values[-1] - 2 * margin)
    gaps = -np.diff(values)
    found, top, start = [], values[0] + margin, 0
    while start < min(wanted, size):
        ends = range(start + INTERVAL // 2, start + INTERVAL + 1)
        end = max((e for e in ends if e <= size), key=lambda e: gaps[e - 1], default=size)
        while gaps[end - 1] < 1e-9 * bound:
            end += 1
        cut = (values[end - 1] + values[end]) / 2
        found.append((cut, top, int(np.diff(count_above(diagonal, beside, np.array([top, cut])))[0])))
        top, start = cut, end
    return found


def projected(matrix: np.ndarray, low: float, high: float, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with their parts outside the eigenvalue interval damped away."""
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    centre, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(vectors)
    for turn, weight in zip(np.exp(1j * np.pi / 2 * (nodes + 1)), weights):
        shifted = (centre + radius * turn) * np.eye(len(matrix)) - matrix
        out += weight / 2 * (radius * turn * np.linalg.solve(shifted, vectors)).real
    return out


def within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their unit vectors."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    random = np.random.default_rng(0)
    width = min(size, count + max(4, count // 2))
    best, values, found = np.inf, None, None
    while best > TOLERANCE * scale:
        vectors = random.standard_normal((size, width))
        for _ in range(ROUNDS):
            basis, _ = np.linalg.qr(projected(matrix, low, high, vectors))
            ritz, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ mixed
            inside = (ritz > low) & (ritz <= high)
            if inside.sum() != count:
                continue
            error = np.linalg.norm(matrix @ vectors[:, inside] - vectors[:, inside] * ritz[inside], axis=0).max()
            if error >= best:
                break
            best, values, found = error, ritz[inside], vectors[:, inside]
        if width == size:
            break
        width = min(size, 2 * width)
    if found is None:
        raise ArithmeticError(f"{count} eigenvalues between {low} and {high} were not all found")
    return values, found


def largest(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues, falling, and their unit vectors as columns."""
    if not matrix.any():
        return np.zeros(min(wanted, len(matrix))), np.eye(len(matrix))[:, :wanted]
    found = [within(matrix, *interval) for interval in cuts(matrix, wanted)]
    basis, _ = np.linalg.qr(np.hstack([vectors for _, vectors in found]))
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ mixed[:, order]
