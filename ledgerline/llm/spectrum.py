"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has the eigenvalues -1 and 1, by the side
of the shift on which the matrix has its own. It gives a projector onto the
invariant subspace above the shift; the matrix is split there, and both parts
likewise, down to single vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix by dynamically weighted Halley iterations.

    Each step is a QR decomposition, and six suffice for any matrix that is
    regular in double precision. ``low`` bounds the least singular value from below.
    """
    size = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = min(1 / np.linalg.norm(np.linalg.inv(x)), 1.0)
    except np.linalg.LinAlgError:
        low = EPS
    low = max(low, EPS)
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, low = after, min(low * (wa + wb * square) / (1 + wc * square), 1.0)
        if moved < EPS ** (1 / 3) and 1 - low < 10 * EPS:
            break
    return x


def _split(a: np.ndarray, scale: float, rng: np.random.Generator) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first vectors span an invariant subspace of ``a``, and how many those are.

    None if ``a`` is a multiple of the identity in double precision. A shift that
    hits an eigenvalue gives no clean projector; the next one is tried then.
    """
    size, own = len(a), np.sort(np.diag(a))
    if np.linalg.norm(a - own.mean() * np.eye(size)) <= 4 * EPS * size * scale:
        return None
    best = None
    spread = max(own[-1] - own[0], np.abs(a - np.diag(np.diag(a))).max())
    for shift in [np.median(own), own.mean(), *(own.mean() + spread * rng.uniform(-0.5, 0.5, 20))]:
        sign = polar_factor(a - shift * np.eye(size))
        above = (sign + np.eye(size)) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < size:
            continue
        mixed = np.hstack([above @ rng.standard_normal((size, rank)), (np.eye(size) - above) @ rng.standard_normal((size, size - rank))])
        basis, _ = np.linalg.qr(mixed)
        turned = basis.T @ a @ basis
        left = np.linalg.norm(turned[:rank, rank:])
        if best is None or left < best[0]:
            best = left, basis, rank
        if left <= 10 * EPS * size * scale:
            break
    return best and best[1:]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues from the largest down, their unit vectors as columns) of a symmetric matrix.

    Equal eigenvalues get any orthogonal vectors of their subspace.
    """
    matrix = (matrix + matrix.T) / 2
    scale, rng = np.linalg.norm(matrix), np.random.default_rng(5)
    todo, found = [np.eye(len(matrix))], []
    while todo:
        basis = todo.pop()
        part = basis.T @ matrix @ basis
        halves = _split((part + part.T) / 2, scale, rng) if len(part) > 1 else None
        if halves is None:
            found.append(basis)
        else:
            turned, rank = basis @ halves[0], halves[1]
            todo += [turned[:, :rank], turned[:, rank:]]
    vectors, _ = np.linalg.qr(np.hstack(found)) if found else (matrix, None)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
