"""Leading eigenpairs of a symmetric matrix that is only known by its products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

#: Residuals this small against the largest eigenvalue are as good as double precision gives.
PRECISION = 1e-14
#: Residuals that no longer fall are accepted below this.
STALLED = 1e-12


def minres(product: Product, right: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Solve ``product(x) = right`` for each column of ``right`` by the minimal residual method.

    The columns are separate problems that share each call of ``product``.
    """
    x, before, older, old = (np.zeros_like(right) for _ in range(4))
    norm = np.linalg.norm(right, axis=0)
    now = right / np.where(norm > 0, norm, 1)
    rest, goal, length = norm.copy(), tolerance * norm, np.zeros_like(norm)
    cosines, sines = np.ones((2, len(norm))), np.zeros((2, len(norm)))
    for _ in range(steps):
        following = product(now)
        diagonal = (now * following).sum(0)
        following = following - diagonal * now - length * before
        next_length = np.linalg.norm(following, axis=0)
        turned = cosines[1] * diagonal - cosines[0] * sines[1] * length
        above = sines[1] * diagonal + cosines[0] * cosines[1] * length
        pivot = np.hypot(turned, next_length)
        pivot = np.where(pivot > 0, pivot, 1)
        older, old = old, (now - sines[0] * length * older - above * old) / pivot
        cosines, sines = np.array([cosines[1], turned / pivot]), np.array([sines[1], next_length / pivot])
        x = x + cosines[1] * rest * old
        rest = -sines[1] * rest
        before, now, length = now, following / np.where(next_length > 0, next_length, 1), next_length
        if (abs(rest) <= goal).all():
            break
    return x


def leading_eigenpairs(product: Product, size: int, count: int, spare: int = 8, inner: int = 3, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as columns.

    Jacobi-Davidson: each round takes the best eigenpairs within a subspace,
    solves the projected correction equation of each one that is not exact
    yet by a few ``minres`` steps, and adds the corrections to the subspace.
    Exact pairs are locked: they stay in the subspace and cost nothing more.
    ``spare`` further pairs are followed, which speeds up the wanted ones
    when eigenvalues lie close together.  All vectors of a step share one
    call of ``product``, which takes and returns ``size`` rows.
    """
    count = min(count, size)
    width = min(size, count + spare)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    images = product(basis)
    best = np.inf
    for _ in range(rounds):
        inside = basis.T @ images
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1][:width], turn[:, ::-1][:, :width]
        vectors, moved = basis @ turn, images @ turn
        residuals = moved - vectors * values
        sizes = np.linalg.norm(residuals, axis=0) / max(values[0], np.finfo(float).tiny)
        worst = sizes[:count].max(initial=0)
        if worst <= PRECISION or basis.shape[1] == size or (worst <= STALLED and worst > best / 2):
            return values[:count], vectors[:, :count]
        best = min(best, worst)
        if basis.shape[1] + width > max(8 * width, 64):
            basis, images = vectors, moved
        wanted = sizes > PRECISION

        def outside(x: np.ndarray, vectors: np.ndarray = vectors) -> np.ndarray:
            return x - vectors @ (vectors.T @ x)

        def corrected(x: np.ndarray, shifts: np.ndarray = values[wanted]) -> np.ndarray:
            x = outside(x)
            return outside(product(x) - x * shifts)

        added = minres(corrected, -outside(residuals[:, wanted]), inner, 0.01)
        added = added / np.maximum(np.linalg.norm(added, axis=0), np.finfo(float).tiny)
        added = added - basis @ (basis.T @ added)
        directions, spread, _ = np.linalg.svd(added, full_matrices=False)
        added = directions[:, spread > 1e-10][:, : size - basis.shape[1]]
        for _ in range(2):
            added = np.linalg.qr(added - basis @ (basis.T @ added))[0]
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise RuntimeError(f"no eigenpairs to double precision after {rounds} rounds: residual {best:.1e}")
