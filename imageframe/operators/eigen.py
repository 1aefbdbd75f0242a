"""Leading eigenvectors of a large symmetric matrix that is known by its products alone.

Block Krylov iteration: each step multiplies one block of vectors by the matrix and keeps it, and the best
eigenvectors within all blocks so far are worked out on the driver. Blocks are a few dozen vectors wide, so
a step moves about a hundredth of what the matrix would take, wherever the products are computed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Vectors in a block beyond those asked for, steps at most, and the residual (as a share of the largest
# eigenvalue) at which all vectors count as found.
SPARE = 17
STEPS = 20
TOLERANCE = 1e-10


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # once more, as the first pass leaves rounding errors
        block, _ = np.linalg.qr(block - basis @ (basis.T @ block))
    return block


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], size: int, k: int, steps: int = STEPS,
                  tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a positive semi-definite matrix, descending, and their vectors as rows.

    ``product(block)`` returns the matrix times ``block`` (size, width). Each vector has unit length and a
    positive largest entry. There are always ``k`` pairs (``size`` at most); beyond the matrix's rank the
    values are zero and the vectors any that complete the set.
    """
    width = min(size, k + SPARE)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    products = product(basis)
    for _ in range(steps):
        inner = basis.T @ products
        values, parts = np.linalg.eigh((inner + inner.T) / 2)
        values, parts = values[::-1][:k], parts[:, ::-1][:, :k]
        vectors = basis @ parts
        residual = np.linalg.norm(products @ parts - vectors * values, axis=0).max()
        room = size - basis.shape[1]
        if residual <= tolerance * max(values[0], 0) or not room:
            largest = np.take_along_axis(vectors, np.abs(vectors).argmax(0)[None], 0)
            return np.maximum(values, 0), (vectors * np.where(largest < 0, -1, 1)).T
        block = _orthonormal(products[:, -width:][:, :room], basis)
        basis, products = np.hstack([basis, block]), np.hstack([products, product(block)])
    raise ArithmeticError(f"no eigenvectors after {steps} steps: residual {residual:.3g}, largest value {values[0]:.3g}")
