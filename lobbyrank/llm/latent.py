"""Latent semantic models: truncated singular value decompositions by random projection."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def range_basis(times_gram: Callable[[np.ndarray], np.ndarray], width: int, rank: int,
                rounds: int = 2, seed: int = 3) -> np.ndarray:
    """An orthonormal basis (width x rank) of the leading right singular vectors of a matrix A, given
    only ``times_gram``, which returns A'(A X) for a matrix X.  Each round is one pass over A."""
    extra = min(width, rank + 8)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, extra)))[0]
    for _ in range(rounds):
        image = times_gram(basis)
        basis, turn = np.linalg.qr(image)
    # Order the directions by their weight in the last image.
    return (basis @ np.linalg.svd(turn)[0])[:, :rank]


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)
