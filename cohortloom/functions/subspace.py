"""One iteration of a restarted block Krylov solver for the leading eigenvectors of a matrix K.

The caller multiplies K by the search directions. These are appended to the basis, Rayleigh-Ritz
extracts the best approximate eigenpairs, and their residuals become the next search directions.
"""

from typing import NamedTuple

import numpy as np

MIN_EIGENVALUE = 1e-6

_OVERSAMPLING = 12
_MAX_BASIS_BLOCKS = 3


def subspace_dimension(n_components: int) -> int:
    return n_components + _OVERSAMPLING


def initial_basis(n_rows: int, n_components: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(0).standard_normal(
            (n_rows, subspace_dimension(n_components))
        )
    ).Q


class Subspace(NamedTuple):
    """Approximate eigenvalues in descending order, orthonormal eigenvectors, and ``K @ basis``."""

    values: np.ndarray
    basis: np.ndarray
    image: np.ndarray

    @classmethod
    def spanning(
        cls,
        previous: "Subspace | None",
        directions: np.ndarray,
        products: np.ndarray,
        n_components: int,
    ) -> "Subspace":
        """Extend ``previous`` with directions orthogonal to it and keep the leading Ritz pairs."""
        basis = np.hstack([previous.basis, directions]) if previous else directions
        image = np.hstack([previous.image, products]) if previous else products
        values, rotation = np.linalg.eigh(basis.T @ image)
        top_idx = np.arange(len(values))[::-1][
            : _MAX_BASIS_BLOCKS * subspace_dimension(n_components)
        ]
        return cls(
            values[top_idx], basis @ rotation[:, top_idx], image @ rotation[:, top_idx]
        )

    def leading(self, n_components: int) -> "Subspace":
        """Return up to ``n_components`` leading eigenpairs, dropping near-zero eigenvalues."""
        count = np.count_nonzero(self.values[:n_components] >= MIN_EIGENVALUE)
        return Subspace(*(matrix[..., :count] for matrix in self))

    def has_settled(self, n_components: int, tolerance: float) -> bool:
        values, basis, image = self.leading(n_components)
        return bool(
            (np.linalg.norm(image - basis * values, axis=0) <= tolerance * values).all()
        )

    def next_directions(self, n_components: int) -> np.ndarray:
        """Return orthonormal search directions orthogonal to the basis.

        The result is empty if the leading eigenvectors are exact.
        """
        values, basis, image = (
            matrix[..., : subspace_dimension(n_components)] for matrix in self
        )
        u, s, _ = np.linalg.svd(
            self._outside(image - basis * values), full_matrices=False
        )
        u = u[:, s > 1e-9 * max(values[0], MIN_EIGENVALUE)]
        return np.linalg.qr(self._outside(u)).Q

    def _outside(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.basis @ (self.basis.T @ vectors)
