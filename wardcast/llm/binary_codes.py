"""Binary vector quantization for unbiased cosine similarity estimates with known error bounds.

Each unit vector is randomly rotated and stored as one sign bit per coordinate plus a correction factor: the cosine
similarity between the vector and its code. See Gao and Long, "RaBitQ: Quantizing High-Dimensional
Vectors with a Theoretical Error Bound for Approximate Nearest Neighbor Search" (2024).
"""

from __future__ import annotations

import math

import numpy as np

# Low-dimensional vectors are zero-padded before rotation: shorter codes alone can't separate similar vectors from
# dissimilar ones.
MIN_BITS = 256


class Quantizer:
    """Binary quantizer for fixed-dimension vectors. The same seed produces the same rotation in every task."""

    def __init__(self, dimensions: int, seed: int):
        self.bits = max(MIN_BITS, 64 * math.ceil(dimensions / 64))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((self.bits, dimensions))
        )
        # Correct the QR signs so that the rotation is uniformly distributed.
        self._rotation = (q * np.sign(np.diag(r))).T

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._rotation).astype(np.float32)

    def encode(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode rotated unit vectors as packed sign bits and correction factors."""
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Estimate pairwise cosine similarities between quantized vectors and rotated unit vectors."""
        return (
            _unpack_signs(codes) / (math.sqrt(self.bits) * factors[:, None])
        ) @ rotated.T

    def error_bound(
        self, factors: np.ndarray, cosine: float, z_score: float
    ) -> np.ndarray:
        """Return each vector's estimation error bound at true similarity `cosine` and `z_score` standard deviations."""
        std_error = (
            np.sqrt(np.maximum(1 - factors**2, 0) * (1 - cosine**2) / (self.bits - 1))
            / factors
        )
        return z_score * std_error + self.bits * np.finfo(np.float32).eps

    def differing_bits(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        """Return pairwise Hamming distances between two sets of codes. The original vectors are not needed."""
        return (self.bits - _unpack_signs(codes) @ _unpack_signs(other_codes).T) / 2

    def most_differing_bits(self, cosine: float, z_score: float) -> int:
        """Return a Chernoff bound on the Hamming distance at true similarity `cosine`.

        Each bit differs with probability angle / pi.
        """
        flip_prob = math.acos(cosine) / math.pi
        fractions = np.arange(1, self.bits) / self.bits
        kl_divergence = fractions * np.log(fractions / flip_prob) + (
            1 - fractions
        ) * np.log((1 - fractions) / (1 - flip_prob))
        return 1 + np.count_nonzero(
            (fractions <= flip_prob) | (self.bits * kl_divergence < z_score**2 / 2)
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Prescaling by a power of two avoids overflow and underflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _unpack_signs(codes: np.ndarray) -> np.ndarray:
    return 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
