"""Binary vector codes from iterative quantization (Gong and Lazebnik, 2011), split into Hamming table keys."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_MAX_KEY_BITS = 32
_MAX_TABLES = 32
_ROTATION_STEPS = 50
_TRIALS = 8192


@dataclass(frozen=True)
class CodeBook:
    """Encodes a vector as the sign bits of its centered projection, with one key of ``key_bits`` bits per table.

    Two vectors are a candidate pair if they share a key and their full codes are within Hamming distance ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of keys per unit vector, padding or truncating vectors to the codebook's dimension."""
        signs = (
            _pad_or_truncate(unit_vectors, len(self.mean)) - self.mean
        ) @ self.projection > 0
        keys = signs.reshape(
            len(unit_vectors), self.tables, self.key_bits
        ) @ 2 ** np.arange(self.key_bits)
        return keys.astype(np.int32)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn a rotation that moves centered points close to hypercube vertices, giving balanced and stable bits.

    Starts from a random rotation and alternates between quantizing the points and solving for the best rotation.
    The error never increases and any rotation gives valid codes, so ``iterations`` only trades runtime for quality.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_code_book(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> CodeBook:
    """Fit a codebook on a ``sample`` of unit vectors to retrieve pairs at cosine similarity ``threshold``.

    Keys are sized to leave about one of ``num_vectors`` vectors per bucket, so long codes combine several rotations.
    These are learned on half of the sample. The held-out half is perturbed to form worst-case pairs exactly at
    ``threshold``, and the table count and Hamming radius are chosen to reach the target ``recall`` on those pairs.
    """
    rng = np.random.default_rng(0)
    train = sample[::2]
    held_out = sample[len(sample) > 1 :: 2]
    mean = train.mean(axis=0)
    centered = train - mean
    principal_axes = np.linalg.eigh(centered.T @ centered)[1][:, -_BITS_PER_ROTATION:]
    anchors = held_out[rng.integers(len(held_out), size=_TRIALS)]
    perturbed = _perturb_vectors(anchors, threshold, rng)

    projection = np.empty((len(mean), 0))
    bit_flips = np.empty((_TRIALS, 0), bool)
    for key_bits in range(min(math.ceil(math.log2(num_vectors)), _MAX_KEY_BITS), 0, -1):
        missed = np.ones(_TRIALS, bool)
        for num_tables in range(1, _MAX_TABLES + 1):
            code_bits = num_tables * key_bits
            while projection.shape[1] < code_bits:
                new_axes = principal_axes @ learn_rotation(
                    centered @ principal_axes, rng
                )
                projection = np.hstack([projection, new_axes])
                bit_flips = np.hstack(
                    [
                        bit_flips,
                        ((anchors - mean) @ new_axes > 0)
                        != ((perturbed - mean) @ new_axes > 0),
                    ]
                )
            missed &= bit_flips[:, code_bits - key_bits : code_bits].any(axis=1)
            if missed.mean() <= 1 - recall:
                radius = int(bit_flips[~missed, :code_bits].sum(axis=1).max())
                return CodeBook(
                    mean, projection[:, :code_bits], num_tables, key_bits, radius
                )
    # No key length reaches the target recall, so use a single bucket in which every pair is a candidate.
    return CodeBook(mean, projection[:, :0], 1, 0, 0)


def _perturb_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by ``arccos(cosine)``, alternately towards another vector and in a random direction."""
    directions = rng.standard_normal(unit_vectors.shape)
    directions[::2] = 1e-9 * directions[::2] + rng.permutation(unit_vectors)[::2]
    orthogonal = directions - unit_vectors * (directions * unit_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _pad_or_truncate(vectors: np.ndarray, length: int) -> np.ndarray:
    return np.pad(vectors[:, :length], ((0, 0), (0, max(length - vectors.shape[1], 0))))
