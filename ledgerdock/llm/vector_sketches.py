"""4-bit scalar quantization of unit vectors, used to prune similarity candidates without false negatives.

A sketch stores the quantized vector and its angular quantization error, rounded up. By the triangle inequality,
the angle between two vectors is at least the angle between their quantized forms minus both errors.
"""

import math

import numpy as np

_QUANTIZATION_MIDPOINT = 7.5
# The angular error is stored in one byte. It is below pi/2 because quantization preserves each component's sign.
_ERROR_STEP = math.pi / 2 / 255
# Per-dimension tolerance for float32 rounding error in cosine similarities.
_ROUNDING_TOLERANCE = 2**-20


def compute_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize each unit vector to a row of bytes: two components per byte, followed by the angular error."""
    unit_vectors = np.pad(unit_vectors, ((0, 0), (0, unit_vectors.shape[1] % 2)))
    codes = np.rint(
        _QUANTIZATION_MIDPOINT
        * (1 + unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    cosines = ((codes - _QUANTIZATION_MIDPOINT) * unit_vectors).sum(
        axis=1
    ) / np.linalg.norm(codes - _QUANTIZATION_MIDPOINT, axis=1)
    errors = np.floor(np.arccos(np.minimum(cosines, 1)) / _ERROR_STEP) + 1
    high_nibbles, low_nibbles = np.hsplit(codes, 2)
    return np.column_stack((16 * high_nibbles + low_nibbles, errors)).astype(np.uint8)


def may_have_neighbor(
    sketches: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask that is false only if no other vector in the same contiguous bucket can reach ``min_cosine``."""
    dequantized = np.hstack(
        (sketches[:, :-1] >> 4, sketches[:, :-1] & 15)
    ) - np.float32(_QUANTIZATION_MIDPOINT)
    dequantized /= np.sqrt(np.einsum("ij,ij->i", dequantized, dequantized))[:, None]
    errors = sketches[:, -1] * _ERROR_STEP
    max_angles = (
        math.acos(min_cosine)
        + errors
        + np.maximum.reduceat(errors, starts).repeat(sizes)
    )
    nearest_cosines = np.full(len(sketches), -np.inf)
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        bucket = dequantized[start : start + size]
        cosines = bucket @ bucket.T
        np.fill_diagonal(cosines, -np.inf)
        nearest_cosines[start : start + size] = cosines.max(axis=0)
    return (
        nearest_cosines
        >= np.cos(np.minimum(max_angles, math.pi))
        - _ROUNDING_TOLERANCE * dequantized.shape[1]
    )
