"""Vectorized hashing of NumPy uint64 arrays using the SplitMix64 constants (Steele et al. 2014)."""

from __future__ import annotations

import numpy as np

# The fractional part of the golden ratio scaled to 64 bits: an odd number with well-distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
